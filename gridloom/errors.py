"""Exceptions raised by jobs for input and output failures."""


class GridloomError(Exception):
    """Base class for all gridloom exceptions."""


class InputError(GridloomError):
    """An input table or file is missing or does not match the declared schema."""


class IncompleteSeriesError(GridloomError):
    """A strict export found time series that do not cover the full horizon."""


class OutputExistsError(GridloomError):
    """The output already exists and overwrite is not enabled."""


class PublishError(GridloomError):
    """A database load failed to store exactly the submitted rows."""


class ConvergenceError(GridloomError):
    """An iterative fit did not converge within tolerance."""
