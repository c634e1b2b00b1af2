"""Numeric string parsing and handling of NaN and infinite values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark's built-in casts also accept hexadecimal, type suffixes and "Infinity", none of which is valid in case data.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Strings treated as missing values.
_MISSING_VALUES_SQL = "('', 'NA', 'NaN')"


def finite(number: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"if(abs({number}) < double('inf'), {number}, NULL)")


def is_missing(text: str) -> Column:
    """Check whether a string is null, blank, NA or NaN."""
    return expr(f"coalesce(trim({text}) IN {_MISSING_VALUES_SQL}, true)")


def is_integer(text: str) -> Column:
    """Check whether the trimmed string consists of ASCII digits with an optional sign."""
    return expr(f"trim({text}) RLIKE r'{_INTEGER_PATTERN}'")


def is_decimal(text: str) -> Column:
    """Check whether the trimmed string consists of ASCII digits with an optional sign, decimal point and exponent."""
    return expr(f"trim({text}) RLIKE r'{_DECIMAL_PATTERN}'")


def parse_decimal(text: str) -> Column:
    """Parse a decimal string as a double, ignoring padding. Return null on invalid input or overflow."""
    number = f"try_cast({text} AS DOUBLE)"
    return expr(
        f"if(abs({number}) < double('inf') AND trim({text}) RLIKE r'{_DECIMAL_PATTERN}', {number}, NULL)"
    )


def parse_decimal_comma(text: str) -> Column:
    """Parse like `parse_decimal`, accepting a decimal comma or point. Thousands separators are not supported."""
    return parse_decimal(f"replace({text}, ',', '.')")


def parse_integer(text: str, sql_type: str = "BIGINT") -> Column:
    """Parse a decimal string and truncate it to an integer, ignoring padding. Return null on invalid input or overflow.

    The result is never converted through a double, so ids beyond 2^53 keep full precision.
    """
    trimmed = f"trim({text})"
    return expr(f"""
        CASE WHEN {trimmed} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({trimmed} AS {sql_type})
             WHEN NOT {trimmed} RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
             WHEN abs(try_cast({trimmed} AS DOUBLE)) < 1 THEN CAST(0 AS {sql_type})
             WHEN abs(try_cast({trimmed} AS DOUBLE)) > 1e19 THEN NULL
             WHEN {trimmed} RLIKE '[eE]' THEN try_cast(try_cast({trimmed} AS DECIMAL(38, 19)) AS {sql_type})
             ELSE try_cast(regexp_replace(substring_index({trimmed}, '.', 1), '^[+-]?$', '0') AS {sql_type})
        END""")
