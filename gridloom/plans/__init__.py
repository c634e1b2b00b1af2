"""Jobs that convert, export and maintain cases. Each takes a session and an input folder and returns a DataFrame."""
