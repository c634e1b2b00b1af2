"""Column expressions composed from Spark built-ins. Arguments are column names or other SQL expressions."""
