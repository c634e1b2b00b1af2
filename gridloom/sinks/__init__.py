"""Output sinks for Parquet tables, custom-named files and relational databases."""
