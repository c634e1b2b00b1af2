"""Case readers: layout definitions, raw CSV folders and Parquet tables."""
