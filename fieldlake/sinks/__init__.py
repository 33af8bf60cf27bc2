"""Output sinks: Parquet tables, CSV review files, stage folders and relational databases."""
