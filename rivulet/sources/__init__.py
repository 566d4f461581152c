"""Sources: the parquet tables, text/CSV files, message topics and the keyed store."""
