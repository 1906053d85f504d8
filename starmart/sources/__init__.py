"""Sources and sinks: CSV files, Parquet tables, the Spark catalog and SQL databases."""
