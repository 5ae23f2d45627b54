"""Sources and sinks: Parquet tables and CSV folders."""
