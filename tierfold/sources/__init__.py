"""Sources and sinks: Parquet tables, text dumps, CSV exports, SQL databases and file streams."""
