"""Sources and sinks: named Parquet tables, weekly reading files, version files, writers."""
