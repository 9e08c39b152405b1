"""Readers and writers: typed Parquet tables, delimited text deliveries, state sinks."""
