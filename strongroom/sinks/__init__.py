"""Sinks that overwrite, append to or merge into Parquet tables in a catalog schema."""
