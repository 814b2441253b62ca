"""Keyed Parquet tables and scratch storage on any file system that Spark supports."""
