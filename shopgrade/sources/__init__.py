"""Readers for the raw inputs: Parquet tables and directory trees of JSON files."""
