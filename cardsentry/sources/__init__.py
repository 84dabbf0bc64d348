"""Readers for the inputs: drop files, the operational database and Parquet tables."""
