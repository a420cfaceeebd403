"""Readers for raw JSON folders, path lists and Parquet datasets."""
