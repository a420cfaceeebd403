"""Atomically published Parquet tables and scratch space on shared storage."""
