"""Transformations from raw records to the star schema, and the reports and cubes built on it."""
