"""Column expressions: event time, JSON values and text."""
