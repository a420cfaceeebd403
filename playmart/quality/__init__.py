"""Data quality audits, and recovery of play events that have no matching song."""
