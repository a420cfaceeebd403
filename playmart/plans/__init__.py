"""Jobs that change stored tables: rebuilds, full loads and incremental updates."""
