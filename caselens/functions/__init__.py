"""Column expressions for the extraction rules and a small HTML tree helper."""
