"""Column expressions (parsers, date checks) and small per-row helpers used inside tasks."""
