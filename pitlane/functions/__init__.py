"""Column expressions: duration parsing and lake path parsing."""
