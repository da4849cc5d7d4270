"""Column-level building blocks (parsing, dates, validity tests)."""
