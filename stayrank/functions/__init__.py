"""Row-level column expressions, each computed from the values of a single row."""
