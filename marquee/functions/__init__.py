"""Column expressions: UTC calendar fields and exact durations, text, and short-array operations."""
