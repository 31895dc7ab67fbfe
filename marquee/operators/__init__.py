"""Reusable DataFrame operators: ordered scans over skewed groups, statistics, ranking,
integrity checks and table maintenance."""
