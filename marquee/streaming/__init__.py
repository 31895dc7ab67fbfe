"""Structured Streaming jobs over rental and payment deliveries, with restartable outputs."""
