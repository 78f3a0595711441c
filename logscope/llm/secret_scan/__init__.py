"""Detect and redact credentials using only built-in Spark functions."""
