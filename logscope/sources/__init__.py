"""Readers and writers for log tables, CSV deliveries and stored results."""
