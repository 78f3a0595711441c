"""Batch jobs that parse raw logs and keep stored tables up to date."""
