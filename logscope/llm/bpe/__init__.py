"""Byte-level byte-pair encoding and decoding."""
