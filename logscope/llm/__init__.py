"""Operators that prepare text for training language models.

Nothing else in the library imports this package. Unless documented otherwise, each operator reads
only the columns it names, which avoids column name collisions; treats null text as empty; never
truncates text; and returns an empty result for empty input.
"""
