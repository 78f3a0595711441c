"""The logscope command-line interface."""
