"""Access-log analytics on Spark: reports, ingestion, streaming and error models."""

__version__ = "0.1.0"
