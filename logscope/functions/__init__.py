"""Column expressions. Nothing in this package triggers a Spark job."""
