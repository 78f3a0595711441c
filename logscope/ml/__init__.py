"""Request clustering, error models and evaluation metrics."""
