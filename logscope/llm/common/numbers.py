"""Numeric helpers for NumPy arrays."""

import numpy as np

MAX_EXPONENT = 700


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, clipping the exponent to avoid overflow."""
    return 1 / (1 + np.exp(np.minimum(-log_odds, MAX_EXPONENT)))


def normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to within 0.0002."""
    return 0.5 + 0.5 * np.tanh(z * (0.7988 + 0.03528 * z * z))
