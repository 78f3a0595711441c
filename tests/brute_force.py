"""Single-machine reference statistics and models for validating the Spark jobs."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd

from logscope.plans.shared_sql import IS_ERROR, WEB_LOGS
from tests.compare import run_duckdb_query, to_pandas


def load_typed_log(
    data_dir: str, required_cols: Sequence[str] = (), source: str = WEB_LOGS
) -> pd.DataFrame:
    """Load requests with non-null required_cols, indexed by log_id, with label and hour added."""
    query = (
        f"SELECT *, {IS_ERROR}::DOUBLE AS label, hour(timestamp) AS hour FROM {source}"
    )
    return index_by_log_id(run_duckdb_query(data_dir, query)).dropna(
        subset=list(required_cols)
    )


def index_by_log_id(result) -> pd.DataFrame:
    """Convert a result to pandas and index it by log_id, which must be unique."""
    return to_pandas(result).set_index("log_id", verify_integrity=True).sort_index()


def features(
    log_df: pd.DataFrame, train_df: pd.DataFrame, feature_cols: Sequence[str]
) -> np.ndarray:
    """Build the feature matrix, indexing paths by descending frequency in the training set."""
    counts = Counter(train_df["path"])
    path_to_index = {
        path: i for i, path in enumerate(sorted(counts, key=lambda p: (-counts[p], p)))
    }
    indexed_df = log_df.assign(
        path_index=[
            path_to_index.get(path, len(path_to_index)) for path in log_df["path"]
        ]
    )
    return indexed_df[list(feature_cols)].to_numpy(dtype=float)


def scaled_features(
    log_df: pd.DataFrame, train_df: pd.DataFrame, feature_cols: Sequence[str]
) -> np.ndarray:
    """Build the feature matrix, standardized by the training mean and standard deviation."""
    x_train = features(train_df, train_df, feature_cols)
    std = x_train.std(axis=0, ddof=1)
    centred = features(log_df, train_df, feature_cols) - x_train.mean(axis=0)
    return np.divide(centred, std, out=np.zeros_like(centred), where=std > 0)


def fit_logistic_regression(
    x: np.ndarray, labels, weights=1.0, penalty: float = 0.0
) -> np.ndarray:
    """Fit the intercept and coefficients using damped iteratively reweighted least squares."""
    x = np.c_[np.ones(len(x)), x]
    labels = np.asarray(labels)
    weights = np.ones(len(x)) * np.asarray(weights)
    weights /= weights.sum()
    ridge = penalty * np.diag([0] + [1] * (x.shape[1] - 1))
    terms = np.zeros(x.shape[1])
    for _ in range(120):
        p = probabilities(x[:, 1:], terms)
        gradient = x.T @ (weights * (p - labels)) + ridge @ terms
        terms -= (
            0.25 * np.linalg.pinv((x.T * weights * p * (1 - p)) @ x + ridge) @ gradient
        )
    return terms


def probabilities(x: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Predict logistic probabilities; terms holds the intercept followed by the coefficients."""
    return (1 + np.tanh((terms[0] + x @ terms[1:]) / 2)) / 2


def logistic_scores(
    log_df: pd.DataFrame,
    train_df: pd.DataFrame,
    feature_cols: Sequence[str],
    weights=1.0,
) -> np.ndarray:
    """Fit a logistic regression on train_df and predict probabilities for log_df."""
    terms = fit_logistic_regression(
        scaled_features(train_df, train_df, feature_cols), train_df["label"], weights
    )
    return probabilities(scaled_features(log_df, train_df, feature_cols), terms)


def balanced_class_weights(labels: pd.Series) -> pd.Series:
    """Return sample weights that give both classes the same total weight."""
    return len(labels) / (2 * labels.map(labels.value_counts()))


def auc(labels, scores) -> float:
    """Compute the area under the ROC curve from ranks, averaging ties."""
    is_error = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank()
    n_errors = is_error.sum()
    return (ranks[is_error].sum() - n_errors * (n_errors + 1) / 2) / (
        n_errors * (~is_error).sum()
    )


def log_loss(labels, scores) -> float:
    """Compute the mean negative log-likelihood."""
    return -np.log(
        np.where(np.asarray(labels) == 1, scores, 1 - np.asarray(scores))
    ).mean()


def squared_distances(x: np.ndarray, centroids) -> np.ndarray:
    """Compute the squared Euclidean distance from each row to each centroid."""
    return np.stack(
        [((x - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def min_kmeans_cost(x: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares over 12 k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(12):
        centroids = [rng.choice(x)]
        while len(centroids) < k:
            min_sq_dist = squared_distances(x, centroids).min(axis=1)
            centroids.append(rng.choice(x, p=min_sq_dist / min_sq_dist.sum()))
        for _ in range(30):
            assignments = squared_distances(x, centroids).argmin(axis=1)
            centroids = [
                x[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        costs.append(squared_distances(x, centroids).min(axis=1).sum())
    return min(costs)
