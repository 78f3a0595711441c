"""Train error models and evaluate them on held-out requests."""

from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.ml.error_model import (
    MODEL_CONFIGS,
    ErrorModel,
    Recipe,
    fit_error_models,
    labelled_points,
)
from logscope.ml.evaluation import area_under_roc, calibration
from logscope.ml.features import (
    Points,
    count_points,
    filter_complete_rows,
    with_features,
)
from logscope.ml.labels import SEED, with_label, with_split
from logscope.operators.joins import unseen
from logscope.operators.reuse import materialized
from logscope.operators.small_tables import small_table

SAMPLE_SIZE = 10
SAMPLE_COLUMNS = (
    "log_id",
    "path",
    "status_code",
    "response_time_ms",
    "label",
    "prediction",
)
REPORTED_DECIMALS = 4


@dataclass(frozen=True)
class Metrics:
    """A model's unweighted test set metrics. auc is None unless both classes are present."""

    test_rows: int = 0
    test_errors: int = 0
    auc: float | None = None
    accuracy: float | None = None
    false_negatives: int = 0

    SCHEMA = "test_rows bigint, test_errors bigint, auc double, accuracy double, false_negatives bigint"

    def reported(self) -> dict[str, float | int | None]:
        """Return auc, accuracy and false_negatives, rounded for reporting."""
        ratios = {"auc": self.auc, "accuracy": self.accuracy}
        rounded = {
            name: val and round(val, REPORTED_DECIMALS) for name, val in ratios.items()
        }
        return {**rounded, "false_negatives": self.false_negatives}


@dataclass(frozen=True)
class ModelReport:
    """A model, its metrics, and the labelled requests used to train and test it."""

    model: ErrorModel
    metrics: Metrics
    requests: DataFrame

    def predictions(self) -> DataFrame:
        """Return every request with its probability, its prediction and the model's metrics."""
        return self.add_results(self.requests)

    def add_results(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add prefixed probability, prediction and metrics, to compare models on one holdout."""
        dtypes = {"auc": "double", "accuracy": "double", "false_negatives": "long"}
        reported = self.metrics.reported()
        metric_cols = {
            prefix + name: F.lit(reported[name]).cast(dtype)
            for name, dtype in dtypes.items()
        }
        return self.model.predict(df, prefix).withColumns(metric_cols)

    def samples(self, size: int = SAMPLE_SIZE) -> DataFrame:
        """Return the first `size` test requests by log_id, with their label and prediction."""
        sample_df = (
            self.requests.filter(F.col("split") == "test").orderBy("log_id").limit(size)
        )
        return self.model.predict(sample_df).select(*SAMPLE_COLUMNS)


class Holdout:
    """An 80/20 train/test split of a typed log, excluding requests with missing features.

    The path index and scaling are fitted on the training set; class weights use both sets.
    """

    def __init__(self, logs: DataFrame, features: Sequence[str], seed: int = SEED):
        split_df = with_split(
            with_label(filter_complete_rows(logs, features)), seed=seed
        )
        self._points = points = Points.of(split_df, features, ["label", "split"])
        self.training, self.tests = (
            points.having("split", split) for split in ("train", "test")
        )
        self.training.classes().require_both()
        self._classes = points.classes()
        requests_df = with_features(split_df, points.paths, features)
        self._requests = requests_df.withColumn(
            "weight", self._classes.balancing_weight()
        )

    def train(self, configs: Collection[Recipe]) -> list[ErrorModel]:
        """Fit one model per config on the training set."""
        return fit_error_models(configs, self.training, self._classes)

    def test(self, models: Sequence[ErrorModel]) -> list[ModelReport]:
        """Evaluate each model on the test set."""
        metrics = evaluate_models(models, self.tests.table, self.tests.size())
        return [ModelReport(*pair, self._requests) for pair in zip(models, metrics)]

    def close(self) -> None:
        """Release the materialized points. Models and reports remain usable."""
        self._points.close()


def train_and_test(
    logs: DataFrame, *configs: Recipe, seed: int = SEED
) -> list[ModelReport]:
    """Train and evaluate all configs on the same split, so their metrics are comparable."""
    with closing(Holdout(logs, _all_features(configs), seed)) as holdout:
        return holdout.test(holdout.train(configs))


def held_out_calibration(
    logs: DataFrame, configs: Mapping[str, Recipe] = MODEL_CONFIGS
) -> DataFrame:
    """Compute the observed error rate on the test set per config and probability bin."""
    holdout = Holdout(logs, _all_features(configs.values()))
    models = dict(zip(configs, holdout.train(configs.values())))
    return calibration(model_outcomes(models, holdout.tests.table), ["model"])


def backtest(
    history_df: DataFrame,
    recent_df: DataFrame,
    configs: Mapping[str, Recipe] = MODEL_CONFIGS,
) -> DataFrame:
    """Train each config on all of history_df and evaluate it on unseen requests in recent_df."""
    features = _all_features(configs.values())
    with closing(labelled_points(history_df, features)) as points:
        models = fit_error_models(configs.values(), points)

    unseen_df = with_label(
        filter_complete_rows(unseen(recent_df, history_df, "log_id"), features)
    )
    counts_df = points.paths.attach(count_points(unseen_df, features, ["label"])).drop(
        "path"
    )
    with materialized(counts_df) as test_df:
        metrics = evaluate_models(models, test_df, test_df.count())
    return metrics_table(history_df.sparkSession, dict(zip(configs, metrics)))


def metrics_table(
    spark: SparkSession, metrics_by_model: Mapping[str, Metrics]
) -> DataFrame:
    """Build a DataFrame with one row of metrics per named model."""
    rows = [(name, *astuple(metrics)) for name, metrics in metrics_by_model.items()]
    return small_table(spark, rows, f"model string, {Metrics.SCHEMA}")


def evaluate_models(
    models: Sequence[ErrorModel], points: DataFrame, point_count: int
) -> list[Metrics]:
    """Compute exact metrics for several models on labelled points from a single score histogram."""
    is_flagged = F.col("score") > F.col("threshold")
    metrics_df = area_under_roc(
        model_outcomes(dict(enumerate(models)), points),
        ["model", "threshold"],
        point_count * len(models),
        correct=F.when(is_flagged, F.col("positives")).otherwise(F.col("negatives")),
        missed=F.when(is_flagged, 0).otherwise(F.col("positives")),
    ).withColumn("total", F.col("positives") + F.col("negatives"))
    metrics_by_model = {
        row.model: Metrics(
            row.total, row.positives, row.auc, row.correct / row.total, row.missed
        )
        for row in metrics_df.collect()
    }
    return [metrics_by_model.get(i, Metrics()) for i in range(len(models))]


def model_outcomes(
    models: Mapping[str | int, ErrorModel], points: DataFrame
) -> DataFrame:
    """Return one row per labelled point and model, with its score, threshold and class counts."""
    score_structs = []
    for i, (name, model) in enumerate(models.items()):
        points = model.predict(points, f"model{i}_")
        score = F.col(f"model{i}_probability")
        score_structs.append(
            F.struct(F.lit(name), score.alias("score"), F.lit(model.threshold))
        )
    exploded_scores = F.inline(F.array(score_structs)).alias(
        "model", "score", "threshold"
    )
    return with_outcome_counts(points).select(exploded_scores, "positives", "negatives")


def with_outcome_counts(points: DataFrame) -> DataFrame:
    """Derive the positives and negatives columns needed for evaluation from label and count."""
    positives = F.col("count") * F.col("label").cast("long")
    return points.withColumns(
        {"positives": positives, "negatives": F.col("count") - positives}
    )


def _all_features(configs: Collection[Recipe]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(name for config in configs for name in config.features))
