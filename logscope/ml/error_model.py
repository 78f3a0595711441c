"""Classifiers that predict whether a request fails, and their four standard configurations."""

from collections.abc import Collection
from contextlib import closing
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.errors import require_columns
from logscope.ml.features import (
    FEATURE_SOURCES,
    Points,
    Scaling,
    filter_complete_rows,
    with_features,
)
from logscope.ml.labels import ClassCounts, with_label
from logscope.ml.logistic import LogisticFit, LogisticProblem, fit_logistic
from logscope.ml.path_index import PathIndex
from logscope.ml.saving import load_model, save_model
from logscope.ml.trees import BoostedTrees, Cells, TreesFit
from logscope.ml.trials import run_fits_concurrently
from logscope.operators.small_tables import small_table

BASE_FEATURES = ("path_index", "response_time_ms")
HOUR_FEATURES = (*BASE_FEATURES, "hour")
FIT_TYPES = {fit_type.__name__: fit_type for fit_type in (LogisticFit, TreesFit)}


@dataclass(frozen=True)
class ErrorModel:
    """A fitted model and its preprocessing. A probability above the threshold predicts an error."""

    paths: PathIndex
    features: tuple[str, ...]
    scaling: Scaling
    fit: LogisticFit | TreesFit
    threshold: float = 0.5

    def score(self, logs: DataFrame) -> DataFrame:
        """Add features, probability and prediction; the last two are null if a feature is null."""
        require_columns(logs, *(FEATURE_SOURCES[name] for name in self.features))
        return self.predict(with_features(logs, self.paths, self.features))

    def predict(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add probability and prediction to a DataFrame that already has the feature columns."""
        probability_col = f"{prefix}probability"
        scored_df = self.fit.with_probability(df, self.scaling, probability_col)
        is_flagged = F.col(probability_col) > self.threshold
        return scored_df.withColumn(f"{prefix}prediction", is_flagged.cast("double"))

    def save(self, model_dir: str) -> None:
        """Save this model as the current version in model_dir."""
        params = {
            "features": self.features,
            "scaling": asdict(self.scaling),
            "fit_type": type(self.fit).__name__,
            "fit": asdict(self.fit),
            "threshold": self.threshold,
        }
        save_model(model_dir, "error_model", self.paths, params)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ErrorModel":
        """Load the current model version from model_dir."""
        paths, params = load_model(spark, model_dir, "error_model")
        fit = FIT_TYPES[params["fit_type"]](**params["fit"])
        scaling = Scaling(**params["scaling"])
        return cls(paths, tuple(params["features"]), scaling, fit, params["threshold"])


@dataclass(frozen=True)
class Recipe:
    """Training configuration: boosted trees if `trees` is set, otherwise logistic regression.

    `penalty` is the regression's regularization strength. `balanced` weights both classes equally.
    """

    features: tuple[str, ...] = BASE_FEATURES
    trees: BoostedTrees | None = None
    penalty: float = 0.0
    threshold: float = 0.5
    balanced: bool = False

    def train(self, logs: DataFrame) -> ErrorModel:
        """Train on all requests in a typed log that have no missing features."""
        with closing(labelled_points(logs, self.features)) as points:
            (model,) = fit_error_models([self], points)
        return model


MODEL_CONFIGS = {
    "plain": Recipe(),
    "hour": Recipe(features=HOUR_FEATURES, threshold=0.3),
    "weighted": Recipe(balanced=True),
    "trees": Recipe(trees=BoostedTrees()),
}


def fit_error_models(
    configs: Collection[Recipe], points: Points, class_counts: ClassCounts | None = None
) -> list[ErrorModel]:
    """Fit each config on labelled points. Class weights use class_counts, or the points' counts."""
    points.classes().require_both()
    counts = class_counts or points.classes()

    def get_error_weight(config: Recipe) -> float:
        return counts.normal / counts.errors if config.balanced else 1.0

    def fit_trees(config: Recipe) -> TreesFit:
        with closing(Cells(points, config.features, get_error_weight(config))) as hist:
            return config.trees.fit(hist)

    linear = [config for config in configs if config.trees is None]
    boosted = [config for config in configs if config.trees is not None]
    problems = [
        LogisticProblem(cfg.features, cfg.penalty, get_error_weight(cfg))
        for cfg in linear
    ]
    linear_fits, *boosted_fits = run_fits_concurrently(
        points.table.sparkSession,
        [
            partial(fit_logistic, points, problems),
            *(partial(fit_trees, cfg) for cfg in boosted),
        ],
    )
    fits = dict(zip(linear + boosted, linear_fits + boosted_fits))
    return [
        ErrorModel(
            points.paths,
            config.features,
            points.scaling,
            fits[config],
            config.threshold,
        )
        for config in configs
    ]


def labelled_points(logs: DataFrame, features: tuple[str, ...]) -> Points:
    """Build labelled training points from a typed log, skipping requests with missing features."""
    return Points.of(
        with_label(filter_complete_rows(logs, features)), features, ["label"]
    )


def coefficient_table(model: ErrorModel) -> DataFrame:
    """Return a logistic model's coefficients, as the change in log odds per standard deviation."""
    means = model.scaling.means
    stddevs = model.scaling.deviations
    terms = [
        (name, coefficient, means[name], stddevs[name])
        for name, coefficient in model.fit.coefficients.items()
    ]
    return small_table(
        model.paths.table.sparkSession,
        [*terms, ("intercept", model.fit.intercept, None, None)],
        "term string, coefficient double, feature_mean double, feature_deviation double",
    )
