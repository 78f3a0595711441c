"""Jobs for model training, model selection and batch scoring."""

from logscope.errors import InputError, plain_input_errors
from logscope.jobs import Report
from logscope.ml import selection
from logscope.ml.clusters import OUTLIER_DISTANCE, Clustering, ClusterModel
from logscope.ml.error_model import MODEL_CONFIGS, ErrorModel
from logscope.ml.scoring import read_scores, store_scores
from logscope.schemas import OUTCOME_FIELDS, TIMED_OUTCOME_FIELDS
from logscope.sources.log_files import LogFiles


@plain_input_errors()
def train_errors(log: LogFiles, model_folder: str, recipe: str = "weighted") -> Report:
    """Train an error model on the full log and save it. Recipes: plain, hour, weighted, trees."""
    if recipe not in MODEL_CONFIGS:
        raise InputError(
            f"there is no recipe {recipe}; choose from {', '.join(MODEL_CONFIGS)}"
        )
    model = MODEL_CONFIGS[recipe].train(log.web_logs(TIMED_OUTCOME_FIELDS))
    model.save(model_folder)
    return {
        "model": model_folder,
        "known_paths": model.paths.size,
        "threshold": model.threshold,
    }


@plain_input_errors()
def score_errors(log: LogFiles, model_folder: str, folder: str) -> Report:
    """Score a batch with a saved error model and append the scores to a table. Idempotent."""
    store_scores(
        ErrorModel.load(log.spark, model_folder), log.identified_web_logs(), folder
    )
    return {"scores": read_scores(log.spark, folder)}


@plain_input_errors()
def cross_validate(log: LogFiles, folds: int = 5) -> Report:
    """Cross-validate the logistic model with and without the hour feature and regularization."""
    logs_df = log.numbered_web_logs(TIMED_OUTCOME_FIELDS)
    result = selection.cross_validate_logistic(logs_df, folds=folds)
    return {"settings": result.settings, "folds": result.folds}


@plain_input_errors()
def tune_trees(log: LogFiles, model_folder: str) -> Report:
    """Tune the depth and number of boosted trees on a holdout set and save the best model."""
    trials = selection.tune_boosted_trees(
        log.numbered_web_logs(OUTCOME_FIELDS), model_folder
    )
    return {"model": model_folder, "settings": trials}


@plain_input_errors()
def train_clusters(log: LogFiles, model_folder: str, k: int = 3) -> Report:
    """Group requests into k clusters and save the centroids."""
    clustering = Clustering(log.web_logs(OUTCOME_FIELDS), k)
    clustering.model.save(model_folder)
    return {"model": model_folder, "clusters": clustering.summary()}


@plain_input_errors()
def find_outliers(
    log: LogFiles, model_folder: str, max_distance: float = OUTLIER_DISTANCE
) -> Report:
    """Find outlier requests in a batch by their distance to the nearest saved centroid."""
    model = ClusterModel.load(log.spark, model_folder)
    flagged_df = model.flag_outliers(
        log.identified_web_logs().dropDuplicates(["log_id"]), max_distance
    )
    return {"outliers": flagged_df.filter("is_outlier").drop("is_outlier")}
