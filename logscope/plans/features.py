"""Queries for model features, labels and the train/test split."""

from pyspark.sql import DataFrame, SparkSession

from logscope.ml import labels
from logscope.ml.drift import feature_drift
from logscope.ml.features import standardized_features
from logscope.ml.path_index import count_paths, index_paths
from logscope.plans.shared_sql import DELIVERED_LOGS, IS_ERROR, WEB_LOGS
from logscope.sources.tables import read_logs


def path_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all paths by descending frequency."""
    return index_paths(count_paths(read_logs(spark, data_dir)))


PATH_INDEX_SQL = """
    SELECT path, count(*) AS count,
           (row_number() OVER (ORDER BY count(*) DESC, path) - 1)::DOUBLE AS path_index
    FROM web_logs WHERE path IS NOT NULL GROUP BY path"""


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize path index, status, response time and hour, dropping rows where any is null."""
    return standardized_features(read_logs(spark, data_dir))


SCALED_FEATURES_SQL = f"""
    WITH logs AS (
        SELECT * FROM {WEB_LOGS}
        WHERE COLUMNS(['timestamp', 'path', 'status_code', 'response_time_ms']) IS NOT NULL),
    paths AS (
        SELECT path, row_number() OVER (ORDER BY count(*) DESC, path) - 1 AS path_index
        FROM logs GROUP BY path),
    features AS (
        SELECT log_id, path_index, status_code, response_time_ms AS response_time,
               hour(timestamp) AS hour
        FROM logs JOIN paths USING (path))
    SELECT log_id, {", ".join(
        f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_samp({name}) OVER (), 0), 0)"
        f" AS {name}_scaled" for name in ("path_index", "status_code", "response_time", "hour"))}
    FROM features"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's assignment in the deterministic 80/20 train/test split."""
    return labels.with_split(read_logs(spark, data_dir)).select("log_id", "split")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error and non-error requests."""
    return labels.count_classes(read_logs(spark, data_dir))


CLASS_COUNTS_SQL = f"""
    SELECT {IS_ERROR}::DOUBLE AS label, count(*) AS count FROM {WEB_LOGS} GROUP BY ALL"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's label and a weight that gives both classes equal total weight."""
    weighted_df = labels.with_class_weight(read_logs(spark, data_dir))
    return weighted_df.select("log_id", "label", "class_count", "weight")


BALANCED_CLASS_WEIGHTS_SQL = f"""
    SELECT log_id, label, count(*) OVER (PARTITION BY label) AS class_count,
           count(*) OVER () / (2 * nullif(class_count, count(*) OVER ())) AS weight
    FROM (SELECT log_id, {IS_ERROR}::DOUBLE AS label FROM {WEB_LOGS})"""


def new_log_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hour, status and response time drift between the historical log and the new batch."""
    new_logs_df = read_logs(spark, data_dir, "new_web_logs").dropDuplicates(["log_id"])
    return feature_drift(read_logs(spark, data_dir), new_logs_df)


NEW_LOG_FEATURE_DRIFT_SQL = f"""
    WITH banded AS (
        SELECT is_new, unnest(['hour', 'status_code', 'response_time_ms']) AS feature,
               unnest([hour(timestamp),
                       CASE WHEN status_code BETWEEN 100 AND 599 THEN status_code // 100 END,
                       CASE WHEN response_time_ms <= 0 THEN 0 ELSE length(bin(response_time_ms)) END
                      ]) AS band
        FROM (SELECT false AS is_new, * FROM {WEB_LOGS}
              UNION ALL SELECT true, * FROM {DELIVERED_LOGS})),
    shares AS (
        SELECT *, (old + 0.5) / sum(old + 0.5) OVER (PARTITION BY feature) AS old_share,
               (new + 0.5) / sum(new + 0.5) OVER (PARTITION BY feature) AS new_share
        FROM (SELECT feature, count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new
              FROM banded GROUP BY feature, band))
    SELECT feature, sum(old)::BIGINT AS history_rows, sum(new)::BIGINT AS delivery_rows,
           sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index,
           CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'slight'
                ELSE 'strong' END AS shift
    FROM shares GROUP BY feature HAVING history_rows > 0 AND delivery_rows > 0"""
