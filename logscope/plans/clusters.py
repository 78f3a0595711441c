"""Queries that cluster requests by path, status and response time.

jobs.reports.request_clusters accepts CSV files and any k; jobs.models trains and applies a saved
clustering model in separate runs.
"""

from pyspark.sql import DataFrame, SparkSession

from logscope.folders import create_work_folder
from logscope.ml.clusters import (
    Clustering,
    ClusterModel,
    clusters_from_grades,
    compare_cluster_counts,
)
from logscope.sources.tables import read_logs


def request_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three request clusters and return their sizes, response times and centroids."""
    return Clustering(read_logs(spark, data_dir)).summary()


def request_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster assignment of each request with no missing features."""
    return Clustering(read_logs(spark, data_dir)).assignments()


def kmeans_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten sample clustered requests, ordered by cluster ID."""
    return Clustering(read_logs(spark, data_dir)).samples()


def grade_seeded_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters initialized from the three speed grades, so IDs are stable across runs."""
    return clusters_from_grades(read_logs(spark, data_dir))


def cluster_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models for k from 2 to 8 and flag the one with the best cluster separation."""
    return compare_cluster_counts(read_logs(spark, data_dir))


def new_log_cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the model, then assign the new batch to clusters and flag outliers."""
    model_dir = create_work_folder(spark, "clusters")
    Clustering(read_logs(spark, data_dir)).model.save(model_dir)

    model = ClusterModel.load(spark, model_dir)
    new_logs_df = read_logs(spark, data_dir, "new_web_logs").dropDuplicates(["log_id"])
    scored_df = model.flag_outliers(new_logs_df).withColumn(
        "centres", model.centres_column()
    )
    return scored_df.select("log_id", "cluster", "distance", "is_outlier", "centres")
