"""Standard report jobs. Each reads and parses its own input log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.analytics import grading, latency, traffic
from logscope.analytics.sql_view import DEFAULT_VIEW, LogView
from logscope.errors import plain_input_errors
from logscope.functions.grades import STANDARD_SCALE, GradeRule, GradeScale
from logscope.ingest.status_store import PARTITION_COLUMN, benchmark_partition_pruning
from logscope.jobs import Report
from logscope.ml.clusters import Clustering
from logscope.ml.error_model import MODEL_CONFIGS
from logscope.ml.holdout import ModelReport, train_and_test
from logscope.operators.reuse import cached, materialize
from logscope.schemas import OUTCOME_FIELDS, TIMED_OUTCOME_FIELDS, WEB_LOG_FIELDS
from logscope.sources.log_files import LogFiles
from logscope.timing import Stopwatch

# Maps each grouping column to the report key that downstream consumers expect.
SECTION_NAMES = {
    "method": "request_by_method",
    "path": "requests_by_path",
    "status_code": "requests_by_status_code",
}


@plain_input_errors()
def site_traffic(log: LogFiles) -> Report:
    """Report requests by path and status, average response time and error rate in one scan."""
    with Stopwatch() as timer:
        report = _build_traffic_report(
            log.web_logs(OUTCOME_FIELDS), traffic.SITE_SECTIONS
        )
    return {"elapsed_ms": timer.elapsed_ms, **report}


@plain_input_errors()
def delivered_traffic(log: LogFiles) -> Report:
    """Report site traffic from a folder of CSV files, skipping files with missing columns.

    Each file is read and parsed once for all four results, so no caching is needed.
    """
    with Stopwatch() as timer:
        logs_df = log.typed(log.csv_files().records(WEB_LOG_FIELDS))
        report = _build_traffic_report(logs_df, traffic.SITE_SECTIONS)
    return {"elapsed_ms": timer.elapsed_ms, **report}


@plain_input_errors()
def service_traffic(log: LogFiles) -> Report:
    """Report service calls by method, path and status, with average latency and error rate."""
    return _build_traffic_report(
        log.request_logs(("method", *OUTCOME_FIELDS)), traffic.SERVICE_SECTIONS
    )


@plain_input_errors()
def site_traffic_sql(log: LogFiles, view: str = DEFAULT_VIEW) -> Report:
    """Report site traffic using four SQL queries on a view of the log, which stays registered.

    The view is cached while the queries run to avoid parsing the CSV files four times.
    """
    logs_df = log.web_logs(OUTCOME_FIELDS)
    run_query = LogView(logs_df, view).answer
    with cached(logs_df):
        counts = {
            name: traffic.sort_by_count_desc(materialize(run_query(name)))
            for name in ("requests_by_path", "requests_by_status_code")
        }
        rates = {name: run_query(name).first()[0] for name in traffic.RATES}
    return counts | rates


@plain_input_errors()
def latency_windows(log: LogFiles) -> Report:
    """Rank requests by latency within each path and compute a global three-row moving average."""
    logs_df = log.numbered_web_logs(("timestamp", "path", "response_time_ms"))
    return {
        "path_response_time_rank": latency.rank_by_latency(logs_df),
        "moving_average_response_time": latency.compute_moving_average_series(logs_df),
    }


@plain_input_errors()
def speed_grades(
    log: LogFiles, rule: GradeScale | GradeRule = STANDARD_SCALE
) -> Report:
    """Count requests per speed grade, most frequent first."""
    counts_df = grading.count_by_grade(log.web_logs(("response_time_ms",)), rule)
    return {"requests_by_grade": traffic.sort_by_count_desc(materialize(counts_df))}


@plain_input_errors()
def partition_reads(
    log: LogFiles, folder: str, column: str = PARTITION_COLUMN, value: object = 200
) -> Report:
    """Write the log partitioned by a column, then time a full and a single-partition count."""
    logs_df = log.web_logs()
    full_read, pruned_read = benchmark_partition_pruning(
        logs_df, folder, column, value
    ).collect()
    return {
        "full_read": {name: full_read[name] for name in ("count", "elapsed_ms")},
        "partition_read": {
            name: pruned_read[name] for name in (column, "count", "elapsed_ms")
        },
        "stored_in": folder,
    }


@plain_input_errors()
def request_clusters(log: LogFiles, k: int = 3) -> Report:
    """Summarize k request clusters by path, status and response time, with ten sample requests."""
    clustering = Clustering(log.numbered_web_logs(OUTCOME_FIELDS), k)
    return {"cluster_summary": clustering.summary(), "samples": clustering.samples()}


@plain_input_errors()
def logistic(log: LogFiles) -> Report:
    """Evaluate a logistic error model with path and response time features on a holdout set."""
    return _build_model_report(log, "plain")


@plain_input_errors()
def logistic_before_after(log: LogFiles) -> Report:
    """Compare the baseline logistic model to one with an hour feature and a lower 0.3 threshold."""
    logs_df = log.numbered_web_logs(TIMED_OUTCOME_FIELDS)
    before, after = train_and_test(
        logs_df, MODEL_CONFIGS["plain"], MODEL_CONFIGS["hour"]
    )
    return {
        "before": _metrics_and_samples(before),
        "after": _metrics_and_samples(after),
    }


@plain_input_errors()
def logistic_weighted(log: LogFiles) -> Report:
    """Evaluate the logistic model with balanced class weights to improve recall on rare errors."""
    return _build_model_report(log, "weighted")


@plain_input_errors()
def boosted_trees(log: LogFiles) -> Report:
    """Evaluate gradient-boosted trees with path and response time features on a holdout set."""
    return _build_model_report(log, "trees")


def _build_traffic_report(logs_df: DataFrame, sections: Sequence[str]) -> Report:
    metrics_df = materialize(traffic.compute_section_metrics(logs_df, sections))
    section = F.col("section")
    counts = {
        SECTION_NAMES[column]: traffic.sort_by_count_desc(
            metrics_df.filter(section == column).select(column, "count")
        )
        for column in sections
    }
    return (
        counts
        | metrics_df.filter(section == traffic.TOTAL)
        .select(*traffic.RATES)
        .first()
        .asDict()
    )


def _build_model_report(log: LogFiles, recipe: str) -> Report:
    (model_report,) = train_and_test(
        log.numbered_web_logs(OUTCOME_FIELDS), MODEL_CONFIGS[recipe]
    )
    return _metrics_and_samples(model_report)


def _metrics_and_samples(model_report: ModelReport) -> Report:
    return {
        **model_report.metrics.reported(),
        "samples": model_report.samples().drop("log_id"),
    }
