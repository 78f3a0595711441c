"""Boundary tests for each analysis, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from logscope.analytics import grading, latency, trends, users
from logscope.analytics.incidents import find_incidents
from logscope.functions.grades import STANDARD_SCALE
from tests.builders import web_log
from tests.compare import assert_same_rows, rows

MIDNIGHT = datetime(2025, 3, 4)


def timestamp_at(seconds: int) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def request_at(seconds: int, **fields) -> dict:
    return {"timestamp": timestamp_at(seconds).isoformat(), **fields}


def log_with_response_times(spark, response_times):
    return web_log(spark, [{"response_time_ms": time} for time in response_times])


def collect_in_log_order(df, column: str) -> list:
    return [value for _, value in sorted(rows(df.select("log_id", column)))]


@pytest.mark.parametrize("rule", [STANDARD_SCALE, STANDARD_SCALE.as_rule()])
def test_grade_upper_bounds_are_inclusive(spark, rule):
    graded = grading.with_grade(
        log_with_response_times(spark, [-1, 50, 51, 150, 151, None]), rule
    )
    assert collect_in_log_order(graded, "grade") == [
        "빠름",
        "빠름",
        "보통",
        "보통",
        "느림",
        None,
    ]


def test_route_normalization_replaces_only_fully_numeric_segments(spark):
    paths = ["/catalog/17/reviews", "/catalog/5/reviews", "/1/2", "/v2/17b//"]
    routes = grading.count_grades_by_route(
        web_log(spark, [{"path": path} for path in paths])
    )
    expected = {"/catalog/{id}/reviews": 2, "/{id}/{id}": 1, "/v2/17b//": 1}
    assert dict(rows(routes.select("route", "paths"))) == expected


def test_null_response_times_rank_last_and_stay_in_moving_average_window(spark):
    result = latency.with_rank_and_moving_average(
        log_with_response_times(spark, [9, 9, 3, None, None, None])
    )
    assert collect_in_log_order(result, "rank") == [1, 1, 3, 4, 4, 4]
    assert collect_in_log_order(result, latency.MOVING_AVERAGE) == [9, 9, 7, 6, 3, None]


def test_slowest_requests_include_ties_at_cutoff(spark):
    slowest = latency.find_slowest_requests(
        log_with_response_times(spark, [9, 5, 5, 5, 4, None]), top=2
    )
    assert collect_in_log_order(slowest, "rank") == [1, 2, 2, 2]


def test_spike_requires_three_preceding_response_times_and_exceeds_their_sum(spark):
    response_times = [10, 10, 999, 100, 100, 100, 300, None, 501, 10, 10, 10, 150]
    spikes = latency.find_latency_spikes(log_with_response_times(spark, response_times))
    assert rows(spikes.select("response_time_ms", "baseline_ms")) == [(501, 500 / 3)]


def test_percentiles_are_not_interpolated(spark):
    result = latency.compute_latency_percentiles(
        log_with_response_times(spark, [*range(10, 210, 10), None])
    )
    assert rows(result) == [("/home", 20, 100, 190, 200)]


def test_session_splits_only_when_gap_exceeds_timeout(spark):
    requests = [
        request_at(-900, path="/in"),
        request_at(900, status_code=500),
        request_at(900, path=None),
        request_at(2701, path="/again", status_code=400),
    ]
    assert_same_rows(
        rows(users.sessionize(web_log(spark, requests))),
        [
            ("u1", timestamp_at(-900), timestamp_at(900), "/in", None, 3, 1, False),
            (
                "u1",
                timestamp_at(2701),
                timestamp_at(2701),
                "/again",
                "/again",
                1,
                1,
                True,
            ),
        ],
    )


def test_funnel_steps_count_only_in_order(spark):
    visits = {
        "pays": ["/basket", "/catalog/7", "/home", "/basket", "/pay", "/basket"],
        "fails to pay": ["/catalog", "/basket", "/pay!", "/pay"],
        "pays before the basket": ["/catalog", "/pay!", "/basket"],
        "browses last": ["/basket", "/pay", "/catalog"],
        "never browses": ["/catalogue", "/basket", "/pay"],
    }
    requests = [
        request_at(
            0,
            user_id=user,
            path=step.rstrip("!"),
            status_code=500 if "!" in step else 200,
        )
        for user, steps in visits.items()
        for step in steps
    ]
    assert rows(users.compute_daily_funnel(web_log(spark, requests))) == [
        (MIDNIGHT.date(), 4, 3, 2, 1)
    ]


def test_incident_spans_midnight_and_ends_at_empty_window(spark):
    def make_window(index, errors, successes, path="/pay"):
        statuses = [500] * errors + [200] * successes
        return [
            request_at(300 * index, path=path, status_code=status)
            for status in statuses
        ]

    incident_requests = (
        make_window(-1, 3, 3)
        + make_window(0, 3, 2, "/basket")
        + make_window(2, 5, 0, None)
    )
    too_few_requests = make_window(3, 4, 0)
    too_few_errors = make_window(5, 3, 4)
    assert_same_rows(
        rows(
            find_incidents(
                web_log(spark, incident_requests + too_few_requests + too_few_errors)
            )
        ),
        [
            (timestamp_at(-300), timestamp_at(300), 11, 6, "/basket"),
            (timestamp_at(600), timestamp_at(900), 5, 5, None),
        ],
    )


def test_trend_uses_calendar_days_and_weights_requests_equally(spark):
    days_and_times = [(0, 10), (1, 40), (1, 40), (3, 100)]
    logs = web_log(
        spark,
        [
            request_at(day * 86400, response_time_ms=time)
            for day, time in days_and_times
        ],
    )
    trend = trends.compute_daily_trend({"site": logs})
    assert_same_rows(
        rows(trend.select("day", "count_change", "three_day_avg_response_time_ms")),
        [
            (date(2025, 3, 4), None, 10),
            (date(2025, 3, 5), 1, 30),
            (date(2025, 3, 7), None, 60),
        ],
    )


def test_top_paths_include_ties_and_report_share_of_daily_total(spark):
    logs = web_log(spark, [{"path": path} for path in "aaabbccd"])
    top_paths = trends.find_top_paths_per_day(logs, top=2).drop("day")
    assert_same_rows(
        rows(top_paths), [("a", 3, 1, 3 / 8), ("b", 2, 2, 2 / 8), ("c", 2, 2, 2 / 8)]
    )
