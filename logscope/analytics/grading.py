"""Classify requests into latency grades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.analytics.traffic import count_requests
from logscope.errors import require_columns
from logscope.functions.grades import (
    STANDARD_SCALE,
    GradeRule,
    GradeScale,
    grade_by_rule,
)
from logscope.functions.requests import route


def with_grade(
    logs: DataFrame, rule: GradeScale | GradeRule = STANDARD_SCALE
) -> DataFrame:
    """Add a grade column using a GradeScale or a function that maps milliseconds to a label.

    A GradeScale is evaluated in the JVM. In both cases, a null response time yields a null grade.
    """
    require_columns(logs, "response_time_ms")
    latency = F.col("response_time_ms")
    grade = (
        rule.grade(latency)
        if isinstance(rule, GradeScale)
        else grade_by_rule(rule, latency)
    )
    return logs.withColumn("grade", grade)


def count_by_grade(
    logs: DataFrame, rule: GradeScale | GradeRule = STANDARD_SCALE
) -> DataFrame:
    """Count requests per grade, sorted by descending count."""
    return count_requests(with_grade(logs, rule), "grade")


def count_grades_by_route(
    logs: DataFrame, scale: GradeScale = STANDARD_SCALE
) -> DataFrame:
    """Count distinct paths, total requests and requests per grade for each route.

    Pre-aggregating by path evaluates the route pattern once per path instead of once per request.
    """
    level = F.col("level")
    count_exprs = {
        "count": F.count("*"),
        "fast": F.count_if(level == 0),
        "normal": F.count_if(level == 1),
        "slow": F.count_if(level == 2),
        "ungraded": F.count_if(level.isNull()),
    }
    return (
        logs.select("path", scale.level(F.col("response_time_ms")).alias("level"))
        .groupBy("path")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy(route(F.col("path")).alias("route"))
        .agg(
            F.count("path").alias("paths"),
            *(F.sum(name).alias(name) for name in count_exprs)
        )
    )
