"""Tests for parsing integers and timestamps from log text. The malformed values are synthetic."""

import itertools
import re
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logscope.errors import InputError, MissingColumnError, plain_input_errors
from logscope.functions.fields import format_timestamp, parse_int, parse_timestamp
from logscope.sources.prepare import parse_logs
from tests.builders import make_raw_log, web_log
from tests.compare import rows
from tests.odd_tables import EDGE_CASE_NUMBERS, EDGE_CASE_TIMESTAMPS


def plain_int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII):
        return None
    return int(text) if -(2**31) <= int(text) < 2**31 else None


def plain_seconds(text):
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", text, re.ASCII
    ):
        return None
    try:
        return int(datetime(*map(int, re.split("[-T:]", text)), tzinfo=UTC).timestamp())
    except ValueError:
        return None


def find_parse_mismatches(spark, inputs, column, reference_parser):
    parsed = rows(
        spark.createDataFrame(pa.table({"text": inputs})).select("text", column)
    )
    return [(text, value) for text, value in parsed if value != reference_parser(text)]


def test_parse_int_matches_reference_parser(spark):
    alphabet = "07+-. \t\n\x00\x1f\x7fe\xa0٣"
    short_strings = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    inputs = [
        *short_strings,
        *EDGE_CASE_NUMBERS,
        "0" * 40 + "1",
        "9" * 40,
        "-2147483649",
        "10L",
        "0x10",
    ]
    assert find_parse_mismatches(spark, inputs, parse_int("text"), plain_int) == []


def test_parse_timestamp_matches_reference_on_two_character_mutations(spark):
    valid = "2024-02-29T23:59:59"
    alphabet = "0 -:.TZ+"
    mutations = [
        valid[:i] + first + valid[i + 1 : j] + second + valid[j + 1 :]
        for i, j in itertools.combinations(range(len(valid)), 2)
        for first in alphabet + valid[i]
        for second in alphabet + valid[j]
    ]
    same_length = ["2024-2-2T3:5:5+0100", "2024-02-29T3:5:5UTC", "2024-02-29T1:2:3.45"]
    inputs = [
        *mutations,
        *same_length,
        *EDGE_CASE_TIMESTAMPS,
        "0001-01-01T00:00:00",
        "9999-12-31T23:59:59",
    ]
    assert (
        find_parse_mismatches(
            spark, inputs, F.unix_seconds(parse_timestamp("text")), plain_seconds
        )
        == []
    )


def test_timestamp_parse_and_format_round_trip(spark):
    inputs = [
        text for text in EDGE_CASE_TIMESTAMPS if plain_seconds(text) is not None
    ] + [None]
    assert (
        find_parse_mismatches(
            spark, inputs, format_timestamp(parse_timestamp("text")), lambda t: t
        )
        == []
    )


def test_strict_parsing_reports_malformed_value(spark):
    raw_df = make_raw_log(spark, [{}, {"response_time_ms": "87ms"}])
    with pytest.raises(InputError, match="unreadable response_time_ms: '87ms'"):
        with plain_input_errors():
            parse_logs(raw_df, strict=True).select("path").collect()


def test_strict_parsing_allows_nulls(spark):
    raw_df = make_raw_log(
        spark, [{"timestamp": None, "status_code": " 200 ", "response_time_ms": None}]
    )
    assert rows(parse_logs(raw_df, strict=True)) == [
        (0, None, "u1", "/home", 200, None)
    ]


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnError, match="timestamp, status_code"):
        parse_logs(make_raw_log(spark, [{}]).drop("status_code", "timestamp"))


def test_other_columns_and_typed_fields_pass_through(spark):
    typed_df = web_log(spark, [{}]).withColumnRenamed("user_id", "method")
    assert parse_logs(typed_df).schema == typed_df.schema
    assert rows(parse_logs(typed_df)) == rows(typed_df)


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    ntz_df = make_raw_log(spark, [{}]).withColumn(
        "timestamp", F.to_timestamp_ntz("timestamp")
    )
    assert rows(parse_logs(ntz_df).select("timestamp")) == [(datetime(2025, 3, 3, 10),)]
