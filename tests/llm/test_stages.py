"""Tests for resuming a multi-stage pipeline after a failure."""

import pytest
from pyspark.sql import functions as F

from logscope.errors import InputError
from logscope.llm.stages import run_resumably
from tests.compare import rows


def odd_ids(spark, docs, data_dir):
    return docs.filter("doc_id % 2 = 1")


def small_ids(spark, docs, data_dir):
    return docs.filter("doc_id < 5")


def failing_midway(spark, docs, data_dir):
    return docs.filter(
        F.assert_true(F.col("doc_id") < 9, "stopped by the test").isNull()
    )


@pytest.fixture
def corpus_dir(spark, tmp_path):
    spark.range(0, 10, 1, 2).toDF("doc_id").write.parquet(
        f"{tmp_path}/data/documents.parquet"
    )
    return f"{tmp_path}/data"


def test_rerun_resumes_from_failed_stage(spark, corpus_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    with pytest.raises(Exception, match="stopped by the test"):
        run_resumably(
            spark, [("odd", odd_ids), ("small", failing_midway)], corpus_dir, output_dir
        )
    stages = [("odd", failing_midway), ("small", small_ids)]
    checkpoints = run_resumably(spark, stages, corpus_dir, output_dir)
    assert [(stage.name, stage.rows) for stage in checkpoints] == [
        ("odd", 5),
        ("small", 2),
    ]
    assert sorted(rows(spark.read.parquet(checkpoints[-1].path))) == [(1,), (3,)]


def test_rejects_changed_stages_changed_input_and_unrelated_output_dir(
    spark, corpus_dir, tmp_path
):
    output_dir = f"{tmp_path}/out"
    stages = [("odd", odd_ids)]
    run_resumably(spark, stages, corpus_dir, output_dir)
    with pytest.raises(InputError):
        run_resumably(spark, [("small", small_ids)], corpus_dir, output_dir)
    with pytest.raises(InputError):
        run_resumably(spark, stages, corpus_dir, corpus_dir)
    spark.range(1).toDF("doc_id").write.mode("append").parquet(
        f"{corpus_dir}/documents.parquet"
    )
    with pytest.raises(InputError):
        run_resumably(spark, stages, corpus_dir, output_dir)
