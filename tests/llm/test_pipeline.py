"""Tests for the corpus pipeline. The toxic text and password in the test data are synthetic."""

import json

import pytest
from pyspark import TaskContext

import corpus_pipeline
from logscope.llm.common import tasks
from logscope.llm.queries import load_standard_tokenizer
from logscope.operators.reuse import materialize
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import prose, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG_TEXT = prose(2, 20_000)
TEXTS = {
    1: prose(1),
    2: prose(1).upper(),
    3: LONG_TEXT,
    4: LONG_TEXT + " One more.",
    5: prose(5) + " You idiot.",
    6: prose(6) + " password=hunter22 and more",
    7: None,
    8: "",
    None: prose(9),
}
EXPECTED_IDS_BY_STAGE = {
    "toxicity": [1, 2, 2, 3, 4, 6, 7, 8, None],
    "exact_dedup": [2, 3, 4, 6, 8, None],
    "simhash_near_dedup": [2, 3, 6, 8, None],
    "secret_scan": [2, 3, 6, 8, None],
}


def make_data_dir(spark, data_dir, doc_ids):
    docs = [
        (n, TEXTS[n], None, "web" if n else None, len(TEXTS[n] or "")) for n in doc_ids
    ]
    table(spark, docs, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n == 5)) for n in doc_ids]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    return make_data_dir(spark, tmp_path_factory.mktemp("corpus"), [*TEXTS, 2])


def test_each_stage_removes_only_targeted_content(spark, planted_dir):
    docs_df = input_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            rows(docs_df.select("doc_id")), [(n,) for n in EXPECTED_IDS_BY_STAGE[name]]
        )
    texts = [
        TEXTS[n].replace("hunter22", "[REDACTED]")
        for n in EXPECTED_IDS_BY_STAGE["secret_scan"]
    ]
    assert_same_rows(
        rows(docs_df.select("text", "n_chars")), [(text, len(text)) for text in texts]
    )


def test_python_task_retries_do_not_change_packing_plan(
    spark, planted_dir, monkeypatch
):
    baseline = rows(corpus_pipeline.run(spark, planted_dir))
    assert {row[0] for row in baseline} == set(EXPECTED_IDS_BY_STAGE["secret_scan"])
    original_per_value = tasks.per_value

    def flaky_per_value(func, *args):
        def fail_first_attempt(values):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost by the test")
            return func(values)

        return original_per_value(fail_first_attempt, *args)

    monkeypatch.setattr(tasks, "per_value", flaky_per_value)
    assert_same_rows(rows(corpus_pipeline.run(spark, planted_dir)), baseline)


def test_output_sequences_decode_to_cleaned_documents(
    spark, planted_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", planted_dir, str(tmp_path)])
    corpus_pipeline.main()
    *cleaning_reports, sequences_report = json.loads(capsys.readouterr().out)
    assert [report["rows"] for report in cleaning_reports] == [
        *map(len, EXPECTED_IDS_BY_STAGE.values())
    ]

    chunks, token_ids_by_doc = [], {}
    for _, ids, chunk_metadata in rows(spark.read.parquet(sequences_report["path"])):
        for doc_id, first_token, n_tokens in map(dict.values, chunk_metadata):
            chunks.append((first_token, doc_id, ids[:n_tokens]))
            ids = ids[n_tokens:]
    for _, doc_id, ids in sorted(chunks, key=lambda chunk: chunk[0]):
        token_ids_by_doc.setdefault(doc_id, []).extend(ids)
    encoded_df = table(spark, token_ids_by_doc.items(), "doc_id long, ids array<int>")
    nonempty_doc_ids = [n for n in EXPECTED_IDS_BY_STAGE["secret_scan"] if TEXTS[n]]
    expected = {n: TEXTS[n].replace("hunter22", "[REDACTED]") for n in nonempty_doc_ids}
    assert dict(rows(load_standard_tokenizer(spark).decode(encoded_df))) == expected


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, make_data_dir(spark, tmp_path, []))) == []
