"""Turn raw documents into packed training sequences: filter, deduplicate, redact, pack.

Each stage takes (spark, docs, data directory) and processes all of docs. All but the last preserve
the input columns. Null text is treated as empty, so null and empty texts deduplicate to one row.
Repeated rows count as exact duplicates, and every stage accepts an empty DataFrame.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.dedup.exact import drop_exact_duplicates
from logscope.llm.dedup.simhash import drop_near_duplicates
from logscope.llm.packing.sequences import materialize_sequences, pack_documents
from logscope.llm.queries import load_standard_tokenizer
from logscope.llm.secret_scan.scanner import redact_secrets
from logscope.llm.stages import StoredStage, run_resumably
from logscope.llm.toxicity.model import drop_toxic
from logscope.llm.toxicity.training import fit_toxicity
from logscope.operators.reuse import materialize, release
from logscope.session import build_session
from logscope.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a grammar fitted on the labelled documents in sf_dir."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(training_docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the largest doc_id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest doc_id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and adjust n_chars to match. No documents are dropped."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    n_chars = F.col("n_chars")
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted = redact_secrets(docs.withColumn("n_chars", n_chars - text_length))
    return redacted.withColumn("n_chars", n_chars + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the sequence packing plan, with one row per document chunk."""
    return pack_documents(docs, load_standard_tokenizer(spark))


def fill(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Materialize the packing plan as one row per training sequence, including its tokens."""
    return materialize_sequences(docs, load_standard_tokenizer(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in sf_dir.

    Each stage's output is written as Parquet to shared scratch space, so losing an executor
    recomputes at most one stage. It is released once the next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous)
    return docs


def build(spark: SparkSession, data_dir: str, folder: str) -> list[StoredStage]:
    """Write each stage's documents and the final tokenized sequences to an output folder.

    Rerunning an interrupted build resumes from the first incomplete stage.
    """
    return run_resumably(spark, [*STAGES[:-1], ("sequences", fill)], data_dir, folder)


def main() -> None:
    """Run the build from the CLI and print each stage's output folder and row count as JSON."""
    parser = argparse.ArgumentParser(description=build.__doc__)
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("folder", help="a new folder, or that of a build to go on with")
    args = parser.parse_args()
    stored_stages = build(build_session(), args.data_dir, args.folder)
    print(json.dumps([stage._asdict() for stage in stored_stages], indent=2))


if __name__ == "__main__":
    main()
