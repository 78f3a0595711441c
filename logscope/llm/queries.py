"""Run each corpus operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.errors import InputError
from logscope.llm.bpe.tokenizer import Tokenizer
from logscope.llm.common.labels import predictions
from logscope.llm.dedup.exact import find_exact_duplicates
from logscope.llm.dedup.simhash import find_near_duplicates
from logscope.llm.neighbours.search import find_nearest_neighbours
from logscope.llm.packing.sequences import pack_documents
from logscope.llm.quality.classifier import QUALITY_THRESHOLD, fit_quality
from logscope.llm.secret_scan.scanner import SECRET_PATTERNS, RANDOM, find_secrets
from logscope.llm.toxicity.model import TOXICITY_THRESHOLD
from logscope.llm.toxicity.training import fit_toxicity
from logscope.llm.web_pages.extraction import extract_main_text
from logscope.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_ID_DIVISOR = 20
NUM_NEIGHBOURS = 20

EXACT_COPY_GROUPS_SQL = """
    WITH lowered AS (
        SELECT doc_id,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
    SELECT doc_id,
           max(doc_id) OVER copies AS keep_id,
           count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept,
           sha256(text) AS text_sha256
    FROM lowered
    WINDOW copies AS (PARTITION BY text)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group and the id retained for that group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate connected component."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of known-pattern secrets, and all spans as text, per document."""
    findings = find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    )
    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM)
    return findings.select(
        "doc_id",
        *(
            _count_spans_of_kind(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = load_standard_tokenizer(spark).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a weighted grammar fitted to the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return predictions(docs, model.score(), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with an additive model fitted to the labels."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return predictions(docs, classifier.score(), QUALITY_THRESHOLD)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a plan that packs all documents into 2,048-token training sequences."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), load_standard_tokenizer(spark)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vec_id that is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_DIVISOR == 0)
    return find_nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)


def load_standard_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the byte-level tokenizer (50,257 ids) from tokenizer_dir (default: $TOKENIZER_DIR)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Tokenizer.from_file(spark, f"{tokenizer_dir}/{TOKENIZER_FILE}")


def _count_spans_of_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")
