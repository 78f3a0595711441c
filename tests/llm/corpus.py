"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "two words",
    "ÉCOLE İstanbul ẞ",
    "école i̇stanbul ß",
    "nul\x00inside and\u00a0no-break\u2028separators",
    "😀 𝒜 漢字 e\u0301",
    "x" * 50_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """bucket cluster component_id count fingerprint group_size held_out host keep_id
    kept label length mask n n_tokens node rank salt score section shard spans text_sha256
    wrapper"""


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose column name collisions."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    batch = pa.RecordBatch.from_struct_array(pa.array(map(tuple, rows), row_type))
    df = spark.createDataFrame(
        pa.table(batch) if len(batch) else [], schema
    ).repartition(3)
    extra_cols = [
        name for name in CONFLICTING_COLUMN_NAMES.split() if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_cols))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential doc_ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs."""
    return table(spark, rows, "doc_id long, text string")


def prose(seed: int, words: int = 60) -> str:
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    )
    return " ".join(sentences)
