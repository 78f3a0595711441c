"""Split labelled documents into training and held-out evaluation sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.errors import require_columns

FOLDS = 5
OVERSAMPLE_MARGIN = 1000


def is_held_out() -> Column:
    """Return whether a row is in the 20% of doc_ids held out from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return (doc_id, text, label) for a deterministic sample of at most max_examples doc_ids.

    Held-out rows, null ids and labels other than 0 and 1 are excluded. If a document has multiple
    labels, the highest is used. Sampling happens before any text is read.
    """
    require_columns(docs, "doc_id", "text")
    require_columns(labels, "doc_id", label_col)
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    labelled = (
        int_labels.filter(F.col("label").isin(0, 1) & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Sample the lowest hashes. Prefilter so that only likely candidates reach the final top-k task.
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    fraction = (2 * max_examples + OVERSAMPLE_MARGIN) / max(labelled.count(), 1)
    sample = (
        labelled.filter(id_hash <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return (doc_id, held_out, score, predicted) for every row."""
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
