"""Joins for skewed corpora: one key may hold a third of all rows, and text is costly to shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from logscope.operators.joins import with_join_hint
from logscope.operators.reuse import materialize, materialized

# Size of one id in a broadcast hash table.
ID_BYTES = 64
HOT_KEY_ROWS = 100
MAX_HOT_KEYS = 10_000


def skew_aware_left_join(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Left join to a materialized lookup with one narrow row per key, without shuffling hot keys.

    The lookup's `count_col` holds the number of rows per key. Entries for the MAX_HOT_KEYS most
    frequent keys are broadcast; any other key has at most 1 / MAX_HOT_KEYS of the rows.
    """
    hot = (
        lookup.filter(F.col(count_col) > HOT_KEY_ROWS)
        .orderBy(F.desc(count_col), key)
        .limit(MAX_HOT_KEYS)
    )
    cold_rows = df.join(F.broadcast(hot.select(key)), key, "left_anti")
    cold_joined = cold_rows.join(lookup.hint("merge"), key, "left")
    return df.join(F.broadcast(hot), key).unionByName(cold_joined)


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on doc_id against a materialized sparse bitmap with 64 ids per row.

    If the bitmap's measured size allows, it is broadcast and no text is shuffled. This covers any
    subset of 64 million consecutive ids, or a million sparse ones. Otherwise a shuffle hash join
    partitions the documents evenly by id and avoids sorting them.
    """
    word, bit = _bitmap_position(docs)
    bitmap = materialize(
        ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    )
    bitmap = with_join_hint(bitmap, bitmap.count() * ID_BYTES, otherwise="shuffle_hash")
    join_condition = word.eqNullSafe(bitmap["word"]) & (
        bitmap["bits"].bitwiseAND(bit) != 0
    )
    return docs.join(bitmap, join_condition, how)


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter documents by their (doc_id, kept) flags, preserving all columns.

    Rows sharing a doc_id, including null, are retained if any is kept, and deduplicated by text.
    """
    aggregations = F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    per_id = keep_flags.groupBy("doc_id").agg(*aggregations)
    with materialized(per_id.filter(~F.col("kept") | (F.col("n") > 1))) as affected_ids:
        unaffected_docs = filter_by_ids(docs, affected_ids, "left_anti")
        if not affected_ids.filter("kept").count():
            return unaffected_docs
        duplicate_id_docs = filter_by_ids(
            docs, affected_ids.filter("kept"), "left_semi"
        )
    return unaffected_docs.union(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))


def _bitmap_position(docs: DataFrame) -> tuple[Column, Column]:
    """Return a doc_id's word index and bit mask. Null and non-integer ids get their own word."""
    if not isinstance(docs.schema["doc_id"].dataType, IntegralType):
        return F.col("doc_id"), F.lit(1)
    return F.shiftright("doc_id", 6), F.expr(
        "shiftleft(1L, int(coalesce(doc_id, 0) & 63))"
    )
