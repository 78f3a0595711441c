"""Tokenize DataFrames of documents without a shuffle: each task encodes its own partition."""

from functools import partial
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession

from logscope import folders
from logscope.errors import require_columns
from logscope.llm.bpe.codec import Codec
from logscope.llm.bpe.vocabulary import Vocabulary
from logscope.llm.common import tasks


class Tokenizer:
    """A byte-level BPE tokenizer whose output matches the tokenizers library.

    Special tokens are recognized in the text but never added. Null and empty texts produce no
    tokens. Each row is encoded independently, regardless of its doc_id.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        # The broadcast is only as large as the vocabulary, and workers reuse it across tasks.
        self._codec = spark.sparkContext.broadcast(Codec(vocabulary))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Self:
        """Load a tokenizer JSON file from a local path or any URL that Spark can read."""
        content = (
            folders.read_text(spark, path)
            if "://" in path
            else Path(path).read_text("utf-8")
        )
        return cls(spark, Vocabulary.from_json(content))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode (doc_id, text) rows to (doc_id, ids)."""
        require_columns(docs, "doc_id", "text")
        return docs.select("doc_id", self.token_ids().alias("ids"))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode (doc_id, ids) to (doc_id, text). Nulls and unknown ids decode to empty strings."""
        require_columns(encoded, "doc_id", "ids")
        text = tasks.per_value(partial(_decode, self._codec), "string", encoded["ids"])
        return encoded.select("doc_id", text.alias("text"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, returning (doc_id, ids, decoded)."""
        require_columns(docs, "doc_id", "text")
        schema = "ids array<int>, decoded string"
        result = tasks.per_value(
            partial(_round_trip, self._codec), schema, tasks.sanitize_text()
        )
        return docs.select("doc_id", result.alias("both")).select("doc_id", "both.*")

    def token_ids(self, column: str = "text") -> Column:
        """Return the token ids for a text column."""
        return tasks.per_value(
            partial(_encode, self._codec), "array<int>", tasks.sanitize_text(column)
        )

    def token_count(self, column: str = "text") -> Column:
        """Return the per-row token count for a text column."""
        return tasks.per_value(
            partial(_count_tokens, self._codec), "int", tasks.sanitize_text(column)
        )


def _encode(codec: Broadcast[Codec], texts: pa.Array) -> pa.Array:
    return codec.value.encode(texts)


def _decode(codec: Broadcast[Codec], ids: pa.Array) -> pa.Array:
    return codec.value.decode(ids)


def _count_tokens(codec: Broadcast[Codec], texts: pa.Array) -> pa.Array:
    return pc.list_value_length(codec.value.encode(texts))


def _round_trip(codec: Broadcast[Codec], texts: pa.Array) -> pa.Array:
    ids = codec.value.encode(texts)
    return pa.StructArray.from_arrays(
        [ids, codec.value.decode(ids)], ["ids", "decoded"]
    )
