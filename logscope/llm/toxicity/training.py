"""Learn the grammar's slurs and weights from document-level labels.

Spark counts every word and stem by label to select candidate slurs, then runs the grammar with
them. A sparse logistic regression on the matches keeps the candidates that predict the labels.
This excludes harmless words that merely appear in a heavily duplicated toxic document.
"""

from functools import partial
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import tasks
from logscope.llm.common.labels import sample_training_examples
from logscope.llm.common.ragged import lengths_to_offsets
from logscope.llm.toxicity.matching import FACTOR_BITS, Matches, Tokens, find_matches
from logscope.llm.toxicity.model import PRIOR_TERMS, ToxicityModel
from logscope.llm.toxicity.weights import WeightFit
from logscope.operators.reuse import materialized

BATCHES_PER_AGGREGATION = 4
MIN_TOXIC_FAMILIES = 2
MIN_TOXIC_SHARE = 0.6
NUM_FACTOR_PATTERNS = 2 ** len(FACTOR_BITS)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = 50_000
) -> ToxicityModel:
    """Fit a model on at most max_examples labelled documents, excluding the holdout set.

    Every term with enough support is a candidate. With no examples, returns the default model.
    """
    sample = sample_training_examples(docs, labels, label, max_examples)
    family = F.when(F.col("label") == 1, _family()).otherwise(0)
    sample = sample.withColumn("text", tasks.sanitize_text()).withColumn(
        "family", family
    )
    with materialized(sample) as examples:
        terms = list(dict.fromkeys([*PRIOR_TERMS, *_candidate_terms(examples)]))
        count_matches = partial(_matches_per_text, terms=pa.array(terms))
        matches = tasks.per_value(
            count_matches, "array<struct<code long, count long>>", F.col("text")
        )
        table = examples.select(
            "doc_id", "label", "family", matches.alias("matches")
        ).toArrow()

    table = table.sort_by("doc_id")
    match_lists = table["matches"].combine_chunks()
    codes, counts = (
        match_lists.flatten().field(name).to_numpy() for name in ("code", "count")
    )
    decoded_matches = Matches(
        pc.list_parent_indices(match_lists).to_numpy(),
        *np.divmod(codes, NUM_FACTOR_PATTERNS),
    )
    fit = WeightFit(terms, decoded_matches, counts, table["label"].to_numpy())
    fit.trust_attested_terms(table["family"].to_numpy())
    return fit.run()


def _family() -> Column:
    """Compute a family ID that near-duplicate texts usually share: the MinHash of word bigrams."""
    words = F.split("text", r"\s+")
    bigram_hashes = F.zip_with(
        words, F.array_prepend(words, ""), lambda a, b: F.xxhash64(a, b)
    )
    return F.array_min(bigram_hashes)


def _candidate_terms(examples: DataFrame) -> list[str]:
    """Return terms that occur mostly in toxic texts and in multiple toxic families, best first.

    Near-duplicates cannot separate slurs from other words, so each family counts once as support.
    """
    schema = "term string, family long, toxic long, texts long"
    partial_counts = tasks.map_partition_batches(examples, _count_terms, schema)
    toxic, texts, families = map(F.col, ("toxic", "texts", "families"))
    sums = (F.sum(name).alias(name) for name in ("toxic", "texts"))
    support = F.count_distinct(F.when(toxic > 0, F.col("family"))).alias("families")
    totals = partial_counts.groupBy("term").agg(*sums, support)
    candidates = totals.filter(
        (families >= MIN_TOXIC_FAMILIES) & (toxic >= MIN_TOXIC_SHARE * texts)
    )
    return [
        term
        for _, term in sorted(
            candidates.select(-families * toxic / texts, "term").collect()
        )
    ]


def _count_terms(batches: tasks.Batches) -> tasks.Batches:
    """Count toxic and total texts per (term, family), pre-aggregating several batches at a time."""
    for batch_group in batched(batches, BATCHES_PER_AGGREGATION):
        partial_counts = []
        for batch, label in product(batch_group, (0, 1)):
            labelled = batch.filter(pc.equal(batch["label"], label))
            families = labelled["family"].to_numpy()
            for texts in tasks.slices(labelled["text"]):
                partial_counts.append(
                    _count_texts_per_term(texts, families[: len(texts)], label)
                )
                families = families[len(texts) :]
        keys = ["term", "family"]
        sums = [("toxic", "sum"), ("texts", "sum")]
        totals = (
            pa.concat_tables(partial_counts)
            .group_by(keys, use_threads=False)
            .aggregate(sums)
        )
        yield from totals.rename_columns([*keys, "toxic", "texts"]).to_batches()


def _count_texts_per_term(
    texts: pa.Array, families: np.ndarray, label: int
) -> pa.Table:
    tokens, partial_counts = Tokens.of(texts), []
    families, family_by_text = np.unique(families, return_inverse=True)
    for form in tokens.term_forms():
        encoded = form.dictionary_encode(null_encoding="encode")
        terms = encoded.dictionary
        term_lookup = encoded.indices.to_numpy().astype(np.int64)
        pairs = np.sort(term_lookup[tokens.numbers] * len(texts) + tokens.owners)
        term_indices, text_indices = np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], len(texts)
        )
        keys, counts = np.unique(
            term_indices * len(families) + family_by_text[text_indices],
            return_counts=True,
        )
        term, family = np.divmod(keys, len(families))
        key_columns = {"term": terms.take(term), "family": families[family]}
        partial_counts.append(
            pa.table({**key_columns, "toxic": counts * label, "texts": counts})
        )
    return pa.concat_tables(partial_counts).drop_null()


def _matches_per_text(texts: pa.Array, terms: pa.Array) -> pa.Array:
    matches = find_matches(texts, terms)
    code_count = len(terms) * NUM_FACTOR_PATTERNS
    keys = (
        matches.owners * code_count
        + matches.terms * NUM_FACTOR_PATTERNS
        + matches.patterns
    )
    keys, counts = np.unique(keys, return_counts=True)
    entries = pa.StructArray.from_arrays([keys % code_count, counts], ["code", "count"])
    offsets = lengths_to_offsets(np.bincount(keys // code_count, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
