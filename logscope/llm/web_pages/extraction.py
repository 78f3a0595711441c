"""Infer a wrapper from all pages of each host, and use it to extract every page's main text.

Each task first pre-aggregates its pages by shape. A host's shapes are then merged in a
deterministic tree aggregation, so a skewed host is spread across many tasks and its wrapper does
not depend on the partitioning.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.errors import require_columns
from logscope.llm.common import tasks
from logscope.llm.web_pages.main_text import main_text
from logscope.llm.web_pages.markup import tokenize
from logscope.llm.web_pages.wrappers import Term, generalise, build_page_wrapper
from logscope.operators.joins import with_join_hint
from logscope.operators.reuse import materialize

PARTIAL_SCHEMA = "host string, shape long, pages long, wrapper string"
TEXT_SCHEMA = "page_id long, url string, text string, n_chars long"
MAX_SHAPES_PER_TASK = 500
# Maximum number of tasks per host at each level of the aggregation tree.
BRANCHES_PER_LEVEL = (256, 1)
PAGES_PER_SALT = 2000
# Larger wrappers are sent as one row ahead of their pages instead of being joined to every page.
JOINED_WRAPPER_BYTES = 2**16
HOST_BYTES = 320


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or an empty string if the URL is null or has no host."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Aggregate (url, html) rows into (host, pages, wrapper). Parse wrappers with Term.from_json.

    A wrapper retains every term of its host, because separating static text from article text
    requires statistics over all pages. Its size therefore grows with the number of distinct layouts
    on the host.
    """
    require_columns(pages, "url", "html")
    host_pages = pages.select(*_host_and_html()).filter("host != ''")
    partials = tasks.map_partition_rows(host_pages, _aggregate_by_shape, PARTIAL_SCHEMA)
    for num_branches in BRANCHES_PER_LEVEL:
        branch = (F.col("shape") % num_branches).alias("branch")
        shuffled = partials.select("host", branch, "shape", "wrapper").repartition(
            "host", "branch"
        )
        ordered = shuffled.sortWithinPartitions("host", "branch", "shape")
        partials = tasks.map_partition_rows(
            ordered, _merge_partial_wrappers, PARTIAL_SCHEMA
        )
    return partials.drop("shape")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Map each (page_id, url, html) row to (page_id, url, text, n_chars).

    The text is empty if the html is null or contains no article. A page with no host, or whose host
    has no wrapper, is processed without host statistics. Duplicate rows are preserved. Wrappers are
    inferred from the input pages unless a precomputed table is provided.
    """
    require_columns(pages, "page_id", "url", "html")
    wrappers = materialize(infer_wrappers(pages)) if wrappers is None else wrappers
    host_pages = pages.select(F.col("page_id").cast("long"), "url", *_host_and_html())
    is_oversized = F.octet_length("wrapper") > JOINED_WRAPPER_BYTES
    oversized = wrappers.filter(is_oversized).withColumn("salts", _salt_count())
    if not (oversized_count := oversized.count()):
        return _extract_texts(_join_wrappers(host_pages, wrappers))
    hosts = with_join_hint(
        oversized.select("host", "salts"), oversized_count * HOST_BYTES
    )
    joined = _join_wrappers(
        host_pages.join(hosts, "host", "left_anti"), wrappers.filter(~is_oversized)
    )
    return _extract_texts(joined).union(
        _extract_texts(_prepend_wrapper_rows(host_pages.join(hosts, "host"), oversized))
    )


def _extract_texts(pages_with_wrappers: DataFrame) -> DataFrame:
    rows = pages_with_wrappers.select("page_id", "url", "html", "wrapper")
    return tasks.map_partition_rows(rows, _extract_partition, TEXT_SCHEMA)


def _host_and_html() -> list[Column]:
    return [
        extract_host(F.col("url")).alias("host"),
        tasks.sanitize_text("html").alias("html"),
    ]


def _join_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Left-join wrappers to pages, broadcasting if small enough. Otherwise salting limits skew."""
    salted = wrappers.withColumn("salts", _salt_count())
    entry_bytes = F.octet_length("host") + 64
    total_bytes, skewed_bytes = salted.agg(
        F.sum(F.col("salts") * (entry_bytes + F.octet_length("wrapper"))),
        F.sum(F.when(F.col("salts") > 1, entry_bytes)),
    ).first()
    skewed_hosts = with_join_hint(
        salted.filter("salts > 1").select("host", "salts"), skewed_bytes or 0
    )
    num_salts = F.when(F.col("host") == "", 2**31).otherwise(
        F.coalesce("salts", F.lit(1))
    )
    salt = tasks.shard_by_hash(num_salts, "page_id", "url")
    salted_pages = pages.join(skewed_hosts, "host", "left").withColumn("salt", salt)
    replicated_wrappers = with_join_hint(_replicate_per_salt(salted), total_bytes or 0)
    return salted_pages.join(replicated_wrappers, ["host", "salt"], "left")


def _prepend_wrapper_rows(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Partition pages by (host, salt), starting each group with a wrapper row with null html."""
    salted_pages = pages.withColumn(
        "salt", tasks.shard_by_hash(F.col("salts"), "page_id", "url")
    )
    rows = salted_pages.unionByName(
        _replicate_per_salt(wrappers), allowMissingColumns=True
    )
    is_page = F.col("html").isNotNull()
    return rows.repartition("host", "salt").sortWithinPartitions(
        "host", "salt", is_page
    )


def _salt_count() -> Column:
    return F.ceil(F.col("pages") / PAGES_PER_SALT)


def _replicate_per_salt(wrappers: DataFrame) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    return wrappers.select("host", salt.alias("salt"), "wrapper")


def _aggregate_by_shape(pages: Iterator[tuple]) -> Iterator[tuple]:
    buffer: dict[tuple[str, int], Term] = {}
    for host, html in pages:
        page = build_page_wrapper(tokenize(html))
        key = host, xxhash.xxh64_intdigest(page.shape().encode()) >> 1
        buffer[key] = generalise(buffer.pop(key), page) if key in buffer else page
        if len(buffer) > MAX_SHAPES_PER_TASK:
            lru_key = next(iter(buffer))
            yield _to_partial_row(lru_key, buffer.pop(lru_key))
    yield from (_to_partial_row(key, wrapper) for key, wrapper in buffer.items())


def _merge_partial_wrappers(partials: Iterator[tuple]) -> Iterator[tuple]:
    """Merge wrappers by (host, branch). The branch becomes the shape key at the next level."""
    for key, branch_rows in groupby(partials, itemgetter(0, 1)):
        shape_wrappers = (
            reduce(generalise, (Term.from_json(row[3]) for row in rows))
            for _, rows in groupby(branch_rows, itemgetter(2))
        )
        yield _to_partial_row(key, reduce(generalise, shape_wrappers))


def _to_partial_row(key: tuple[str, int], wrapper: Term) -> tuple:
    return *key, wrapper.pages, wrapper.to_json()


def _extract_partition(pages: Iterator[tuple]) -> Iterator[tuple]:
    parse_wrapper = lru_cache(256)(Term.from_json)
    group_wrapper = None
    for page_id, url, html, wrapper_json in pages:
        if html is None:
            group_wrapper = Term.from_json(wrapper_json)
            continue
        page = build_page_wrapper(tokenize(html))
        text = main_text(
            page, parse_wrapper(wrapper_json) if wrapper_json else group_wrapper
        )
        yield page_id, url, text, len(text)
