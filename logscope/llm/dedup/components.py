"""Connected components using union-find within tasks and iterative star contraction across them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import tasks
from logscope.llm.common.joins import skew_aware_left_join
from logscope.operators.reuse import materialize, materialized, release

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 500_000


class UnionFind:
    """Vectorized union-find over an array of nodes, addressed by index."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._ranks = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of the nodes at each pair of `left` and `right` indices."""
        left = self._roots[self._ranks[left]]
        right = self._roots[self._ranks[right]]
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def stars(self) -> pa.Table:
        """Return an edge from each non-root node to its root, the component's smallest node."""
        parents = self._nodes[self._roots]
        is_child = parents != self._nodes
        return pa.table({"node": self._nodes[is_child], "parent": parents[is_child]})


def find_connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a materialized DataFrame with an edge from each node to its component's smallest node.

    Input edges must point from a node to a smaller parent. Component roots have no output row.

    Each iteration contracts evenly sized shards of edges, then relinks nodes to smaller parents
    across shards (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number
    of iterations is logarithmic in the chain length, and no task has to load an entire star.
    """
    links = materialize(links)
    while True:
        num_shards = tasks.shard_count(links.count(), edges_per_task)
        sharded_df = links.withColumn(
            "shard", tasks.shard_by_hash(num_shards, "node", "parent")
        )
        stars_df = materialize(
            tasks.apply_per_group(
                sharded_df, ["shard"], _contract_edges, EDGE_SCHEMA
            ).distinct()
        )
        release(links)
        if _are_disjoint_stars(stars_df):
            return stars_df
        relinked_df = _relink_to_min_neighbour(stars_df, "parent", "node")
        links = _relink_to_min_neighbour(relinked_df, "node", "parent")
        release(stars_df, relinked_df)


def _contract_edges(links: pa.Table) -> pa.Table:
    union_find = UnionFind(
        np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    )
    union_find.join(*np.arange(2 * len(links)).reshape(2, -1))
    return union_find.stars()


def _are_disjoint_stars(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = links.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees_df.filter("is_child = 1 AND n > 1").count() == 0


def _relink_to_min_neighbour(
    links: DataFrame, join_key: str, other_col: str
) -> DataFrame:
    """Relink each edge's `other_col` node to the smallest parent of its `join_key` node, if any."""
    min_parents_df = links.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("smallest")
    )
    with materialized(
        min_parents_df.join(links.groupBy(join_key).count(), join_key)
    ) as lookup_df:
        joined_df = skew_aware_left_join(links, lookup_df, join_key, "count")
        target = F.coalesce(F.nullif("smallest", other_col), join_key)
        endpoints = F.greatest(other_col, target).alias("node"), F.least(
            other_col, target
        ).alias("parent")
        return materialize(joined_df.select(*endpoints))
