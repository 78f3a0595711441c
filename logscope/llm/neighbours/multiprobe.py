"""Multiprobe p-stable locality-sensitive hashing (LSH) for a single shard of vectors.

Each table's key combines several hash values floor((a.x + b) / width) with Gaussian a (Datar et
al., 2004). A query probes its home buckets, then buckets where some hash values are perturbed by
one, most promising first (Lv et al., 2007). The collision probability is known: if a vector has
cosine similarity c with the query q, then a.x is normal with mean c * a.q and variance 1 - c^2.
Each query therefore probes until a vector as close as its current k-th best would have been found
with the target probability, regardless of the data distribution.
"""

from dataclasses import dataclass

import numpy as np

from logscope.llm.common.numbers import normal_cdf
from logscope.llm.common.ragged import concatenated_ranges, run_starts

MAX_COSINE = 0.9999
CACHE_BLOCK_ROWS = 1024
PROBE_GROWTH = 8
# Approximate cost of a bucket lookup, relative to scoring one row.
PROBE_COST = 1.0


@dataclass(frozen=True)
class LshConfig:
    """Hash table settings and target recall (minimum probability of finding each true neighbour)."""

    tables: int = 32
    values_per_key: int = 9
    width: float = 2.0
    recall: float = 0.95
    seed: int = 42


class HashFamily:
    """The hash functions of all tables, for points on the unit sphere."""

    def __init__(self, dimensions: int, hashing: LshConfig):
        rng = np.random.default_rng(hashing.seed)
        shape = hashing.tables, hashing.values_per_key
        self.width = hashing.width
        self.directions = rng.standard_normal((*shape, dimensions))
        self.shifts = rng.uniform(0, hashing.width, shape)
        # A key is a random linear combination of hash values, so perturbing one adds a constant.
        self.strides = rng.integers(-(2**63), 2**63, shape)
        self.origins = rng.integers(-(2**63), 2**63, hashing.tables)

    def keys(self, points: np.ndarray, table: int) -> np.ndarray:
        """Return each point's bucket key in the given table."""
        projections = points @ self.directions[table].T + self.shifts[table]
        hash_values = np.floor(projections / self.width).astype(np.int64)
        return self.origins[table] + hash_values @ self.strides[table]


class ProbeBuckets:
    """Candidate buckets for a query, formed by perturbing any subset of its hash values towards the
    nearer adjacent interval. `keys` has one row per table, starting with the query's home bucket.
    """

    def __init__(self, family: HashFamily, point: np.ndarray):
        self._projections = family.directions @ point
        hash_values, fractions = np.divmod(
            (self._projections + family.shifts) / family.width, 1
        )
        self._edges = (
            np.add.outer(np.arange(-1, 3), hash_values) * family.width - family.shifts
        )
        self._steps_up = fractions > 0.5
        home_keys = family.origins + (
            hash_values.astype(np.int64) * family.strides
        ).sum(axis=1)
        deltas = np.where(self._steps_up, family.strides, -family.strides)
        self.keys = home_keys[:, None] + _combine_over_subsets(
            np.add, np.zeros_like(deltas), deltas
        )

    def chances(self, cosine: float) -> np.ndarray:
        """Return each bucket's probability of containing a point with this cosine to the query."""
        cosine = min(max(cosine, -MAX_COSINE), MAX_COSINE)
        cdf = normal_cdf(
            (self._edges - cosine * self._projections) / np.sqrt(1 - cosine**2)
        )
        p_lower, p_same, p_higher = np.diff(cdf, axis=0).astype(np.float32)
        return _combine_over_subsets(
            np.multiply, p_same, np.where(self._steps_up, p_higher, p_lower)
        )


class MultiprobeIndex:
    """A multiprobe LSH index for maximum inner product search.

    Vectors are scaled into the unit ball and lifted onto the unit sphere with an extra coordinate.
    Maximizing the inner product then amounts to minimizing distance, which the hashes preserve.
    """

    def __init__(self, vectors: np.ndarray, hashing: LshConfig):
        self._vectors, (self._points, self._radius) = vectors, _lift_to_unit_sphere(
            vectors
        )
        self._centre = self._points.mean(axis=0)
        self._allowed_miss = 1 - hashing.recall
        self._family = family = HashFamily(self._points.shape[1], hashing)

        keys = np.concatenate(
            [family.keys(self._points, table) for table in range(hashing.tables)]
        )
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        self._members = (order % len(vectors)).astype(np.int32)
        self._bucket_keys = keys[order[starts]]
        self._bucket_offsets = np.append(starts, len(keys))

    def search(
        self,
        query: np.ndarray,
        k: int,
        excluded_rows: np.ndarray,
        min_score: float = -np.inf,
    ) -> np.ndarray:
        """Return the row indices of the top k candidates, ranked by exact inner product.

        No probes are spent looking for rows that score below `min_score`. Falls back to scoring all
        remaining rows if the available probes cannot reach the target recall.
        """
        (point,), query_norm = _lift_to_unit_sphere(query[None])
        min_cosine = min_score / query_norm / self._radius
        buckets = ProbeBuckets(self._family, point)
        costs = PROBE_COST + len(self._vectors) * buckets.chances(self._centre @ point)
        top_k = TopKRows(self._vectors, query, k, excluded_rows)
        is_visited = np.zeros(buckets.keys.shape, dtype=bool)
        probes = np.arange(0, is_visited.size, is_visited.shape[1])
        while len(probes):
            is_visited.put(probes, True)
            top_k.add(self._rows_in(buckets.keys.take(probes)))
            kth_cosine = (
                self._points[top_k.rows[-1]] @ point
                if len(top_k.rows) == k
                else -np.inf
            )
            threshold = np.fmax(kth_cosine, min_cosine)
            has_threshold = threshold > -np.inf
            hit_probs = buckets.chances(threshold if has_threshold else 0)
            miss_prob = (
                np.prod(1 - (hit_probs * is_visited).sum(axis=1))
                if has_threshold
                else np.inf
            )
            if miss_prob <= self._allowed_miss:
                return top_k.rows
            probes = self._next_probes(hit_probs, costs, is_visited, miss_prob)
        top_k.add(np.arange(len(self._vectors)))
        return top_k.rows

    def _next_probes(
        self,
        hit_probs: np.ndarray,
        costs: np.ndarray,
        is_visited: np.ndarray,
        miss_prob: float,
    ) -> np.ndarray:
        """Select the unvisited buckets with the highest hit probability per unit cost.

        Returns as many as the target recall requires, up to a limit that grows each round.
        """
        num_visited = np.count_nonzero(is_visited)
        max_probes = min(PROBE_GROWTH * num_visited, is_visited.size - num_visited)
        sort_keys = np.where(is_visited, np.inf, -hit_probs / costs).ravel()
        probes = np.argpartition(sort_keys, max_probes)[:max_probes]
        probes = probes[np.argsort(sort_keys[probes])]
        projected_miss_probs = miss_prob * np.exp(-np.cumsum(hit_probs.take(probes)))
        return probes[: np.count_nonzero(projected_miss_probs > self._allowed_miss) + 1]

    def _rows_in(self, keys: np.ndarray) -> np.ndarray:
        buckets = np.searchsorted(self._bucket_keys[:-1], keys)
        buckets = buckets[self._bucket_keys[buckets] == keys]
        starts = self._bucket_offsets[buckets]
        stops = self._bucket_offsets[buckets + 1]
        return self._members[concatenated_ranges(starts, stops - starts)]


class TopKRows:
    """The running top k rows by descending inner product, with ties broken by lowest row index."""

    def __init__(
        self, vectors: np.ndarray, query: np.ndarray, k: int, excluded_rows: np.ndarray
    ):
        self._vectors = vectors
        self._query = query
        self._k = k
        self._is_seen = np.zeros(len(vectors), dtype=bool)
        self._is_seen[excluded_rows] = True
        self.rows = np.empty(0, dtype=np.intp)
        self._scores = np.empty(0)

    def add(self, candidates: np.ndarray) -> None:
        """Score previously unseen candidates and update the top k."""
        was_seen = self._is_seen.copy()
        self._is_seen[candidates] = True
        new_rows = np.flatnonzero(self._is_seen ^ was_seen)
        new_scores = [
            np.einsum(
                "ij,j->i",
                self._vectors.take(new_rows[start : start + CACHE_BLOCK_ROWS], 0),
                self._query,
            )
            for start in range(0, len(new_rows), CACHE_BLOCK_ROWS)
        ]
        rows = np.append(self.rows, new_rows)
        scores = np.concatenate([self._scores, *new_scores])
        if len(rows) > self._k:
            meets_cutoff = ~(scores < np.partition(scores, -self._k)[-self._k])
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        order = np.lexsort((rows, -scores))[: self._k]
        self.rows, self._scores = rows[order], scores[order]


def _lift_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the vectors lifted onto the unit sphere, and the largest input norm."""
    max_abs = np.abs(vectors).max()
    scaled = vectors / max_abs
    sq_norms = np.einsum("ij,ij->i", scaled, scaled)
    radius = np.sqrt(sq_norms.max())
    return (
        np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)]) / radius,
        max_abs * radius,
    )


def _combine_over_subsets(
    combine: np.ufunc, base: np.ndarray, perturbed: np.ndarray
) -> np.ndarray:
    """Reduce each table's terms with `combine`, once for every subset of perturbed hash values."""
    result = np.full((len(base), 1), combine.identity, dtype=base.dtype)
    for hash_index in range(base.shape[1]):
        options = base[:, hash_index, None], perturbed[:, hash_index, None]
        result = np.concatenate([combine(result, option) for option in options], axis=1)
    return result
