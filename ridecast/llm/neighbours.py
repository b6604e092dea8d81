"""Exact k-nearest-neighbour search using a block matrix join over int8-quantised vectors.

Each vector is quantised to int8 codes and a scale, with a known reconstruction error. By the triangle inequality,
the true distance differs from the quantised distance by at most the sum of the two errors. Candidates whose lower
bound exceeds a query's k-th smallest upper bound are pruned; the rest are re-ranked in double precision.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from ridecast.llm.ids import deduplicate_by_id
from ridecast.skew.groups import top_per_key

_QUERY_TILE, _CANDIDATE_TILE = 256, 2048
# Tolerance for float64 rounding error in a quantised distance, relative to the vector norms.
_ROUNDING = 1e-6
_RESULT = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)

# Max-heap of a query's current top-k candidates. Entries are (-distance, -id), so the worst is at the root.
_Heap = list[tuple[float, int]]


@dataclass(frozen=True)
class QuantisedTile:
    """A batch of vectors with their int8 codes, scales and quantisation error bounds."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        exact = vectors.astype(np.float64)
        scales = np.abs(exact).max(axis=1) / 127
        codes = np.rint(exact / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(
            exact - codes * scales[:, None], axis=1
        ) + _ROUNDING * np.linalg.norm(exact, axis=1)
        return cls(ids, vectors, codes, scales, errors)

    def distance_bounds(self, other: Self) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise distances between this tile and ``other``."""
        # Floating-point BLAS is exact for integers as long as the sums fit in the mantissa.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        left = self.codes.astype(dtype)
        right = other.codes.astype(dtype)
        sq_norm_sums = np.add.outer(
            (left**2).sum(axis=1) * self.scales**2,
            (right**2).sum(axis=1) * other.scales**2,
        )
        distances = np.sqrt(
            np.maximum(
                sq_norm_sums
                - (left @ right.T) * np.outer(2 * self.scales, other.scales),
                0,
            )
        )
        margins = self.errors[:, None] + other.errors
        return distances - margins, distances + margins


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 16_384
) -> DataFrame:
    """Find the ``k`` nearest candidates for each query by Euclidean distance.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and ``distance``.
    Ranks start at 1, with ties broken by the smaller id. A query never matches its own id or a vector of a different
    dimension. Vectors that are null, empty or all zero, or contain a null or non-finite component, are dropped and
    never take precedence over a valid vector with the same id during deduplication.

    Both sides are hash-partitioned into blocks of about ``block_rows``. Each pair of query and candidate blocks is
    processed in its own task, so neither side is broadcast. A task returns at most ``k`` rows per query.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    queries = _select_valid_vectors(queries)
    candidates = _select_valid_vectors(candidates)
    n_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    min_candidate_blocks = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
    )
    n_candidate_blocks = max(
        min_candidate_blocks, math.ceil(candidates.count() / block_rows)
    )
    n_blocks = {"query_block": n_query_blocks, "block": n_candidate_blocks}

    def group_by_block_pair(
        vectors: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        bucketed = vectors.withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(n_blocks[block_col])).cast("int")
        )
        replicated = bucketed.withColumn(
            other_block_col,
            explode(sequence(lit(0), lit(n_blocks[other_block_col] - 1))),
        )
        keyed = replicated.withColumn("length", size("embedding"))
        # toDF assigns new column ids, avoiding self-join ambiguity when both sides come from the same DataFrame.
        return keyed.toDF(*keyed.columns).groupBy(*n_blocks, "length")

    block_neighbours = (
        group_by_block_pair(queries, "query_block", "block")
        .cogroup(group_by_block_pair(candidates, "block", "query_block"))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id bigint, vec_id bigint, distance double",
        )
    )
    nearest = top_per_key(block_neighbours, ["query_id"], ["distance", "vec_id"], k)
    return nearest.select("query_id", col("place").alias("rank"), "vec_id", "distance")


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    return deduplicate_by_id(
        vectors.selectExpr("bigint(vec_id)", "embedding"), "vec_id", is_valid
    ).filter(is_valid)


def _iter_tiles(block: pa.Table, tile_rows: int) -> Iterator[QuantisedTile]:
    for start in range(0, len(block), tile_rows):
        rows = block.slice(start, tile_rows)
        vectors = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
        yield QuantisedTile.of(rows["vec_id"].to_numpy(), vectors)


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    candidate_tiles = list(_iter_tiles(candidate_block, _CANDIDATE_TILE))
    results = []
    for queries in _iter_tiles(query_block, _QUERY_TILE):
        heaps: list[_Heap] = [[] for _ in queries.ids]
        for candidates in candidate_tiles:
            _merge_tile(queries, candidates, heaps, k)
        for query_id, heap in zip(queries.ids.tolist(), heaps):
            results += [
                {"query_id": query_id, "vec_id": -neg_id, "distance": -neg_dist}
                for neg_dist, neg_id in heap
            ]
    return pa.Table.from_pylist(results, _RESULT)


def _merge_tile(
    queries: QuantisedTile, candidates: QuantisedTile, heaps: list[_Heap], k: int
) -> None:
    """Prune pairs by their distance bounds, compute exact distances for the rest, and update each query's heap."""
    lower, upper = queries.distance_bounds(candidates)
    is_self = queries.ids[:, None] == candidates.ids
    upper[is_self] = np.inf
    cutoffs = np.array([-heap[0][0] if len(heap) == k else np.inf for heap in heaps])
    if len(candidates.ids) >= k:
        cutoffs = np.minimum(cutoffs, np.partition(upper, k - 1, axis=1)[:, k - 1])
    rerank_mask = (lower <= cutoffs[:, None]) & ~is_self
    for row in np.flatnonzero(rerank_mask.any(axis=1)):
        ids, heap = candidates.ids[rerank_mask[row]], heaps[row]
        differences = (
            candidates.vectors[rerank_mask[row]].astype(np.float64)
            - queries.vectors[row]
        )
        distances = np.sqrt(np.square(differences).sum(axis=1))
        top_k = np.lexsort((ids, distances))[:k]
        for distance, vec_id in zip(distances[top_k].tolist(), ids[top_k].tolist()):
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                heap, (-distance, -vec_id)
            )
