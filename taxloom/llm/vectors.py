"""Shared vector search utilities: input filtering, tiled search and top-k selection."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxloom.llm.arrays import concat_ranges

QUERIES_PER_TILE = 1024


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` (as doubles) for finite vectors with a non-null id.

    Valid rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    typed_df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = typed_df.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def search_tiles(
    queries: DataFrame,
    query_count: int,
    candidates: DataFrame,
    search_fn: Callable[
        [pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]
    ],
    score_type: str,
) -> DataFrame:
    """Apply ``search_fn`` to each tile: a batch of queries and the candidates in their ``cell``.

    ``search_fn`` returns query ids, candidate ids and scores. A task holds at most one batch and
    one cell in memory and nothing is broadcast, so both inputs can be arbitrarily large.
    """
    num_batches = query_count // QUERIES_PER_TILE + 1

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not candidate_table.num_rows:
            return pa.table({})
        return pa.table(
            list(search_fn(query_table, candidate_table)),
            names=["query_id", "vec_id", "score"],
        )

    query_df = queries.withColumn("batch", F.pmod(F.hash("vec_id"), F.lit(num_batches)))
    candidate_df = candidates.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1)))
    )
    tiles = query_df.groupBy("cell", "batch").cogroup(
        candidate_df.groupBy("cell", "batch")
    )
    return tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_per_query(matches: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` rows per query by ``order_by``, breaking ties by ``vec_id``.

    Each task applies the limit locally before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest and to at least ``min_width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_padded_matrices(
    first: pa.ChunkedArray, second: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert two arrays of vectors to matrices zero-padded to the same width."""
    combined = to_padded_matrix(
        pa.chunked_array([*first.cast(second.type).chunks, *second.chunks])
    )
    return combined[: len(first)], combined[len(first) :]


class TopKAccumulator:
    """Track the ``k`` lowest-cost candidates per query, breaking ties by the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int, max_cost: float):
        self._query_ids, self._k = query_ids, k
        self._costs = np.full(len(query_ids) * k, max_cost)
        self._ids = np.zeros(len(query_ids) * k, np.int64)
        self._filled = np.zeros(len(query_ids), np.int64)

    def kth(self, query_indices: np.ndarray) -> np.ndarray:
        """Return each query's pruning threshold, the cost that a candidate must not exceed.

        This is the k-th lowest cost, or ``max_cost`` until the query has ``k`` candidates.
        """
        return self._costs[(query_indices + 1) * self._k - 1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, costs: np.ndarray
    ) -> None:
        """Merge candidates into the top-k lists of the given queries, skipping self-matches."""
        not_self = ids != self._query_ids[query_indices]
        updated_queries, new_counts = np.unique(
            query_indices[not_self], return_counts=True
        )
        filled_slots = concat_ranges(
            updated_queries * self._k, self._filled[updated_queries]
        )
        query_indices = np.append(filled_slots // self._k, query_indices[not_self])
        ids = np.append(self._ids[filled_slots], ids[not_self])
        costs = np.append(self._costs[filled_slots], costs[not_self])

        counts = self._filled[updated_queries] + new_counts
        top_k = np.lexsort((ids, costs, query_indices))[
            concat_ranges(0, counts) < self._k
        ]
        self._filled[updated_queries] = np.minimum(counts, self._k)
        target_slots = concat_ranges(
            updated_queries * self._k, self._filled[updated_queries]
        )
        self._ids[target_slots], self._costs[target_slots] = ids[top_k], costs[top_k]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the current results as arrays of query ids, candidate ids and costs."""
        filled_slots = concat_ranges(
            np.arange(len(self._filled)) * self._k, self._filled
        )
        return (
            self._query_ids[filled_slots // self._k],
            self._ids[filled_slots],
            self._costs[filled_slots],
        )
