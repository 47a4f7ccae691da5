"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are quantised to integers, and each dimension is treated as a term. A block covers a short
range of ids and holds a forward index of its vectors plus each term's minimum and maximum. A query
uses these to compute an upper bound per block, visits blocks in descending order of that bound, and
stops at the first whose bound is below its k-th score. Pruning is most effective when adjacent ids
have similar vectors.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.llm.frames import materialize
from taxloom.llm.vectors import (
    TopKAccumulator,
    top_k_per_query,
    filter_finite_vectors,
    to_padded_matrices,
    search_tiles,
)
from taxloom.operators.ordering import number_rows

_INT64_MAX = np.iinfo(np.int64).max


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 32,
    cell_rows: int = 8192,
) -> DataFrame:
    """Return each query's exact top ``k`` inner products of ``floor(scale * embedding)``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by the smaller id, and
    self-matches are excluded. Inputs go through ``filter_finite_vectors``, which drops nulls and
    deduplicates ids. Shorter vectors are zero-padded, and scores saturate at 64 bits. An empty
    input gives an empty result. A task searches ``cell_rows`` candidates at a time.
    """
    queries = materialize(_quantise(queries, scale))
    numbered_df = number_rows(
        _quantise(candidates, scale), ["vec_id"], "position", after=-1
    )
    cells_df = numbered_df.withColumn("cell", F.expr(f"position div {cell_rows}")).drop(
        "position"
    )
    last_cell = max(numbered_df.count() - 1, 0) // cell_rows
    query_cells_df = queries.withColumn(
        "cell", F.explode(F.expr(f"sequence(0L, {last_cell}L)"))
    )
    search_func = partial(_search_cell, k, block_rows)
    return top_k_per_query(
        search_tiles(query_cells_df, queries.count(), cells_df, search_func, "long"),
        F.desc("score"),
        k,
    )


def scan_blocks(
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    top_k: TopKAccumulator,
    block_rows: int,
) -> int:
    """Add the negated scores of unpruned blocks to ``top_k`` and return the block visit count."""
    max_query_l1_norm = np.abs(queries, dtype=float).sum(axis=1).max()
    if max_query_l1_norm * np.abs(vectors, dtype=float).max(initial=0) > _INT64_MAX / 2:
        queries = queries.astype(object)
        vectors = vectors.astype(object)
    row_idx = np.arange(-(-len(ids) // block_rows) * block_rows).reshape(-1, block_rows)
    forward_index = vectors[np.minimum(row_idx, len(ids) - 1)]
    upper_bounds = _clip_to_int64(
        np.maximum(queries, 0) @ forward_index.max(axis=1).T
        + np.minimum(queries, 0) @ forward_index.min(axis=1).T
    )

    active_queries = np.arange(len(queries))
    num_visits = 0
    for next_blocks in np.argsort(-upper_bounds, axis=1).T:
        active_queries = active_queries[
            -upper_bounds[active_queries, next_blocks[active_queries]]
            <= top_k.kth(active_queries)
        ]
        if not len(active_queries):
            break
        block_idx = next_blocks[active_queries]
        costs = -_clip_to_int64(
            np.einsum("qrt,qt->qr", forward_index[block_idx], queries[active_queries])
        )
        is_valid_row = row_idx[block_idx] < len(ids)
        query_idx, row_offsets = np.nonzero(
            is_valid_row & (costs <= top_k.kth(active_queries)[:, None])
        )
        top_k.offer(
            active_queries[query_idx],
            ids[row_idx[block_idx[query_idx], row_offsets]],
            costs[query_idx, row_offsets],
        )
        num_visits += len(active_queries)
    return num_visits


def _quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    quantised = F.transform("embedding", lambda x: F.floor(x * scale))
    return filter_finite_vectors(embeddings).withColumn("embedding", quantised)


def _search_cell(k: int, block_rows: int, asking: pa.Table, offered: pa.Table):
    offered = offered.sort_by("vec_id")
    queries, vectors = to_padded_matrices(asking["embedding"], offered["embedding"])
    top_k = TopKAccumulator(asking["vec_id"].to_numpy(), k, _INT64_MAX)
    scan_blocks(queries, offered["vec_id"].to_numpy(), vectors, top_k, block_rows)
    query_ids, ids, costs = top_k.rows()
    return query_ids, ids, -costs


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)
