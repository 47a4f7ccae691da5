"""Approximate nearest neighbour search with adaptive dimension sampling (Gao and Long, 2023).

Vectors are randomly rotated, so the squared distance over their first d of D dimensions is close
to d / D of the full squared distance. Each vector is assigned to the inverted list (IVF) of its
nearest centroid, and a query probes its nearest lists one block of dimensions at a time. After each
block, a hypothesis test prunes candidates that are almost certainly further away than the query's
current k-th neighbour. The remaining candidates are scored exactly on the original vectors.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.llm.arrays import counts_to_offsets, is_run_start, concat_ranges
from taxloom.llm.frames import (
    ModelBroadcast,
    to_column_dict,
    long_array,
    map_batches,
    materialize,
)
from taxloom.llm.vectors import (
    TopKAccumulator,
    top_k_per_query,
    filter_finite_vectors,
    to_padded_matrices,
    to_padded_matrix,
    search_tiles,
)

_ROW_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-12
_VECTOR_SCHEMA = "vec_id long, embedding array<double>, rotated array<double>"


@dataclass(frozen=True)
class ScanSettings:
    """Settings for building and searching a ``ScanIndex``.

    The index is fitted on at most ``sample_rows`` vectors: one half trains the centroids, and the
    other estimates how many lists a query must probe to reach ``coverage`` of its neighbours.

    A pruning test runs every ``block_columns`` dimensions; a higher ``confidence`` prunes fewer
    true neighbours. A task searches about ``cell_rows`` vectors at a time, so larger lists are
    split.
    """

    k: int = 10
    coverage: float = 0.98
    confidence: float = 2.1
    block_columns: int = 16
    sample_rows: int = 16_384
    cell_rows: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class _IvfQuantizer:
    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    def rotate(self, vectors: pa.Array) -> np.ndarray:
        """Pad or truncate the vectors to the index dimension and apply the rotation.

        Truncation is safe because extra dimensions add the same amount to all squared distances.
        """
        dim = len(self.rotation)
        return to_padded_matrix(vectors, dim)[:, :dim] @ self.rotation


class ScanIndex:
    """An IVF index over the valid (``vec_id``, ``embedding``) rows; other columns are ignored.

    Zero vectors are excluded, as are rows that ``filter_finite_vectors`` drops for nulls. Ids are
    deduplicated and shorter vectors are zero-padded. An empty input gives empty results.
    """

    def __init__(self, embeddings: DataFrame, settings: ScanSettings = ScanSettings()):
        vectors_df = materialize(_filter_valid_vectors(embeddings))
        self._settings = settings
        self._lists = quantizer_bc = ModelBroadcast(
            embeddings.sparkSession, _fit_quantizer(vectors_df, settings)
        )
        assigned_df = map_batches(
            vectors_df,
            lambda b: _assign_to_lists(quantizer_bc.value, b),
            f"{_VECTOR_SCHEMA}, list long",
        )
        assigned_df = materialize(assigned_df)
        sizes = dict(assigned_df.groupBy("list").count().collect())
        self._sizes = np.array(
            [sizes.get(i, 0) for i in range(len(quantizer_bc.value.centroids))]
        )
        self._cells = _pack_lists_into_cells(self._sizes, settings.cell_rows)
        list_id = F.col("list").cast("int")
        first_cell, num_cells = (
            F.get(long_array(values.tolist()), list_id) for values in self._cells
        )
        self._rows = assigned_df.withColumn(
            "cell", first_cell + F.pmod(F.xxhash64("vec_id"), num_cells)
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the approximate nearest neighbours of each query.

        The result has ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (Euclidean
        distance). Each valid query gets ``k`` rows, or all candidates if there are fewer, excluding
        its own id. Ties are broken by the smaller id.
        """
        queries = materialize(_filter_valid_vectors(queries))
        settings = self._settings
        quantizer_bc = self._lists
        route = partial(_route_queries, self._sizes, self._cells, settings.k)
        routed_df = map_batches(
            queries,
            lambda batch: route(quantizer_bc.value, batch),
            f"{_VECTOR_SCHEMA}, visits array<struct<cell: long, lists: array<long>>>",
        )
        query_cells_df = routed_df.select("*", F.inline("visits")).drop("visits")
        search_func = partial(_scan_cell, settings)
        matches_df = search_tiles(
            query_cells_df, queries.count(), self._rows, search_func, "double"
        )
        return top_k_per_query(matches_df, F.asc("score"), settings.k)

    def recall(self, queries: DataFrame) -> float:
        """Return the recall@k of ``search`` against brute force; 1 if there are no neighbours."""
        queries = materialize(_filter_valid_vectors(queries))
        k = self._settings.k
        all_cells = F.expr(f"sequence(0L, {sum(self._cells).max()}L)")
        query_cells_df = queries.withColumn("cell", F.explode(all_cells))
        search_func = partial(_brute_force_search, k)
        exact_df = search_tiles(
            query_cells_df, queries.count(), self._rows, search_func, "double"
        )
        approx_df = self.search(queries).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        joined_df = top_k_per_query(exact_df, F.asc("score"), k).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        return joined_df.agg(
            F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))
        ).first()[0]


def prune_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, radii: np.ndarray, settings: ScanSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) index pairs that no test places outside the query's radius.

    Both the queries and the vectors must already be rotated.
    """
    dim = queries.shape[1]
    step = settings.block_columns
    tolerance = _ROUNDING_TOLERANCE * np.add.outer(
        (queries**2).sum(axis=1), (vectors**2).sum(axis=1)
    )

    def compute_thresholds(num_dims: int) -> np.ndarray:
        return (
            radii**2
            * num_dims
            / dim
            * (1 + settings.confidence / math.sqrt(num_dims)) ** 2
        )

    partial_sums = _squared_distances(queries[:, :step], vectors[:, :step]) - tolerance
    query_idx, vector_idx = np.nonzero(
        partial_sums <= compute_thresholds(step)[:, None]
    )
    partial_sums = partial_sums[query_idx, vector_idx]
    for offset in range(step, dim, step):
        block = np.ascontiguousarray(vectors[:, offset : offset + step])
        diffs = queries[query_idx, offset : offset + step] - block[vector_idx]
        partial_sums += np.einsum("pc,pc->p", diffs, diffs)
        keep_mask = (
            partial_sums
            <= np.minimum(compute_thresholds(offset + step), radii**2)[query_idx]
        )
        query_idx = query_idx[keep_mask]
        vector_idx = vector_idx[keep_mask]
        partial_sums = partial_sums[keep_mask]
    return query_idx, vector_idx


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return filter_finite_vectors(embeddings).filter(
        F.exists("embedding", lambda x: x != 0)
    )


def _fit_quantizer(vectors_df: DataFrame, settings: ScanSettings) -> _IvfQuantizer:
    num_vectors, dim = vectors_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not num_vectors:
        return _IvfQuantizer(np.eye(1), np.zeros((1, 1)), 1)
    sample_df = vectors_df.orderBy(F.xxhash64(F.lit(settings.seed), "vec_id")).limit(
        settings.sample_rows
    )
    rotation, _ = np.linalg.qr(
        np.random.default_rng(settings.seed).normal(size=(dim, dim))
    )
    sample = to_padded_matrix(sample_df.toArrow()["embedding"], dim) @ rotation
    train, holdout = sample[::2], sample[1::2]

    centroids = train[: max(min(math.isqrt(num_vectors), len(train) // 16), 1)].copy()
    for _ in range(10):
        assignments = _nearest_centroids(train, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, train)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return _IvfQuantizer(
        rotation, centroids, _estimate_nprobe(holdout, centroids, settings)
    )


def _estimate_nprobe(
    sample: np.ndarray, centroids: np.ndarray, settings: ScanSettings
) -> int:
    """Estimate how many lists a query must probe to reach the target coverage.

    The estimate is conservative, as neighbours are further apart in a sample than in the full data.
    """
    if len(sample) <= settings.k:
        return len(centroids)
    queries = sample[:_ROW_BATCH_SIZE]
    neighbours = np.argsort(_squared_distances(queries, sample))[:, 1 : settings.k + 1]
    list_ranks = np.argsort(
        np.argsort(_squared_distances(queries, centroids), kind="stable")
    )
    required_probes = (
        np.take_along_axis(
            list_ranks, _nearest_centroids(sample, centroids)[neighbours], axis=1
        )
        + 1
    )
    return math.ceil(np.quantile(required_probes, settings.coverage))


def _pack_lists_into_cells(
    sizes: np.ndarray, cell_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's first cell and cell count. Small lists share a cell."""
    return counts_to_offsets(sizes)[:-1] // cell_rows, np.maximum(
        -(-sizes // cell_rows), 1
    )


def _assign_to_lists(lists: _IvfQuantizer, batch: pa.RecordBatch) -> dict:
    rotated = lists.rotate(batch["embedding"])
    list_ids = _nearest_centroids(rotated, lists.centroids)
    return to_column_dict(batch) | {"rotated": _rows(rotated), "list": list_ids}


def _route_queries(
    sizes: np.ndarray, cells: tuple, k: int, lists: _IvfQuantizer, batch: pa.RecordBatch
) -> dict:
    """Select the lists to probe for each query, nearest first, and group them by cell.

    Enough lists are probed to cover at least k vectors other than the query itself.
    """
    rotated, (first_cells, cell_counts), visits = (
        lists.rotate(batch["embedding"]),
        cells,
        [],
    )
    for query in rotated:
        order = np.argsort(
            _squared_distances(query[None], lists.centroids)[0], kind="stable"
        )
        min_probes = np.searchsorted(np.cumsum(sizes[order]), k + 1) + 1
        probed_lists = order[: max(lists.probes, min_probes)]
        lists_by_cell = {}
        for cell, list_id in zip(
            concat_ranges(
                first_cells[probed_lists], cell_counts[probed_lists]
            ).tolist(),
            np.repeat(probed_lists, cell_counts[probed_lists]).tolist(),
            strict=True,
        ):
            lists_by_cell.setdefault(cell, []).append(list_id)
        visits.append(
            [
                {"cell": cell, "lists": list_ids}
                for cell, list_ids in lists_by_cell.items()
            ]
        )
    return to_column_dict(batch) | {"rotated": _rows(rotated), "visits": visits}


def _scan_cell(settings: ScanSettings, asking: pa.Table, offered: pa.Table):
    offered = offered.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    ids = offered["vec_id"].to_numpy()
    list_ids = offered["list"].to_numpy()
    queries, vectors = to_padded_matrices(asking["embedding"], offered["embedding"])
    rotated_queries, rotated_vectors = to_padded_matrices(
        asking["rotated"], offered["rotated"]
    )
    probes = asking["lists"].combine_chunks()
    probe_query_idx = probes.value_parent_indices().to_numpy()
    probed_lists = probes.flatten().to_numpy()

    top_k = TopKAccumulator(asking["vec_id"].to_numpy(), settings.k, np.inf)
    # Scan each query's nearest list first to get a tight pruning radius.
    for probe_mask in (is_run_start(probe_query_idx), ~is_run_start(probe_query_idx)):
        for list_id in np.unique(probed_lists[probe_mask]):
            active_queries = probe_query_idx[probe_mask & (probed_lists == list_id)]
            start, end = np.searchsorted(list_ids, [list_id, list_id + 1])
            for offset in range(start, end, _ROW_BATCH_SIZE):
                chunk = rotated_vectors[offset : min(offset + _ROW_BATCH_SIZE, end)]
                query_idx, vector_idx = prune_candidate_pairs(
                    rotated_queries[active_queries],
                    chunk,
                    top_k.kth(active_queries),
                    settings,
                )
                query_idx = active_queries[query_idx]
                vector_idx = offset + vector_idx
                top_k.offer(
                    query_idx,
                    ids[vector_idx],
                    _exact_distances(queries, query_idx, vectors, vector_idx),
                )
    return top_k.rows()


def _brute_force_search(k: int, asking: pa.Table, offered: pa.Table):
    queries, vectors = to_padded_matrices(asking["embedding"], offered["embedding"])
    ids = offered["vec_id"].to_numpy()
    vector_idx = np.arange(len(vectors))
    top_k = TopKAccumulator(asking["vec_id"].to_numpy(), k, np.inf)
    for i in range(len(queries)):
        query_idx = np.full(len(vector_idx), i)
        top_k.offer(
            query_idx, ids, _exact_distances(queries, query_idx, vectors, vector_idx)
        )
    return top_k.rows()


def _exact_distances(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
):
    """Compute each pair's exact distance, in chunks of a few megabytes to bound memory use."""
    chunks = np.array_split(
        np.arange(len(vector_idx)), (len(vector_idx) * queries.shape[1] >> 19) + 1
    )
    return np.concatenate(
        [
            np.linalg.norm(
                queries[query_idx[chunk]] - vectors[vector_idx[chunk]], axis=1
            )
            for chunk in chunks
        ]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _rows(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
