import math

import numpy as np
import pytest

from taxloom.llm.adaptive_scan import ScanIndex, ScanSettings, prune_candidate_pairs
from taxloom.llm.block_max_search import top_inner_products, scan_blocks
from taxloom.llm.vectors import TopKAccumulator
from tests.llm.corpora import in_order, with_conflicting_columns

INVALID_VECTOR_ROWS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [-math.inf]),
    (None, [1.0]),
]


def create_embeddings_df(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(
        vectors_df, "cell", "batch", "list", "rank", "score"
    )


def random_rows(count, dim):
    """Generate random (vec_id, vector) rows in which every third vector is identical."""
    vectors = np.random.default_rng(0).normal(size=(count, dim))
    vectors[::3] = vectors[0]
    return list(enumerate(vectors.tolist()))


def brute_force_knn(rows, query_stride, distance_fn):
    for query_id, query in rows[::query_stride]:
        ranked = sorted(
            (distance_fn(query, vector), row_id)
            for row_id, vector in rows
            if row_id != query_id
        )
        for rank, (distance, vec_id) in enumerate(ranked[:10], 1):
            yield query_id, rank, vec_id, distance


def test_top_inner_products_match_brute_force(spark):
    def negative_inner_product(query, vector):
        return -sum(
            math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(query, vector)
        )

    rows = [*random_rows(500, 6), (500, [0.0] * 6), (501, [9.0]), (502, [])]
    vectors_df = create_embeddings_df(spark, rows + INVALID_VECTOR_ROWS + rows[:2])
    queries_df = vectors_df.filter("vec_id % 20 = 0 or vec_id < 0")
    result = top_inner_products(queries_df, vectors_df, block_rows=4, cell_rows=150)
    assert in_order(
        result.selectExpr("query_id", "rank", "vec_id", "-score").collect()
    ) == in_order(brute_force_knn(rows, 20, negative_inner_product))


def test_prunes_most_blocks_of_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-999, 999, (100, 16)), 32, axis=0)
    vectors += rng.integers(-20, 20, vectors.shape)
    ids = np.arange(len(vectors))
    top_k = TopKAccumulator(ids[::320], 10, np.iinfo(np.int64).max)
    assert scan_blocks(vectors[::320], ids, vectors, top_k, 32) < 30


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = create_embeddings_df(
        spark, [(0, [1e30, 1.0]), (1, [1e30]), (2, [-1e30]), (3, [0.0, 1.0])]
    )
    actual = (
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df)
        .orderBy("rank")
        .collect()
    )
    assert [row.score for row in actual] == [2**63 - 1, 2**20, 1 - 2**63]


def test_neighbours_have_exact_distances_and_high_recall(spark):
    rows = random_rows(2400, 48)
    vectors_df = create_embeddings_df(
        spark, rows + INVALID_VECTOR_ROWS + [(-5, [0.0] * 48)] + rows[:2]
    )
    index = ScanIndex(vectors_df, ScanSettings(cell_rows=500, sample_rows=1500))
    queries_df = vectors_df.filter("vec_id % 50 = 0 or vec_id < 0")
    actual = index.search(queries_df).collect()
    expected = list(brute_force_knn(rows, 50, math.dist))

    assert in_order(row[:2] for row in actual) == in_order(row[:2] for row in expected)
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(rows[row.query_id][1], rows[row.vec_id][1])
        )
    assert sorted(row.vec_id for row in actual if row.query_id == 0) == list(
        range(3, 31, 3)
    )
    recall = len({row[:3:2] for row in actual} & {row[:3:2] for row in expected}) / len(
        expected
    )
    assert recall >= 0.95 and index.recall(queries_df) == pytest.approx(recall)


def test_prunes_candidate_early_on_leading_dimensions():
    uniform = np.full(64, 0.12)
    early_spike = np.zeros(64)
    late_spike = np.zeros(64)
    early_spike[0] = late_spike[-1] = 0.96
    candidates = np.array([uniform, early_spike, late_spike])
    _, candidate_indices = prune_candidate_pairs(
        np.zeros((1, 64)), candidates, np.ones(1), ScanSettings()
    )
    assert candidate_indices.tolist() == [0, 2]


def test_small_index_with_mixed_dimensions_returns_all_neighbours(spark):
    vectors_df = create_embeddings_df(spark, [(0, [3.0]), (1, [0.0, 4.0]), (2, [4.0])])
    actual = ScanIndex(vectors_df).search(vectors_df.filter("vec_id = 0")).collect()
    assert in_order(actual) == [(0, 1, 2, 1.0), (0, 2, 1, 5.0)]


@pytest.mark.parametrize("rows", [[], INVALID_VECTOR_ROWS + [(0, [1.0])]])
def test_returns_no_rows_without_valid_neighbours(spark, rows):
    vectors_df = create_embeddings_df(spark, rows)
    assert top_inner_products(vectors_df, vectors_df).count() == 0
    assert ScanIndex(vectors_df).search(vectors_df).count() == 0
