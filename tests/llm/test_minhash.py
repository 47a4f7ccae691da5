import random
from itertools import combinations

import numpy as np
import pytest

from taxloom.llm import minhash
from taxloom.llm.arrays import mix64
from taxloom.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
    compute_signatures,
)
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    in_order,
    preserves_extra_columns,
    random_text,
    generate_rows_with_duplicates,
    with_conflicting_columns,
)


def brute_force_clusters(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in rows]
    labels = [doc_id for doc_id, _ in rows]
    nodes = [
        i
        for i, shingles in enumerate(shingle_sets)
        if shingles and labels[i] is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels, strict=True):
        yield doc_id, len(shingles), label, doc_id == label


@pytest.mark.parametrize("width", [4, 5])
def test_matches_brute_force_for_transitive_and_near_threshold_duplicates(
    spark, width, monkeypatch
):
    monkeypatch.setattr(minhash, "_TILE_NODES", 8)
    rng = random.Random(width)
    texts, template = [random_text(rng, 150)], random_text(rng, 100)
    for _ in range(60):
        texts.append(
            apply_random_edits(rng, rng.choice(texts[-4:]), rng.randrange(1, 7))
        )
    texts += [f"{template} {random_text(rng, rng.randrange(8, 40))}" for _ in range(40)]
    texts += [apply_random_edits(rng, texts[0], rng.choice([2, 3])) for _ in range(60)]
    texts += ["Two Words", "two\twords", "words two", "É", "é"]
    rows = generate_rows_with_duplicates(width) + list(enumerate(texts, 10_000))
    actual = find_near_duplicates(
        create_documents_df(spark, rows), MinHashSettings(width)
    ).collect()
    assert in_order(actual) == in_order(brute_force_clusters(rows, width))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    actual = find_near_duplicates(create_documents_df(spark, rows)).collect()
    assert in_order(actual) == [(1, 100, 1, True), (2, 80, 1, False), (3, 79, 3, True)]


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_signatures_estimate_jaccard_similarity_for_sparse_and_dense_sets(size):
    hashes = mix64(np.arange(1, 200 * size + 1, dtype=np.uint64)).reshape(200, size)
    full_signatures = compute_signatures(list(hashes), 160)
    subset_signatures = compute_signatures(list(hashes[:, size // 5 :]), 160)
    assert (full_signatures == subset_signatures).mean() == pytest.approx(0.8, abs=0.02)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(0), 300_000)
    rows = [
        (2, "a b"),
        *[(1, "A b")] * 2,
        (3, None),
        (None, "a b"),
        (5, text),
        (6, text + " x"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "content"
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns and preserves_extra_columns(result_df)
    assert in_order(result_df.select("doc_id").collect()) == [(1,), (3,), (5,), (None,)]


def test_empty_table(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0
