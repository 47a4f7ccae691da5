import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from taxloom.llm import queries
from taxloom.llm.hidden_markov import (
    HmmParameters,
    MarkovSettings,
    expected_counts,
    log10_likelihoods,
    score_documents,
    train_markov_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_extra_columns,
    random_text,
    with_conflicting_columns,
)

CHAIN = HmmParameters(
    np.array([0.3, 0.7]),
    np.array([[0.9, 0.1], [0.4, 0.6]]),
    np.array([[0.5, 0.3, 0.2], [0.1, 0.2, 0.7]]),
)
SEQUENCES = [[0, 2, 2, 1], [1, 0], [2]]


def paths(sequence):
    for path in product(range(2), repeat=len(sequence)):
        transition_prob = math.prod(
            CHAIN.transitions[transition] for transition in pairwise(path)
        )
        yield path, CHAIN.initial[path[0]] * transition_prob * CHAIN.emissions[
            path, sequence
        ].prod()


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def test_forward_algorithm_matches_sum_over_all_paths():
    sequences = SEQUENCES[::-1]
    actual = log10_likelihoods(CHAIN, np.concatenate(sequences), np.array([1, 2, 4]))
    assert 10**actual == pytest.approx(
        [sum(p for _, p in paths(sequence)) for sequence in sequences]
    )


def test_expected_counts_match_weighted_sum_over_all_paths():
    expected = HmmParameters(*map(np.zeros_like, CHAIN))
    for sequence in SEQUENCES:
        likelihood = sum(p for _, p in paths(sequence))
        for path, p in paths(sequence):
            expected.initial[path[0]] += p / likelihood
            np.add.at(expected.emissions, (path, sequence), p / likelihood)
            for transition in pairwise(path):
                expected.transitions[transition] += p / likelihood
    actual = expected_counts(
        CHAIN, np.array([0, 1, 2, 2, 0, 2, 1]), np.array([3, 2, 1, 1])
    )
    for actual_array, expected_array in zip(actual, expected, strict=True):
        assert actual_array == pytest.approx(expected_array)


def test_counts_and_base_scores_match_brute_force(spark):
    rng = random.Random(0)
    train_rows = [
        (1, text)
        for text in [*EDGE_CASE_TEXTS, "The the THE", *[random_text(rng, 900, 300)] * 2]
    ]
    eval_rows = [*train_rows, (None, "unseen the"), (2, random_text(rng, 100_000, 400))]
    model = train_markov_model(
        create_documents_df(spark, train_rows), MarkovSettings(iterations=2)
    )
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))

    result_df = score_documents(
        with_conflicting_columns(create_documents_df(spark, eval_rows), "score"), model
    )
    rows = result_df.collect()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert len(rows) == len(eval_rows) and preserves_extra_columns(result_df)
    for row in rows:
        doc_tokens = tokens(row.text)
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(base_score)
        assert -math.inf < row.score < 0


def test_hmm_outperforms_unigram_baseline_on_held_out_texts(spark, data_folder):
    held_out_df = queries.hidden_markov_scores(
        spark, str(data_folder / "sf0.01")
    ).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.2
    )


def test_empty_tables(spark):
    model = train_markov_model(
        create_documents_df(spark, []), MarkovSettings(iterations=1, shapes=10)
    )
    assert score_documents(create_documents_df(spark, []), model).count() == 0
    row = score_documents(create_documents_df(spark, [(1, "a")]), model).first()
    assert (row.n_known, row.base_score, row.score) == (0, 0, pytest.approx(-2))
