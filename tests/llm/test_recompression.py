import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxloom.llm.arrays import mix64
from taxloom.llm.recompression import select_window_symbols, remove_repeated_passages
from tests.llm.corpora import (
    WORD_PATTERN,
    create_documents_df,
    in_order,
    preserves_extra_columns,
    random_text,
    generate_rows_with_duplicates,
    with_conflicting_columns,
)


def brute_force_span_dedup(rows, window):
    tokenized_docs = [WORD_PATTERN.findall(text or "") for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(
        rows, tokenized_docs, ngrams_by_doc, strict=True
    ):
        removed = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), kept_text


@pytest.mark.parametrize("window", [1, 6, 35])
def test_span_dedup_matches_brute_force(spark, window):
    rows = generate_rows_with_duplicates(window)
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window, block_bytes=10_000
    )
    actual = result.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert in_order(actual) == in_order(brute_force_span_dedup(rows, window))


@settings(deadline=None, max_examples=300)
@given(st.tuples(*[st.lists(st.integers(1, 4), max_size=60)] * 4), st.integers(1, 40))
def test_identical_windows_select_same_symbol_in_any_context(parts, window):
    prefix, middle, suffix, passage = parts
    words = [*prefix, *passage, *middle, *passage, *suffix]
    symbols, selected = select_window_symbols(mix64(np.array(words, np.uint64)), window)
    first_positions = {}
    for pos in range(len(words) - window + 1):
        first_pos = first_positions.setdefault(tuple(words[pos : pos + window]), pos)
        assert symbols[selected[first_pos]] == symbols[selected[pos]]
        assert (
            first_pos == pos
            or selected[pos] == 0
            or selected[first_pos] != selected[pos]
        )


def test_few_selected_symbols_cover_nearly_all_windows():
    word_hashes = mix64(np.random.default_rng(0).integers(1, 5000, 20_000, np.uint64))
    _, selected = select_window_symbols(word_hashes, 35)
    assert len(set(selected)) < len(word_hashes) / 5
    assert (selected[:-34] == 0).mean() < 0.01


def test_reports_removed_spans_in_very_long_document(spark):
    rng = random.Random(0)
    passage = random_text(rng, 40)
    rows = [(1, f"{random_text(rng, 400_000)} {passage} end"), (2, passage)]
    result = remove_repeated_passages(create_documents_df(spark, rows)).orderBy(
        "doc_id"
    )
    assert [row.removed_spans for row in result.collect()] == [
        [(400_000, 400_040)],
        [(0, 40)],
    ]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, None)]), "n_words"
    )
    result = remove_repeated_passages(docs_df)
    assert preserves_extra_columns(result)
    assert result.select("n_words", "kept_text").collect() == [(0, "")]
