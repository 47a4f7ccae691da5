import random
from collections import defaultdict

import pytest

from taxloom.llm.repeat_suffixes import RepeatSettings
from taxloom.llm.suffix_array import find_maximal_repeats, remove_later_repeats
from tests.llm.corpora import (
    create_documents_df,
    in_order,
    preserves_extra_columns,
    random_text,
    generate_rows_with_duplicates,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows, width):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for pos in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[pos : pos + width], doc_id)
    for doc_id, data in encoded_docs:
        removed = set()
        for pos in range(len(data) - width + 1):
            if doc_id is not None and first_doc_ids[data[pos : pos + width]] < doc_id:
                removed.update(range(pos, pos + width))
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        yield doc_id, len(data), len(removed), sum(
            pos - 1 not in removed for pos in removed
        ), kept_bytes


def brute_force_repeats(rows, width):
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in rows:
        for start in range(len(text)):
            for end in range(start + width, len(text) + 1):
                context = text[start - 1] if start else doc_id, text[
                    end : end + 1
                ] or doc_id
                occurrences_by_substring[text[start:end]].append(
                    (doc_id, start, *context)
                )
    for substring, occurrences in occurrences_by_substring.items():
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (2, 3)
        ):
            for occurrence in occurrences:
                yield *min(occurrences)[:2], len(substring), len(
                    occurrences
                ), *occurrence[:2]


def run_substring_dedup(spark, rows, settings):
    result = remove_later_repeats(
        create_documents_df(spark, rows), settings, block_bytes=20_000
    )
    columns = "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    return in_order(result.selectExpr(*columns).collect())


@pytest.mark.parametrize(
    "settings",
    [
        RepeatSettings(),
        RepeatSettings(part_bytes=200, part_suffixes=3, segment_suffixes=7),
        RepeatSettings(min_bytes=9, part_suffixes=1, segment_suffixes=100),
    ],
)
def test_substring_dedup_matches_brute_force(spark, settings):
    rows = generate_rows_with_duplicates(settings.segment_suffixes)
    assert run_substring_dedup(spark, rows, settings) == in_order(
        brute_force_substring_dedup(rows, settings.min_bytes)
    )


@pytest.mark.parametrize("width, segment_suffixes", [(1, 50), (4, 3), (8, 4096)])
def test_maximal_repeat_occurrences_match_brute_force(spark, width, segment_suffixes):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(50))))
        for doc_id in range(20)
    ]
    rows += [(20, rows[0][1]), (21, "a" * 30)]
    settings = RepeatSettings(
        width, part_suffixes=100, segment_suffixes=segment_suffixes
    )
    actual = find_maximal_repeats(create_documents_df(spark, rows), settings).collect()
    assert in_order(actual) == in_order(brute_force_repeats(rows, width))


def test_removes_very_long_duplicate_and_repeats_at_length_threshold(spark):
    long_text = random_text(random.Random(0), 150_000).replace("é", "e")
    rows = [
        (1, long_text),
        (2, f"<{long_text}>"),
        (3, f"<{long_text[-49:]}>"),
        (4, f"<{long_text[-50:]}>"),
    ]
    removed = [row[2:4] for row in run_substring_dedup(spark, rows, RepeatSettings())]
    assert removed == [(0, 0), (len(long_text), 1), (50, 1), (51, 1)]


def test_kept_text_drops_partial_utf8_character(spark):
    shared_text = "0123456789" * 5
    rows = [(1, f"{shared_text}é"), (2, f"x{shared_text}è!")]
    row = (
        remove_later_repeats(create_documents_df(spark, rows))
        .filter("doc_id = 2")
        .first()
    )
    assert (row.kept_bytes, row.kept_text) == (b"x\xa8!", "x!")


def test_handles_empty_input_and_conflicting_columns(spark):
    assert remove_later_repeats(create_documents_df(spark, [])).count() == 0
    result = remove_later_repeats(
        with_conflicting_columns(create_documents_df(spark, [(1, None)]), "n_bytes")
    )
    assert preserves_extra_columns(result)
    assert result.select("n_bytes", "kept_text").collect() == [(0, "")]
