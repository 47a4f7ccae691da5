import random
from collections import Counter

import pytest

from taxloom.llm.fair_mixing import MixSettings, mix_documents, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    create_documents_df,
    in_order,
    preserves_extra_columns,
    with_conflicting_columns,
)

SOURCE_COLUMN_DDL = ", source string"


def get_selected_by_source(plan):
    selected = Counter()
    for row in plan:
        selected[row.source] += row.taken
    return selected


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    doc_counts = {"Z": 74, "a": 1, "é": 13, None: 12}
    rows = [
        (1, "w " * 10, source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    plan = plan_mix(create_documents_df(spark, rows, SOURCE_COLUMN_DDL)).collect()
    # With weights 1, 2, 3, 1 the middle two sources are capped; the others split the rest evenly.
    expected_targets = {"Z": 290, "a": 30, "é": 390, None: 290}
    assert {row.source: row.target for row in plan} == pytest.approx(expected_targets)
    assert get_selected_by_source(plan) == expected_targets


def test_plan_is_deterministic_and_every_prefix_follows_weights(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randrange(1, 20) for _ in range(600))]
    rows = [(doc_id, text, rng.choice("aaabc")) for doc_id, text in enumerate(texts)]
    rows += [(None, "no id", "b"), *[rows[-1]] * 2]
    plan = plan_mix(create_documents_df(spark, rows, SOURCE_COLUMN_DDL)).collect()
    assert in_order(plan) == in_order(
        plan_mix(create_documents_df(spark, rows[::-1], SOURCE_COLUMN_DDL)).collect()
    )
    sizes = [
        (doc_id, len(WORD_PATTERN.findall(text or ""))) for doc_id, text, _ in rows
    ]
    assert in_order((row.doc_id, row.size) for row in plan) == in_order(sizes)

    mix = sorted((position, row) for row in plan for position in row.positions)
    assert [position for position, _ in mix] == list(range(len(mix)))
    running_totals = Counter()
    for _, row in mix:
        running_totals[row.source] += row.size
        normalized_totals = [
            running_totals[source] / weight for weight, source in enumerate("abc", 1)
        ]
        assert (
            max(normalized_totals) - min(normalized_totals) < 20
            and row.taken <= 3 * row.size
        )
    assert 0 <= sum(size for _, size in sizes) - running_totals.total() < 20


def test_explicit_weights_repeat_and_drop_whole_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "c d", None),
        (2, "w " * 500_000, "unnamed"),
        (3, None, "x"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows, SOURCE_COLUMN_DDL), "size", "mix_position"
    )
    mixed_df = mix_documents(docs_df, MixSettings({"x": 1, None: 1}, max_epochs=2))
    assert preserves_extra_columns(mixed_df)
    assert [row.text for row in mixed_df.orderBy("mix_position").collect()] == [
        "a b",
        "c d",
    ] * 2


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_selects_nothing(spark, rows):
    plan_df = plan_mix(create_documents_df(spark, rows, SOURCE_COLUMN_DDL))
    assert plan_df.select("target", "taken").collect() == [(0, 0)] * len(rows)
