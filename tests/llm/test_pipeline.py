import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from taxloom.llm.frames import materialize
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    preserves_extra_columns,
    with_conflicting_columns,
)

METADATA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def test_each_stage_applies_and_preserves_clean_documents(spark, data_folder):
    source_rows = pq.read_table(
        data_folder / "sf0.001" / "documents.parquet"
    ).to_pylist()
    rng = random.Random(0)

    def generate_text(lang):
        words = sorted(
            {
                w
                for row in source_rows
                if row["lang"] == lang
                for w in row["text"].split()
            }
        )
        return " ".join(rng.choices(words, k=200))

    # Synthetic data: clean texts, exact and near duplicates, a duplicated passage and edge cases.
    clean_texts = {
        doc_id: generate_text(lang) for doc_id, lang in enumerate(["en", "de"] * 15)
    }
    unique_text = generate_text("en")
    shared_passage = " ".join(clean_texts[4].split()[:60])
    dirty_texts = {
        30: clean_texts[0],
        32: apply_random_edits(rng, clean_texts[2], 1),
        34: f"{unique_text}\n{shared_passage}",
    }
    dirty_texts |= {36: None, 38: "", 40: "1 2 3"}
    rows = [
        (
            doc_id,
            text,
            ["en", "de"][doc_id % 2],
            "small" if doc_id == 1 else None,
            len(text or ""),
        )
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    docs_df = create_documents_df(
        spark,
        [*rows, rows[5], (None, generate_text("de"), None, None, None)],
        METADATA_COLUMNS_DDL,
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "kept_text", "n_removed", "mix_position"
    )

    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert all(
        preserves_extra_columns(df) and df.first().score == "own score"
        for df in stage_dfs
    )

    lang_filtered, doc_deduped, passage_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs[1:]
    )
    assert {row.doc_id for row in lang_filtered} == {*clean_texts, 30, 32, 34, None}
    assert sorted(str(row.doc_id) for row in doc_deduped) == sorted(
        map(str, [*clean_texts, 34, None])
    )
    assert {
        row.doc_id: row.text for row in passage_deduped if row.n_chars
    } == clean_texts | {34: f"{unique_text}\n"}
    assert all(row.n_chars in (None, len(row.text)) for row in passage_deduped)
    assert [row.doc_id for row in mixed].count(1) == 3
    assert len(encoded) == len(mixed) and all(row.round_trip for row in encoded)


@pytest.mark.parametrize(
    "rows, tokens", [([], []), ([(1, "a b", None, None, None)], [[64, 275]])]
)
def test_empty_and_unlabelled_tables(spark, tmp_path, rows, tokens):
    create_documents_df(spark, rows, METADATA_COLUMNS_DDL).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert [
        row.token_ids for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == tokens
