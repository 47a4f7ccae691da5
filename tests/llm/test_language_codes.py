import random

import numpy as np
import pytest

from taxloom.llm import queries
from taxloom.llm.language_codes import (
    LanguageModel,
    generate_codewords,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import (
    create_documents_df,
    preserves_extra_columns,
    with_conflicting_columns,
)
from tests.support import measure_peak_memory_mb

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcde", "bb": "fghij", "cc": "αβγδε"}


def generate_language_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(ALPHABETS[lang], k=4)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (1, generate_language_text(rng, lang, 30), lang)
        for lang in ALPHABETS
        for _ in range(40)
    ]
    rows += [(2, None, "dd"), (3, "unlabelled", None), (None, "", "aa")]
    return train_language_model(
        create_documents_df(spark, rows, ", lang string"), max_examples=60
    )


def test_held_out_accuracy(spark, data_folder):
    dataset_dir = data_folder / "sf0.01"
    ground_truth_df = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    held_out_df = (
        queries.language_id(spark, str(dataset_dir))
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_training_does_not_collect_examples_to_driver(spark):
    rng = random.Random(2)
    rows = [
        (1, generate_language_text(rng, lang, 10), lang)
        for lang in ALPHABETS
        for _ in range(400)
    ]
    docs_df = create_documents_df(spark, rows, ", lang string")
    assert measure_peak_memory_mb(lambda: train_language_model(docs_df)) < 8


@pytest.mark.parametrize("languages", [4, 6, 30])
def test_decoding_corrects_single_bit_error(languages):
    codewords = generate_codewords(languages, np.random.default_rng(0))
    bit_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    decoder = LanguageModel([], codewords, bit_weights, np.zeros(0))
    for bit in range(codewords.shape[1]):
        margins = 3 * codewords
        margins[:, bit] *= -1
        assert decoder.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_handles_edge_cases_and_classifies_long_text_beyond_prefix(spark, model):
    rng = random.Random(1)
    long_text = f"{generate_language_text(rng, 'aa', 1000)} {generate_language_text(rng, 'cc', 200_000)}"
    texts = [
        None,
        "",
        "12 + 3 😀",
        long_text,
        *[generate_language_text(rng, "bb", 3)] * 2,
        "zzz",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "score"
    )
    result_df = identify_languages(docs_df, model)
    *rows, unseen_lang_row = result_df.select(
        "lang_pred", "ambiguous", "score"
    ).collect()
    assert model.languages == ["aa", "bb", "cc"] and preserves_extra_columns(result_df)
    assert rows[:3] == [("und", False, 0.0)] * 3
    assert [row[:2] for row in rows[3:]] == [
        ("cc", False),
        ("bb", False),
        ("bb", False),
    ]
    assert unseen_lang_row.ambiguous and 0 < unseen_lang_row.score < 0.6


@pytest.mark.parametrize(
    "labelled, expected", [([], ("und", 0)), ([(1, "a", "aa")], ("aa", 1))]
)
def test_training_with_no_labels_or_single_language(spark, labelled, expected):
    docs_df = create_documents_df(spark, labelled, ", lang string")
    degenerate_model = train_language_model(docs_df)
    assert identify_languages(docs_df, degenerate_model).count() == len(labelled)
    assert (
        identify_languages(
            create_documents_df(spark, [(1, "word")]), degenerate_model
        ).first()[2:4]
        == expected
    )
