import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from taxloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    find_piece_starts,
    round_trip,
    merge_chunk_boundaries,
)
from taxloom.llm.texts import TextBuffer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    in_order,
    preserves_extra_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import measure_peak_memory_mb

FRAGMENTS = [
    *"'' \n\tslrevdtmS7½.é漢😀 \x1c\x85",
    "'ll",
    "'re",
    "   ",
    "aaaaaaaa",
    "'s's",
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


def reference_pretoken_offsets(text):
    return [
        len(text[: match.start()].encode())
        for match in regex.finditer(SPLIT_PATTERN, text)
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(TRICKY_TEXTS, max_size=4))
def test_pretoken_offsets_match_split_pattern(vocabulary, batch):
    buffer = TextBuffer(pa.array(batch, pa.string()))
    expected = [
        offset + start
        for offset, text in zip(buffer.offsets, batch)
        for start in reference_pretoken_offsets(text)
    ]
    assert find_piece_starts(buffer, vocabulary.classes).tolist() == expected


@settings(deadline=None, max_examples=500)
@given(TRICKY_TEXTS.filter(bool), st.integers(1, 12), st.integers(0, 12))
@example(text="'lls'", size=1, overlap=4)
def test_merged_chunk_boundaries_match_unchunked_text(vocabulary, text, size, overlap):
    chunk_offsets = [
        len(text[:start].encode())
        + find_piece_starts(
            TextBuffer(pa.array([text[start : start + size + overlap]])),
            vocabulary.classes,
        )
        for start in range(0, len(text), size)
    ]
    merged_offsets = merge_chunk_boundaries(
        pa.py_buffer(text.encode()), chunk_offsets, vocabulary.classes
    )
    assert merged_offsets.tolist() == reference_pretoken_offsets(text)


@pytest.mark.parametrize("chunk_chars", [200, 16_384])
def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, chunk_chars):
    rng = random.Random(0)
    long_text = "".join(rng.choices(FRAGMENTS, k=60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "it's we'll I'D",
        random_text(rng, 50),
        long_text,
        "ab" * 40_000,
    ]
    texts.append(
        "".join(chr(rng.randrange(0xE000, 0x35000)) + "a" for _ in range(3000))
    )
    rows = [
        *enumerate(texts),
        (None, long_text),
        (7, long_text),
        (7, long_text),
        (7, " " * 20_000 + "x"),
    ]
    reference_encoding = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    result_df = round_trip(
        create_documents_df(spark, rows), vocabulary, chunk_chars, 16
    )
    assert in_order(result_df.drop("text").collect()) == in_order(
        (doc_id, reference_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_null_and_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [(None,), ([None],), ([64, -1],), ([10**6],), ([],), ([64, 65],)]
    decoded = decode(
        spark.createDataFrame(rows, "token_ids array<int>"), vocabulary
    ).collect()
    assert [row.decoded for row in decoded] == [None, None, None, None, b"", b"ab"]


def test_empty_table_and_conflicting_columns(spark, vocabulary):
    assert (
        decode(encode(create_documents_df(spark, []), vocabulary), vocabulary).count()
        == 0
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "a b")]), "token_ids"
    )
    result_df = encode(docs_df, vocabulary, chunk_chars=1)
    assert preserves_extra_columns(result_df) and result_df.first().token_ids == [
        64,
        275,
    ]


def test_vocabulary_loads_within_memory_limit():
    assert measure_peak_memory_mb(Vocabulary) < 25
