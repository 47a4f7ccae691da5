"""Byte-level BPE encoding and decoding, with long texts pre-tokenised in overlapping chunks.

The split pattern has no lookbehind, so a chunk starting at any offset splits the same way as the
full text from their first common boundary onward. Chunks are pre-tokenised in parallel and merged
at these boundaries; BPE merges then run once per distinct piece in each batch.
"""

import base64
import os
import sys
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.llm.arrays import counts_to_offsets
from taxloom.llm.frames import (
    PassthroughRows,
    ModelBroadcast,
    add_columns,
    to_column_dict,
    map_batches,
)
from taxloom.llm.texts import TextBuffer

# The regex that ``find_piece_starts`` implements, and the contraction suffixes it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
# A chunk boundary can split the last piece in two, e.g. "'ll" into "'" and "l".
_UNSTABLE_EDGE_PIECES = 2
_CODE_POINT_BATCH_SIZE = 4096
_SURROGATES = range(0xD800, 0xE000)


class Vocabulary:
    """A BPE vocabulary, loaded from a file with one base64 token and its rank per line.

    ``path`` is read once, on the driver. It defaults to ``byte_bpe_50k.tiktoken`` in the
    directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | None = None):
        vocab_file = Path(
            path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        entries = (
            line.split() for line in vocab_file.read_bytes().splitlines() if line
        )
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.classes = _character_classes()

    @cached_property
    def merge(self) -> Callable[[str], list[int]]:
        """Return a function that encodes a single piece into token IDs."""
        piece_encoding = tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )
        return piece_encoding.encode_ordinary

    @cached_property
    def tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Add ``token_ids``, matching tiktoken's encoding of the full ``text`` without special tokens.

    Texts of up to ``chunk_chars`` characters are encoded as one chunk, without a shuffle. Null and
    empty texts have no tokens. Every row is encoded, including duplicates and regardless of ID.
    Empty input gives an empty result. An existing ``token_ids`` column is replaced; all other
    columns are preserved.
    """
    return _encode(docs, vocabulary, chunk_chars, overlap_chars, and_decode=False)


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single Python worker instead of chaining two."""
    return _encode(docs, vocabulary, chunk_chars, overlap_chars, and_decode=True)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the concatenated bytes of ``token_ids``; null if any is null or unknown."""
    broadcast_vocab = ModelBroadcast(encoded_df.sparkSession, vocabulary)
    return add_columns(
        encoded_df,
        ["token_ids"],
        lambda batch: _decode(batch["token_ids"], broadcast_vocab.value),
        "decoded binary",
    )


def find_piece_starts(texts: TextBuffer, char_classes: np.ndarray) -> np.ndarray:
    """Return the byte offset of every ``SPLIT_PATTERN`` match, vectorised across all texts."""
    char_offsets = np.flatnonzero(texts.data & 0xC0 != 0x80)
    code_points = np.frombuffer(str(texts.data, "utf-8").encode("utf-32-le"), np.uint32)
    class_ids = char_classes[code_points]
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, texts.offsets)] = True

    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= class_ids[1:] != class_ids[:-1]
    is_last_blank = (
        (class_ids[:-1] == _BLANK) & (class_ids[1:] != _BLANK) & ~is_text_start[1:-1]
    )
    is_piece_start[:-2] |= is_last_blank
    is_piece_start[1:-1] &= ~(is_last_blank & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return char_offsets[is_piece_start[:-1]]


def merge_chunk_boundaries(
    text: pa.Buffer, chunks: Iterable[np.ndarray], char_classes: np.ndarray
) -> np.ndarray:
    """Merge the piece start offsets of overlapping chunks into those of the full text.

    If a piece is longer than the overlap, adjacent chunks share no boundary. The gap is then
    re-split from the last stable boundary, doubling the range until it realigns with a chunk.
    """
    chunks = list(chunks)
    merged, current, idx, stride = [], chunks[0], 1, 1
    while idx < len(chunks):
        stable = current[: max(1, len(current) - _UNSTABLE_EDGE_PIECES + 1)]
        common = np.intersect1d(
            stable[stable >= chunks[idx][0]], chunks[idx], assume_unique=True
        )
        boundary = common[0] if len(common) else stable[-1]
        merged.append(current[current < boundary])
        if len(common):
            current = chunks[idx][chunks[idx] >= boundary]
            idx = idx + 1
            stride = 1
        else:
            idx, stride = idx + stride, 2 * stride
            while idx + 1 < len(chunks) and chunks[idx + 1][0] <= boundary:
                idx += 1
            end = chunks[idx + 1][0] if idx + 1 < len(chunks) else len(text)
            gap = TextBuffer(pa.array([text[boundary:end].to_pybytes()]))
            current = boundary + find_piece_starts(gap, char_classes)
            if end == len(text):
                break
    return np.concatenate([*merged, current])


def _encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int,
    overlap_chars: int,
    and_decode: bool,
) -> DataFrame:
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "chunks need a positive size and an overlap that is not negative"
        )
    broadcast_vocab = ModelBroadcast(docs.sparkSession, vocabulary)
    docs = docs.withColumn("text", F.col("text").cast("string"))
    added_schema = (
        "token_ids array<int>, decoded binary" if and_decode else "token_ids array<int>"
    )
    passthrough = PassthroughRows(docs, ["doc_id", "text"], added_schema)

    def build_token_columns(texts: TextBuffer, starts: np.ndarray) -> dict:
        ids = _encode_pieces(texts, starts, broadcast_vocab.value)
        return {"token_ids": ids} | (
            _decode(ids, broadcast_vocab.value) if and_decode else {}
        )

    def encode_short_texts(batch: pa.RecordBatch) -> dict:
        texts = TextBuffer(batch["text"])
        starts = find_piece_starts(texts, broadcast_vocab.value.classes)
        return to_column_dict(batch) | build_token_columns(texts, starts)

    def encode_long_texts(batch: pa.RecordBatch) -> dict:
        texts, starts = TextBuffer(batch["text"]), []
        for text, chunks, offset in zip(batch["text"], batch["chunks"], texts.offsets):
            chunk_starts = (chunk["starts"].values.to_numpy() for chunk in chunks)
            starts.append(
                offset
                + merge_chunk_boundaries(
                    text.as_buffer(), chunk_starts, broadcast_vocab.value.classes
                )
            )
        return to_column_dict(batch.drop_columns("chunks")) | build_token_columns(
            texts, np.concatenate(starts)
        )

    def pre_tokenise(batch: pa.RecordBatch) -> dict:
        texts = TextBuffer(batch["chunk"])
        starts = find_piece_starts(texts, broadcast_vocab.value.classes)
        list_offsets = np.searchsorted(starts, texts.offsets)
        starts += np.repeat(
            batch["offset"].to_numpy() - texts.offsets[:-1], np.diff(list_offsets)
        )
        start_lists = pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), starts.astype(np.int32)
        )
        return {"key": batch["key"], "offset": batch["offset"], "starts": start_lists}

    is_long = F.zeroifnull(F.char_length("text")) > chunk_chars
    join_key = F.struct(
        F.xxhash64("doc_id").alias("id"), F.sha2("text", 256).alias("content")
    )
    long_df = passthrough.rows.filter(is_long).withColumn("key", join_key)
    chunk_key_schema = "key struct<id: long, content: string>, offset long"
    chunks_df = map_batches(
        long_df.select("key", "text"),
        lambda batch: _split_into_chunks(batch, chunk_chars, overlap_chars),
        f"{chunk_key_schema}, chunk string",
    )
    boundaries_df = (
        map_batches(
            chunks_df.distinct(), pre_tokenise, f"{chunk_key_schema}, starts array<int>"
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "starts"))).alias("chunks"))
    )
    chunked_df = long_df.join(boundaries_df, "key").drop("key")
    encoded_long_df = map_batches(chunked_df, encode_long_texts, passthrough.schema)
    encoded_short_df = map_batches(
        passthrough.rows.filter(~is_long), encode_short_texts, passthrough.schema
    )
    return passthrough.restore(encoded_short_df.union(encoded_long_df))


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> dict:
    ids = id_lists.flatten()
    tokens = vocabulary.tokens
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    list_offsets = counts_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    ).astype(np.int32)
    token_bytes = pa.ListArray.from_arrays(
        list_offsets,
        tokens.take(pc.if_else(in_range, ids, None)),
        mask=id_lists.is_null(),
    )
    return {"decoded": pc.binary_join(token_bytes, b"")}


def _split_into_chunks(
    batch: pa.RecordBatch, chunk_chars: int, overlap_chars: int
) -> dict:
    row_indices, byte_offsets, chunks = [], [], []
    for row_idx, text in enumerate(batch["text"].to_pylist()):
        byte_offset = 0
        for start in range(0, len(text), chunk_chars):
            row_indices.append(row_idx)
            byte_offsets.append(byte_offset)
            chunks.append(text[start : start + chunk_chars + overlap_chars])
            byte_offset += len(text[start : start + chunk_chars].encode())
    return {
        "key": batch["key"].take(row_indices),
        "offset": byte_offsets,
        "chunk": chunks,
    }


def _encode_pieces(
    texts: TextBuffer, starts: np.ndarray, vocabulary: Vocabulary
) -> pa.ListArray:
    ends = np.append(starts, len(texts.data))[1:]
    pieces = texts.strings(starts, ends).view(pa.large_string()).dictionary_encode()
    encoded_pieces = [
        vocabulary.merge(piece) for piece in pieces.dictionary.to_pylist()
    ]
    token_ids = pa.array(encoded_pieces, pa.list_(pa.int32())).take(pieces.indices)
    list_offsets = token_ids.offsets.take(np.searchsorted(starts, texts.offsets))
    return pa.ListArray.from_arrays(list_offsets, token_ids.values)


def _character_classes() -> np.ndarray:
    """Classify every code point using tiktoken, since Unicode versions differ across libraries."""
    byte_ranks = {bytes([value]): value for value in range(256)}
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for class_id, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_BLANK, r"\s"),
    ):
        probe = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        for code_points in batched(range(len(char_classes)), _CODE_POINT_BATCH_SIZE):
            chars = "".join(
                chr(code_point)
                for code_point in code_points
                if code_point not in _SURROGATES
            )
            char_classes[
                list(map(ord, bytes(probe.encode_ordinary(chars)).decode()))
            ] = class_id
    return char_classes
