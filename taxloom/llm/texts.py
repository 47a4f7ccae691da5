"""Vectorized tokenization and hashing of a batch of texts stored in one UTF-8 byte buffer."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from taxloom.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of words. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBuffer:
    """A batch of texts stored in a contiguous byte array.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; nulls are treated as empty strings.
    ``lanes[p]`` is a view of the eight bytes starting at position ``p`` as a little-endian uint64.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        self.offsets = offsets - offsets[0]
        size = int(self.offsets[-1])
        padded = np.zeros(size + 8, np.uint8)
        self.data = padded[:size]
        if size:
            self.data[:] = np.frombuffer(data_buffer, np.uint8, size, offsets[0])
        if lower:
            self.data += (self.data - ord("A") < 26).view(np.uint8) * 32
        self.lanes = np.ndarray(size + 1, "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def words(self) -> WordSpans:
        """Return the byte spans of all matches of ``WORD_PATTERN``."""
        is_word_byte = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """Return the bytes of each span. Spans must be sorted and non-overlapping."""
        boundaries = np.zeros(2 * len(starts) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = starts, ends
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        gaps_and_spans = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return gaps_and_spans.take(np.arange(1, len(boundaries), 2))

    def word_names(self, words: WordSpans) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        sizes = words.ends - words.starts
        hashes = self._lane_hashes(words.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        tail_lane_counts = (sizes[long_words] - 1) // 8
        byte_offsets = 8 * concat_ranges(1, tail_lane_counts)
        tail_hashes = self._lane_hashes(
            np.repeat(words.starts[long_words], tail_lane_counts) + byte_offsets,
            np.repeat(sizes[long_words], tail_lane_counts) - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_lane_counts)[:-1]
        )
        return hashes

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return a 64-bit fingerprint of the ``size``-byte window at each start position."""
        hashes = np.full(len(starts), size, np.uint64)
        for offset in range(0, size, 8):
            lane = self.lanes[starts + offset] & _PREFIX_MASKS[min(8, size - offset)]
            hashes = combine_hashes(hashes, lane)
        return hashes

    def _lane_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        lanes = self.lanes[starts] & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(lanes + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
