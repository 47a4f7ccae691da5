"""Select the suffixes of a corpus at which a maximal repeat can start.

A maximal repeat starts with a left-diverse window of ``min_bytes``: one whose occurrences are not
all preceded by the same byte. Such windows are rare, and two shuffles of fingerprints find them
without enumerating every window. The first looks up anchors, the minimizers of the windows.
Identical windows have identical anchors, so only an anchor that repeats with different left
contexts can belong to a left-diverse window. The second looks up the windows of those anchors. Each
suffix is truncated where its anchors stop repeating, since no repeat can extend further.
"""

from collections.abc import Generator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taxloom.llm.arrays import doubling_steps, mix64, is_run_start, concat_ranges
from taxloom.llm.blocks import (
    DISTINCT_MARK,
    LookupResponse,
    DocumentBlocks,
    LookupRequest,
)
from taxloom.llm.texts import TextBuffer

_SUFFIX_SCHEMA = "prefix long, suffix binary, left short, doc_id long, start long, block int, row int"
_ANCHOR_BYTES = 24
_CACHED_WINDOWS = 1 << 16


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for finding repeats of at least ``min_bytes``.

    To keep the total suffix size linear in the corpus size, each text is split every ``part_bytes``,
    and also after every ``part_suffixes`` repeat starts within one repeated region. Parts overlap
    by ``min_bytes - 1``, so a repeat that crosses a split is found as overlapping pieces that cover
    the same bytes. The suffix array is scanned in segments of ``segment_suffixes``.
    """

    min_bytes: int = 50
    part_bytes: int = 32_768
    part_suffixes: int = 32
    segment_suffixes: int = 4096

    def __post_init__(self):
        if (
            min(
                self.min_bytes,
                self.part_bytes,
                self.part_suffixes,
                self.segment_suffixes,
            )
            < 1
        ):
            raise ValueError("all sizes must be positive")


def select_left_diverse_suffixes(
    blocks: DocumentBlocks, settings: RepeatSettings
) -> DataFrame:
    """Return each left-diverse ``suffix`` with its location.

    ``prefix`` is the fingerprint of the suffix's first window. ``left`` is the preceding byte plus
    one, or ``DISTINCT_MARK`` at the start of a text or part.
    """
    process_block, responses = blocks.answer(
        partial(_select_block_suffixes, settings), questions=2
    )
    return blocks.apply(process_block, _SUFFIX_SCHEMA, responses)


def _select_block_suffixes(
    settings: RepeatSettings, block: int, rows: pa.Table
) -> Generator[LookupRequest, LookupResponse, dict]:
    texts = TextBuffer(rows["text"])
    window_bytes = settings.min_bytes
    anchor_bytes = min(_ANCHOR_BYTES, (window_bytes + 1) // 2)
    kmers_per_window = window_bytes - anchor_bytes + 1
    has_id = rows["doc_id"].is_valid().to_numpy()
    parts = _split_into_parts(
        texts.offsets[:-1],
        np.maximum(texts.sizes - window_bytes + 1, 0) * has_id,
        settings,
    )
    range_starts, range_ends, anchors, is_part_start = _anchored_windows(
        texts, *parts, anchor_bytes, kmers_per_window
    )

    left_contexts = texts.fingerprints(
        np.maximum(anchors - kmers_per_window, 0), kmers_per_window
    )
    left_contexts[is_part_start | (anchors < kmers_per_window)] = DISTINCT_MARK
    is_repeated, is_diverse = yield LookupRequest(
        texts.fingerprints(anchors, anchor_bytes), marks=left_contexts
    )

    window_counts = (range_ends - range_starts)[is_diverse]
    window_starts = concat_ranges(range_starts[is_diverse], window_counts)
    anchor_indices = np.repeat(np.flatnonzero(is_diverse), window_counts)
    left_marks = texts.data[window_starts - 1].astype(np.uint16) + 1
    left_marks[
        is_part_start[anchor_indices] & (window_starts == range_starts[anchor_indices])
    ] = DISTINCT_MARK
    prefixes = texts.fingerprints(window_starts, window_bytes)
    is_selected = (yield LookupRequest(prefixes, marks=left_marks)).diverse

    is_region_start = is_part_start | is_run_start(is_repeated)
    region_ids = (np.cumsum(is_region_start) - 1)[anchor_indices[is_selected]]
    starts = window_starts[is_selected]
    left_marks = left_marks[is_selected]
    region_ends = range_ends[np.roll(is_region_start, -1)][region_ids]
    is_split, part_ends = _split_suffix_runs(
        starts, region_ids, region_ends, settings.part_suffixes
    )
    left_marks[is_split] = DISTINCT_MARK

    doc_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    return {
        "prefix": prefixes[is_selected].view(np.int64),
        "suffix": _slice_bytes(
            texts.data.tobytes(), starts, part_ends + window_bytes - 1
        ),
        "left": left_marks.view(np.int16),
        "doc_id": rows["doc_id"].take(doc_indices).cast(pa.int64()),
        "start": starts - texts.offsets[doc_indices],
        "block": np.full(len(starts), block, np.int32),
        "row": doc_indices.astype(np.int32),
    }


def _split_into_parts(
    offsets: np.ndarray, window_counts: np.ndarray, settings: RepeatSettings
):
    """Return the half-open range of window positions in each part of each text."""
    part_counts = -(-window_counts // settings.part_bytes)
    part_starts = np.repeat(offsets, part_counts) + settings.part_bytes * concat_ranges(
        0, part_counts
    )
    return part_starts, np.minimum(
        part_starts + settings.part_bytes,
        np.repeat(offsets + window_counts, part_counts),
    )


def _anchored_windows(
    texts: TextBuffer,
    part_starts: np.ndarray,
    part_ends: np.ndarray,
    anchor_bytes: int,
    kmers_per_window: int,
):
    """Group consecutive windows that share an anchor into ranges.

    Returns each range's start, end and anchor position, and whether it is the first in its part.
    """
    offset_mask = np.uint32((1 << kmers_per_window.bit_length()) - 1)
    num_windows = max(len(texts.data) - anchor_bytes - kmers_per_window + 2, 0)
    minimizers = np.empty(num_windows, np.uint32)
    for chunk_start in range(0, num_windows, _CACHED_WINDOWS):
        chunk = texts.data[
            chunk_start : chunk_start
            + _CACHED_WINDOWS
            + anchor_bytes
            + kmers_per_window
            - 2
        ]
        minimizers[chunk_start : chunk_start + _CACHED_WINDOWS] = _minimizers(
            chunk, anchor_bytes, kmers_per_window, offset_mask
        )

    is_boundary = np.zeros(num_windows + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1] - 1
    is_boundary[part_starts] = is_boundary[part_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    first_indices = np.searchsorted(boundaries, part_starts)
    range_counts = np.searchsorted(boundaries, part_ends) - first_indices
    range_indices = concat_ranges(first_indices, range_counts)
    range_starts = boundaries[range_indices]
    is_part_start = range_indices == np.repeat(first_indices, range_counts)
    return (
        range_starts,
        boundaries[range_indices + 1],
        range_starts + (minimizers[range_starts] & offset_mask),
        is_part_start,
    )


def _minimizers(
    data: np.ndarray, anchor_bytes: int, kmers_per_window: int, offset_mask: np.uint32
):
    """Return each window's minimum k-mer hash, with its offset in the window in the low bits."""
    steps = doubling_steps(anchor_bytes)
    multipliers = (
        mix64(np.arange(1, len(steps) + 2, dtype=np.uint64)).astype(np.uint32) | 1
    )
    hashes = data.astype(np.uint32)
    for step, multiplier in zip(steps, multipliers, strict=False):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    hashes = (hashes ^ hashes >> 15) * multipliers[-1] & ~offset_mask
    for step in doubling_steps(kmers_per_window):
        hashes = np.minimum(hashes[:-step], hashes[step:] + step)
    return hashes


def _split_suffix_runs(
    starts: np.ndarray,
    region_ids: np.ndarray,
    region_ends: np.ndarray,
    part_suffixes: int,
):
    """Split each region into parts of at most ``part_suffixes`` suffixes.

    Returns whether each suffix is a split point, and the exclusive end of its window positions.
    """
    suffix_counts = np.diff(
        np.flatnonzero(is_run_start(region_ids)), append=len(starts)
    )
    ranks = concat_ranges(0, suffix_counts)
    steps_to_split = part_suffixes - ranks % part_suffixes
    next_part_starts = starts.take(np.arange(len(starts)) + steps_to_split, mode="clip")
    has_next = ranks + steps_to_split < np.repeat(suffix_counts, suffix_counts)
    return (ranks > 0) & (steps_to_split == part_suffixes), np.where(
        has_next, next_part_starts, region_ends
    )


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.ChunkedArray:
    span_chunks = np.array_split(
        np.column_stack([starts, ends]), len(starts) // _CACHED_WINDOWS + 1
    )
    return pa.chunked_array(
        [
            pa.array([data[start:end] for start, end in chunk.tolist()], pa.binary())
            for chunk in span_chunks
        ]
    )
