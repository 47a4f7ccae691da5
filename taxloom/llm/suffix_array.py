"""Find maximal repeats with an enhanced suffix array and remove their later occurrences.

Spark range-partitions and sorts the suffixes at which a repeat can start (see ``repeat_suffixes``).
Together with the longest common prefix (LCP) of adjacent suffixes and the byte preceding each
suffix, they form an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004). A stack-based
scan traverses its LCP interval tree bottom-up. An interval is a maximal repeat if it is
left-diverse, i.e. its suffixes are not all preceded by the same byte. Its suffixes are the
occurrences of that repeat.

The array is scanned in small segments, even under heavy skew, such as one passage filling a third
of it. The part of an interval that lies in other segments is represented by a boundary summary,
which has one aggregated entry per LCP depth.
"""

from collections.abc import Callable, Iterator
from functools import partial
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.llm.arrays import (
    merge_spans,
    counts_to_offsets,
    is_run_start,
    concat_ranges,
    build_span_lists,
    sum_by_group,
)
from taxloom.llm.blocks import BLOCK_BYTES, DISTINCT_MARK, DocumentBlocks
from taxloom.llm.frames import materialize
from taxloom.llm.repeat_suffixes import RepeatSettings, select_left_diverse_suffixes
from taxloom.llm.texts import TextBuffer
from taxloom.sources.scratch import Scratch

# ``depth`` is the LCP length with the next entry. ``count`` can exceed 1 in a summary entry.
_ENTRY_DTYPE = np.dtype(
    [
        ("depth", "<i4"),
        ("left", "<i2"),
        ("count", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i8"),
        ("block", "<i4"),
        ("row", "<i4"),
    ]
)
_SEGMENT_SCHEMA = (
    "segment long, entries binary, prefixes array<long>, first binary, last binary, "
    "shared long, seen_from_before binary, seen_from_after binary"
)
_OCCURRENCE_SCHEMA = "first_doc_id long, first_start long, n_bytes long, n_occurrences long, doc_id long, start long"
_ADDED_SCHEMA = (
    "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, "
    "kept_bytes binary, kept_text string"
)


class Occurrences(NamedTuple):
    """Parallel arrays with one element per occurrence of a repeat.

    ``entry`` and ``first`` are the entry indices of the occurrence and of the repeat's earliest
    occurrence. ``size`` and ``frequency`` are the repeat's length and occurrence count.
    """

    entry: np.ndarray
    first: np.ndarray
    size: np.ndarray
    frequency: np.ndarray


def find_maximal_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per occurrence (``doc_id``, ``start``) of each maximal repeat of UTF-8 bytes.

    A repeat is identified by its earliest occurrence (``first_doc_id``, ``first_start``) and its
    length (``n_bytes``), and has ``n_occurrences`` rows. Repeats never cross document boundaries,
    but may recur within one document. Rows with a null id or text are ignored, and a duplicate row
    counts as another occurrence.
    """
    segments = build_enhanced_suffix_array(DocumentBlocks(docs, block_bytes), settings)
    return _scan_segments(segments, _build_occurrence_columns, _OCCURRENCE_SCHEMA)


def remove_later_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove repeated substrings that also occur in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (zero-based, half-open byte ranges),
    ``kept_bytes`` and ``kept_text``. The last also drops partial UTF-8 characters left at span
    boundaries.

    Null and empty texts yield an empty text. Rows that share an id are not deduplicated against
    each other, and a row with a null id is neither changed nor matched against. Long texts are
    processed in full, and empty input gives an empty result. Other columns pass through unless
    their names collide with an added column.
    """
    blocks = DocumentBlocks(docs, block_bytes)
    segments = build_enhanced_suffix_array(blocks, settings)
    spans = _scan_segments(
        segments, _find_duplicate_spans, "block int, row int, start long, size long"
    )
    return blocks.extend(_remove_spans, _ADDED_SCHEMA, materialize(spans))


def build_enhanced_suffix_array(
    blocks: DocumentBlocks, settings: RepeatSettings
) -> DataFrame:
    """Return one row per segment, with its ``entries`` and ``before`` and ``after`` summaries."""
    suffixes = select_left_diverse_suffixes(blocks, settings)
    # Suffixes with different first windows share no repeat, so their relative order is irrelevant.
    sort_keys = ["prefix", "suffix", "block", "row", "start"]
    with Scratch(suffixes.sparkSession, "suffixes") as scratch:
        sorted_suffixes = (
            materialize(suffixes)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        with scratch.outside():
            segments = materialize(
                sorted_suffixes.mapInArrow(
                    partial(_iter_segments, settings), _SEGMENT_SCHEMA
                )
            )
    return segments.select("segment", "entries").join(
        _compute_boundary_summaries(segments, settings.min_bytes), "segment", "left"
    )


def maximal_intervals(
    depths: list[int], left_bytes: list[int], ranks: list[int]
) -> Iterator[tuple]:
    """Yield the depth, start, end and minimum rank of each left-diverse LCP interval."""
    stack = []
    for end, (depth, left, min_rank) in enumerate(
        zip(depths, left_bytes, ranks, strict=True), 1
    ):
        start = end - 1
        while stack and stack[-1][0] >= depth:
            top_depth, start, top_left, top_min_rank = stack.pop()
            if top_left != left:
                left = DISTINCT_MARK
            if top_min_rank < min_rank:
                min_rank = top_min_rank
            if top_depth > depth and left == DISTINCT_MARK:
                yield top_depth, start, end, min_rank
        if depth:
            stack.append((depth, start, left, min_rank))


def _iter_segments(settings: RepeatSettings, batches: Iterator[pa.RecordBatch]):
    segment_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for offset in range(0, batch.num_rows, settings.segment_suffixes):
            segment = _build_segment(
                batch.slice(offset, settings.segment_suffixes), settings.min_bytes
            )
            yield pa.RecordBatch.from_pylist([{"segment": segment_id} | segment])
            segment_id += 1


def _build_segment(rows: pa.RecordBatch, min_bytes: int) -> dict:
    suffixes = TextBuffer(rows["suffix"])
    lcp = _compute_lcp(suffixes)
    lcp[lcp < min_bytes] = 0
    entries = np.zeros(rows.num_rows, _ENTRY_DTYPE)
    entries["depth"][:-1], entries["count"] = lcp, 1
    for name in ("left", "doc_id", "start", "block", "row"):
        entries[name] = rows[name].to_numpy()

    lcp_with_first = np.minimum.accumulate(np.append(suffixes.sizes[0], lcp))
    lcp_with_last = np.minimum.accumulate(np.append(suffixes.sizes[-1], lcp[::-1]))[
        ::-1
    ]
    return {
        "entries": entries.tobytes(),
        "prefixes": sorted({rows["prefix"][0].as_py(), rows["prefix"][-1].as_py()}),
        "first": rows["suffix"][0].as_py(),
        "last": rows["suffix"][-1].as_py(),
        "shared": int(lcp_with_first[-1]),
        "seen_from_before": _summarize_boundary(
            entries, lcp_with_first, min_bytes
        ).tobytes(),
        "seen_from_after": _summarize_boundary(
            entries, lcp_with_last, min_bytes
        ).tobytes(),
    }


def _compute_lcp(suffixes: TextBuffer) -> np.ndarray:
    """Return the LCP length of each suffix with the next, comparing eight bytes at a time."""
    lcp = np.minimum(suffixes.sizes[:-1], suffixes.sizes[1:])
    lane_counts = (lcp + 7) // 8
    byte_offsets = 8 * concat_ranges(0, lane_counts)
    positions = np.repeat(suffixes.offsets[:-2], lane_counts) + byte_offsets
    diff_bits = (
        suffixes.lanes[positions]
        ^ suffixes.lanes[positions + np.repeat(suffixes.sizes[:-1], lane_counts)]
    )
    mismatches = np.flatnonzero(diff_bits)
    trailing_zeros = np.bitwise_count(
        (diff_bits[mismatches] - 1) & ~diff_bits[mismatches]
    )
    pair_indices = (
        np.searchsorted(counts_to_offsets(lane_counts), mismatches, "right") - 1
    )
    np.minimum.at(lcp, pair_indices, byte_offsets[mismatches] + trailing_zeros // 8)
    return lcp


def _summarize_boundary(
    entries: np.ndarray, depths: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Aggregate entries by their LCP with a segment boundary, in ascending order of depth.

    Entries that share fewer than ``min_bytes`` bytes with the boundary suffix are dropped.
    """
    eligible = entries[depths >= min_bytes]
    eligible["depth"] = depths[depths >= min_bytes]
    eligible = eligible[
        np.lexsort((eligible["start"], eligible["doc_id"], eligible["depth"]))
    ]
    run_starts = np.flatnonzero(is_run_start(eligible["depth"]))
    summary = eligible[run_starts]
    summary["count"] = np.add.reduceat(eligible["count"], run_starts)
    is_diverse = np.minimum.reduceat(
        eligible["left"], run_starts
    ) != np.maximum.reduceat(eligible["left"], run_starts)
    summary["left"][is_diverse] = DISTINCT_MARK
    return summary


def _compute_boundary_summaries(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Propagate boundary summaries in both directions across segments that share a prefix."""
    scan_steps = segments.withColumn("prefix", F.explode("prefixes")).selectExpr(
        "prefix",
        "segment",
        "shared",
        "stack(2, 'before', segment, first, last, seen_from_after,"
        " 'after', -segment, last, first, seen_from_before) as (side, step, way_in, way_out, own)",
    )
    return (
        scan_steps.repartition("prefix", "side")
        .sortWithinPartitions("prefix", "side", "step")
        .mapInArrow(
            partial(_propagate_summaries, min_bytes),
            "segment long, side string, entries binary",
        )
        .groupBy("segment")
        .pivot("side", ["before", "after"])
        .agg(F.first("entries"))
    )


def _propagate_summaries(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    prev_key = None
    prev_suffix = b""
    summary = np.zeros(0, _ENTRY_DTYPE)
    for batch in batches:
        for row in batch.to_pylist():
            is_same_group = prev_key == (row["prefix"], row["side"])
            lcp = (
                len(commonprefix([prev_suffix, row["way_in"]])) if is_same_group else 0
            )
            summary = _summarize_boundary(
                summary, np.minimum(summary["depth"], lcp), min_bytes
            )
            if len(summary):
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "segment": row["segment"],
                            "side": row["side"],
                            "entries": summary.tobytes(),
                        }
                    ]
                )
            summary["depth"] = np.minimum(summary["depth"], row["shared"])
            summary = np.concatenate([summary, np.frombuffer(row["own"], _ENTRY_DTYPE)])
            prev_key = (row["prefix"], row["side"])
            prev_suffix = row["way_out"]


def _scan_segments(
    segments: DataFrame,
    build_columns: Callable[[np.ndarray, Occurrences], dict],
    schema: str,
):
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                entry_arrays = [
                    np.frombuffer(buffer or b"", _ENTRY_DTYPE)
                    for buffer in row.values()
                ]
                yield pa.record_batch(build_columns(*_find_occurrences(*entry_arrays)))

    return segments.select("before", "entries", "after").mapInArrow(
        scan_partition, schema
    )


def _find_occurrences(before: np.ndarray, segment: np.ndarray, after: np.ndarray):
    """Find the occurrences of maximal repeats that belong to one segment.

    Returns the segment concatenated with its boundary summaries, and the occurrences, which index
    into that array.
    """
    entries = np.concatenate([before, segment, after[::-1]])
    segment_start = len(before)
    segment_end = len(before) + len(segment)
    entries["depth"][segment_end - 1 :] = np.append(after["depth"][::-1], 0)
    doc_order = np.lexsort((entries["start"], entries["doc_id"]))
    intervals = maximal_intervals(
        entries["depth"].tolist(),
        entries["left"].tolist(),
        np.argsort(doc_order).tolist(),
    )
    sizes, starts, ends, ranks = np.fromiter(intervals, np.dtype((np.int64, 4))).T
    cumulative_counts = counts_to_offsets(entries["count"])
    clipped_starts = np.maximum(starts, segment_start)
    counts = np.maximum(np.minimum(ends, segment_end) - clipped_starts, 0)
    repeat_fields = (
        doc_order[ranks],
        sizes,
        cumulative_counts[ends] - cumulative_counts[starts],
    )
    return entries, Occurrences(
        concat_ranges(clipped_starts, counts),
        *(np.repeat(f, counts) for f in repeat_fields)
    )


def _build_occurrence_columns(entries: np.ndarray, found: Occurrences) -> dict:
    return {
        "first_doc_id": entries["doc_id"][found.first],
        "first_start": entries["start"][found.first],
        "n_bytes": found.size,
        "n_occurrences": found.frequency,
        "doc_id": entries["doc_id"][found.entry],
        "start": entries["start"][found.entry],
    }


def _find_duplicate_spans(entries: np.ndarray, found: Occurrences) -> dict:
    """Return the longest repeat starting at each suffix that also occurs in an earlier document."""
    is_duplicate = entries["doc_id"][found.entry] > entries["doc_id"][found.first]
    sizes = np.zeros(len(entries), np.int64)
    np.maximum.at(sizes, found.entry[is_duplicate], found.size[is_duplicate])
    indices = np.flatnonzero(sizes)
    return {name: entries[name][indices] for name in ("block", "row", "start")} | {
        "size": sizes[indices]
    }


def _remove_spans(_: int, rows: pa.Table, spans: pa.Table) -> dict:
    texts = TextBuffer(rows["text"])
    starts = texts.offsets[spans["row"].to_numpy()] + spans["start"].to_numpy()
    row_indices, starts, ends = merge_spans(
        starts, starts + spans["size"].to_numpy(), texts.offsets
    )

    data = texts.data.tobytes()
    kept_starts = np.sort(np.append(texts.offsets[:-1], ends)).tolist()
    kept_ends = np.sort(np.append(texts.offsets[1:], starts)).tolist()
    fragments = [data[a:b] for a, b in zip(kept_starts, kept_ends, strict=True)]
    row_offsets = counts_to_offsets(
        np.bincount(row_indices, minlength=len(texts)) + 1
    ).tolist()
    fragments_by_row = [
        fragments[a:b] for a, b in zip(row_offsets, row_offsets[1:], strict=False)
    ]
    return {
        "n_bytes": texts.sizes,
        "n_removed": sum_by_group(row_indices, ends - starts, len(texts)),
        "removed_spans": build_span_lists(row_indices, starts, ends, texts.offsets),
        "kept_bytes": pa.array(
            [b"".join(parts) for parts in fragments_by_row], pa.binary()
        ),
        "kept_text": pa.array(
            [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in fragments_by_row
            ],
            pa.string(),
        ),
    }
