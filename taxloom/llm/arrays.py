"""NumPy helpers for ragged data inside tasks."""

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The fingerprint of an ordered pair of fingerprints."""
    return mix64(first * GOLDEN_GAMMA + second)


def doubling_steps(width: int) -> list[int]:
    """Shifts that grow a window from 1 to ``width`` if it is joined with its shifted self."""
    steps, covered = [], 1
    while covered < width:
        steps.append(min(covered, width - covered))
        covered += steps[-1]
    return steps


def window_fingerprints(names: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint for every ``width`` consecutive names."""
    for step in doubling_steps(width):
        names = combine_hashes(names[:-step], names[step:])
    return names


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where groups of these sizes start if laid end to end, and where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``arange(start, start + count)`` for each group, concatenated."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; the first one does."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite spans that touch within one of the documents that ``bounds`` delimit.

    Returns the document, start and end of each united span, in order.
    """
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    owners = np.searchsorted(bounds, starts, "right") - 1
    opens = is_run_start(owners)
    opens[1:] |= starts[1:] > reach[:-1]
    return owners[opens], starts[opens], reach[np.roll(opens, -1)]


def build_span_lists(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Merged spans as one list for each document, counted from that document's start."""
    spans = pa.StructArray.from_arrays(
        [starts - bounds[owners], ends - bounds[owners]], ["start", "end"]
    )
    firsts = np.searchsorted(owners, np.arange(len(bounds)))
    return pa.ListArray.from_arrays(firsts.astype(np.int32), spans)


def sum_by_group(owners: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    totals = np.zeros(groups, values.dtype)
    np.add.at(totals, owners, values)
    return totals
