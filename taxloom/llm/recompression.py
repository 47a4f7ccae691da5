"""Find and remove repeated word sequences using recompression (Jeż, 2015).

Each round replaces runs of the same symbol, then pairs of adjacent symbols, with new symbols. A
symbol is identified by a hash of its children, and that hash determines whether it pairs to the
left or to the right, so all tasks produce consistent symbols without a shared dictionary. Identical
passages therefore parse into the same symbols, except near their ends.

Each symbol tracks its context span: the range of words that determined it. A window is represented
by the highest-ranked symbol whose context span lies inside it, which is the same symbol for every
occurrence of that window. The first shuffle finds the symbols that occur more than once, with no
false negatives. The second verifies the candidate windows around those symbols using 128-bit
fingerprints of all their words.
"""

from collections.abc import Generator, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from taxloom.llm.arrays import (
    combine_hashes,
    merge_spans,
    mix64,
    counts_to_offsets,
    is_run_start,
    concat_ranges,
    build_span_lists,
    sum_by_group,
    window_fingerprints,
)
from taxloom.llm.blocks import (
    BLOCK_BYTES,
    LookupResponse,
    DocumentBlocks,
    LookupRequest,
)
from taxloom.llm.texts import TextBuffer, WordSpans

_ADDED_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, "
    "kept_text string"
)


class Symbols(NamedTuple):
    """Symbol hashes (``names``), lengths in words (``sizes``) and context spans [lows, highs)."""

    names: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word positions, end exclusive)
    and ``kept_text``, the remaining words joined by single spaces. Words are not normalized.

    All occurrences are removed, including repeats within one document or in duplicate rows, so no
    tie-breaking is needed and ids, null or not, are unused. Null and empty texts have no words and
    produce an empty ``kept_text``. Long texts are processed in full, and empty input gives an empty
    result. Other columns pass through unless their names collide with an added column.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    blocks = DocumentBlocks(docs, block_bytes)
    process_block, responses = blocks.answer(
        partial(_find_and_remove_repeats, window), questions=2
    )
    return blocks.extend(process_block, _ADDED_SCHEMA, responses)


def recompress(word_hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield each compression step's new symbols whose context spans at most ``window`` words."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    level = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    # Context spans grow by at least 50% per round, so symbols from later rounds would rarely fit.
    for round_number in range(window.bit_length()):
        for compress in (
            _compress_runs,
            partial(_compress_pairs, round_number=round_number),
        ):
            level, is_new = compress(level, len(word_hashes))
            within_window = np.flatnonzero(
                is_new & (level.highs - level.lows <= window)
            )
            yield Symbols(*(column[within_window] for column in level))


def _compress_runs(level: Symbols, words: int) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols. A run's context includes the two neighbours that delimit it."""
    run_starts = np.flatnonzero(is_run_start(level.names))
    run_lengths = np.diff(run_starts, append=len(level.names))
    hashes = level.names[run_starts]
    is_new = run_lengths > 1
    hashes[is_new] = combine_hashes(
        hashes[is_new], run_lengths[is_new].astype(np.uint64)
    )
    sizes = level.sizes[run_starts] * run_lengths.astype(np.int32)
    return (
        Symbols(
            hashes,
            sizes,
            *_context_spans(level, run_starts - 1, run_starts + run_lengths, words)
        ),
        is_new,
    )


def _compress_pairs(
    level: Symbols, words: int, round_number: int
) -> tuple[Symbols, np.ndarray]:
    """Merge each right-pairing symbol with the next symbol if that one pairs to the left.

    An unpaired symbol's context includes the neighbour in its pairing direction.
    """
    pairs_right = (level.names >> round_number & 1).astype(bool)
    is_pair_start = pairs_right & ~np.append(pairs_right[1:], True)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    hashes = level.names[starts]
    sizes = level.sizes[starts]
    is_new = is_pair_start[starts]
    pairs = np.flatnonzero(is_new)
    hashes[pairs] = combine_hashes(hashes[pairs], level.names[starts[pairs] + 1])
    sizes[pairs] += level.sizes[starts[pairs] + 1]
    last_indices = starts + pairs_right[starts]
    return (
        Symbols(
            hashes, sizes, *_context_spans(level, last_indices - 1, last_indices, words)
        ),
        is_new,
    )


def _context_spans(
    level: Symbols, first_indices: np.ndarray, last_indices: np.ndarray, words: int
):
    """Return the context span of each inclusive range of symbols. Indices may be out of bounds."""
    lows = level.lows.take(first_indices, mode="clip")
    highs = level.highs.take(last_indices, mode="clip")
    lows[first_indices < 0] = -1
    highs[last_indices >= len(level.names)] = words + 1
    return lows, highs


def select_window_symbols(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol hashes and, for the window at each word, its representative's index.

    The representative is the longest symbol whose context span lies inside the window, with ties
    broken by hash. Windows with no such symbol, as in a long run of one word, get index 0.
    """
    symbols = Symbols(
        *map(np.concatenate, zip(*recompress(word_hashes, window), strict=True))
    )
    in_bounds = np.flatnonzero(
        (symbols.lows >= 0) & (symbols.highs <= len(word_hashes))
    )
    symbol_hashes, sizes, last_windows, highs = (
        column[in_bounds] for column in symbols
    )
    ranks = np.minimum(sizes, 255).astype(np.uint64) << 56 | symbol_hashes >> 40 << 32
    ranks |= np.arange(1, len(ranks) + 1, dtype=np.uint64)

    # Each symbol is eligible for a range of windows. As in a sparse table, cover that range with
    # two power-of-two ranges, then propagate each range's maximum rank down to its halves.
    first_windows = np.maximum(highs - window, 0)
    powers = (np.frexp(last_windows - first_windows + 1)[1] - 1).astype(np.int64)
    max_ranks = np.zeros((window.bit_length(), len(word_hashes)), np.uint64)
    for starts in (first_windows, last_windows + 1 - (1 << powers)):
        np.maximum.at(max_ranks.reshape(-1), powers * len(word_hashes) + starts, ranks)
    for power in reversed(range(len(max_ranks) - 1)):
        half = 1 << power
        child_ranks = max_ranks[power]
        parent_ranks = max_ranks[power + 1]
        np.maximum(child_ranks, parent_ranks, out=child_ranks)
        np.maximum(child_ranks[half:], parent_ranks[:-half], out=child_ranks[half:])
    return np.append(np.uint64(0), symbol_hashes), max_ranks[0].astype(np.uint32)


def _find_and_remove_repeats(
    window: int, _: int, rows: pa.Table
) -> Generator[LookupRequest, LookupResponse, dict]:
    texts = TextBuffer(rows["text"])
    words = texts.words()
    word_hashes = texts.word_names(words)
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
    )

    symbol_hashes, symbol_indices = select_window_symbols(word_hashes, window)
    symbol_indices = symbol_indices[window_starts]
    is_candidate = np.zeros(len(symbol_hashes), bool)
    is_candidate[symbol_indices] = True
    distinct_indices = np.flatnonzero(is_candidate)
    is_candidate[distinct_indices] = (
        yield LookupRequest(symbol_hashes[distinct_indices])
    ).repeated
    is_candidate[0] = True
    candidate_starts = window_starts[is_candidate[symbol_indices]]

    fingerprints = [
        window_fingerprints(hashes, window)[candidate_starts]
        for hashes in (word_hashes, mix64(~word_hashes))
    ]
    repeat_starts = candidate_starts[(yield LookupRequest(*fingerprints)).repeated]
    return _remove_spans(
        texts, words, *merge_spans(repeat_starts, repeat_starts + window, words.bounds)
    )


def _remove_spans(
    texts: TextBuffer,
    words: WordSpans,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
):
    word_counts = np.diff(words.bounds)
    removed_counts = sum_by_group(doc_indices, ends - starts, len(texts))
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    kept_words = pa.LargeListArray.from_arrays(
        counts_to_offsets(word_counts - removed_counts),
        texts.strings(words.starts[keep_mask], words.ends[keep_mask]),
    )
    return {
        "n_words": word_counts,
        "n_removed": removed_counts,
        "removed_spans": build_span_lists(doc_indices, starts, ends, words.bounds),
        "kept_text": pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))
        .cast(pa.binary())
        .view(pa.string()),
    }
