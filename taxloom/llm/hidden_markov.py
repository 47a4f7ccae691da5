"""A hidden Markov language model, trained with Baum-Welch and scored by the scaled forward algorithm.

Tokens are words with ASCII letters lowercased, plus one end-of-text token per text. A state emits
a token class, and the class emits a token in proportion to its smoothed count. Each frequent token
has its own class; the rest are bucketed by a hash of their first and last bytes. This keeps the
matrices at a fixed size so they can be broadcast, while the vocabulary, which grows with the
corpus, remains a DataFrame. Every class also reserves one smoothed count for out-of-vocabulary
tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.llm.arrays import combine_hashes, counts_to_offsets, concat_ranges
from taxloom.llm.blocks import DocumentBlocks
from taxloom.llm.frames import ModelBroadcast, map_batches, materialize
from taxloom.llm.texts import TextBuffer
from taxloom.sources.scratch import Scratch

_BLOCK_BYTES = 4 << 20
_MAX_FREQUENT_TOKEN_LENGTH = 64
_ADDED_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class MarkovSettings:
    """Hyperparameters for the hidden Markov model.

    Up to ``frequent_tokens`` tokens get their own class; the rest share ``shapes`` hash buckets.
    ``smoothing`` is added to each token's count, and ``prior_tokens`` pseudo-counts regularise each
    state toward the corpus frequencies. Training uses every token, split into sequences of at most
    ``sequence_tokens``; scoring never splits a text.
    """

    states: int = 8
    iterations: int = 6
    frequent_tokens: int = 1024
    shapes: int = 4096
    smoothing: float = 0.1
    prior_tokens: float = 1000.0
    sequence_tokens: int = 256
    seed: int = 0

    def __post_init__(self):
        if self.frequent_tokens + self.shapes > 1 << 16:
            raise ValueError("a class's number must fit in 16 bits")


class HmmParameters(NamedTuple):
    """Initial-state, transition and emission probabilities, or their expected counts."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


@dataclass(frozen=True)
class MarkovModel:
    """A trained hidden Markov language model.

    ``vocabulary`` holds the ``count`` per ``token``, and ``masses`` the smoothed count per class.
    """

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    frequent: list[bytes]
    masses: np.ndarray
    chain: HmmParameters
    settings: MarkovSettings


def train_markov_model(
    docs: DataFrame, settings: MarkovSettings = MarkovSettings()
) -> MarkovModel:
    """Train on the full ``text`` of every row, including duplicates. Null is treated as empty.

    Empty input gives a uniform distribution over classes.
    """
    texts_df = docs.select(F.col("text").cast("string"))
    batch_counts_df = map_batches(
        texts_df,
        partial(_count_tokens, settings.shapes),
        "token binary, shape long, count long",
    )
    vocab_df = materialize(
        batch_counts_df.groupBy("token", "shape").agg(F.sum("count").alias("count"))
    )
    shape_totals = vocab_df.groupBy("shape").agg(F.sum("count"), F.count("*")).collect()
    short_tokens_df = vocab_df.filter(F.length("token") <= _MAX_FREQUENT_TOKEN_LENGTH)
    top_tokens = short_tokens_df.orderBy(F.desc("count"), "token").take(
        settings.frequent_tokens
    )

    masses = np.full(settings.shapes + len(top_tokens), settings.smoothing)
    for shape, count, num_distinct in shape_totals:
        masses[shape] += count + settings.smoothing * num_distinct
    for class_id, (_, shape, count) in enumerate(top_tokens, settings.shapes):
        masses[shape] -= count + settings.smoothing
        masses[class_id] += count

    frequent = [bytes(row.token) for row in top_tokens]
    params = _baum_welch(texts_df, frequent, masses / masses.sum(), settings)
    num_tokens, num_distinct = (
        sum(row[col_idx] for row in shape_totals) for col_idx in (1, 2)
    )
    vocab_df = vocab_df.drop("shape")
    return MarkovModel(
        vocab_df, num_tokens, num_distinct, frequent, masses, params, settings
    )


def score_documents(docs: DataFrame, model: MarkovModel) -> DataFrame:
    """Add token counts and log10 probabilities for each text.

    The added columns are ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (smoothed unigram baseline) and ``score`` (HMM likelihood, summed over all state paths).

    A null or empty text contains only the end-of-text token. Scaling prevents underflow at any
    text length. IDs are ignored and may be null or duplicated. Empty input gives an empty result.
    Existing columns are preserved unless an added column has the same name.
    """
    blocks = DocumentBlocks(docs, _BLOCK_BYTES)
    block_tokens_df = blocks.apply(
        _distinct_tokens, "block int, entry int, token binary"
    )
    counts_df = materialize(
        block_tokens_df.join(model.vocabulary.hint("shuffle_hash"), "token").drop(
            "token"
        )
    )
    settings = model.settings
    total_mass = model.tokens + settings.smoothing * (model.distinct_tokens + 1)
    broadcast_model = ModelBroadcast(
        docs.sparkSession, (model.frequent, model.masses, model.chain)
    )

    def score_block(_: int, rows: pa.Table, known_tokens: pa.Table) -> dict:
        frequent, masses, params = broadcast_model.value
        unique_tokens, token_indices, lengths = _tokenise(rows["text"])
        train_counts = np.zeros(len(unique_tokens))
        train_counts[known_tokens["entry"].to_numpy()] = known_tokens[
            "count"
        ].to_numpy()
        classes = _assign_token_classes(unique_tokens, frequent, settings.shapes)
        starts = counts_to_offsets(lengths)[:-1]

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[token_indices], starts)

        in_class_log_prob = sum_per_doc(
            np.log10((train_counts + settings.smoothing) / masses[classes])
        )
        return {
            "n_tokens": lengths,
            "n_known": sum_per_doc((train_counts > 0).astype(np.int64)),
            "base_score": sum_per_doc(
                np.log10((train_counts + settings.smoothing) / total_mass)
            ),
            "score": in_class_log_prob
            + log10_likelihoods(params, classes[token_indices], lengths),
        }

    return blocks.extend(score_block, _ADDED_SCHEMA, counts_df)


def log10_likelihoods(
    params: HmmParameters, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood of each sequence concatenated in ``symbols``."""
    positions, batch_sizes = _time_major_layout(lengths)
    packed_symbols = np.empty_like(symbols)
    packed_symbols[positions] = symbols
    scales = _forward(
        params, params.emissions.take(packed_symbols, axis=1), batch_sizes
    )
    return np.add.reduceat(np.log10(scales)[positions], counts_to_offsets(lengths)[:-1])


def expected_counts(
    params: HmmParameters, symbols: np.ndarray, batch_sizes: np.ndarray
) -> HmmParameters:
    """Compute forward-backward expected counts for sequences packed in time-major order."""
    emission_probs = params.emissions.take(symbols, axis=1)
    posteriors = emission_probs.copy()
    emission_probs /= _forward(params, posteriors, batch_sizes)

    transition_sums = np.zeros(params.transitions.shape)
    offsets = counts_to_offsets(batch_sizes).tolist()
    beta = np.ones_like(posteriors[:, : batch_sizes[0]])
    for step in reversed(range(1, len(batch_sizes))):
        prev_start, start, end = offsets[step - 1 : step + 2]
        weighted_beta = emission_probs[:, start:end] * beta[:, : end - start]
        prev_alpha = posteriors[:, prev_start : prev_start + end - start]
        transition_sums += prev_alpha @ weighted_beta.T
        beta[:, : end - start] = params.transitions @ weighted_beta
        prev_alpha *= beta[:, : end - start]
    emissions = [
        np.bincount(symbols, state_probs, params.emissions.shape[1])
        for state_probs in posteriors
    ]
    initial = posteriors[:, : batch_sizes[0]].sum(axis=1)
    return HmmParameters(
        initial, transition_sums * params.transitions, np.array(emissions)
    )


def _forward(
    params: HmmParameters, emission_probs: np.ndarray, batch_sizes: np.ndarray
) -> np.ndarray:
    """Overwrite ``emission_probs`` with scaled forward probabilities; return the scale factors."""
    scales = np.empty(emission_probs.shape[1], emission_probs.dtype)
    predicted = params.initial[:, None]
    transitions_t = params.transitions.T
    for start, end in pairwise(counts_to_offsets(batch_sizes).tolist()):
        alpha = emission_probs[:, start:end]
        alpha *= predicted[:, : end - start]
        alpha /= np.add.reduce(alpha, out=scales[start:end])
        predicted = transitions_t @ alpha
    return scales


def _time_major_layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return token positions and per-step batch sizes for a time-major, longest-first layout."""
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    return (
        counts_to_offsets(batch_sizes)[concat_ranges(0, lengths)]
        + np.repeat(length_ranks, lengths),
        batch_sizes,
    )


def _baum_welch(
    texts_df: DataFrame,
    frequent: list[bytes],
    class_priors: np.ndarray,
    settings: MarkovSettings,
) -> HmmParameters:
    num_states = settings.states
    noise = np.random.default_rng(settings.seed).lognormal(
        size=(num_states, len(class_priors))
    )
    # Start with strong self-transitions so states learn languages and topics in a few iterations.
    params = _normalise(
        HmmParameters(
            np.ones(num_states),
            1 + 20 * num_states * np.eye(num_states),
            class_priors * noise,
        )
    )
    with Scratch(texts_df.sparkSession, "sequences"):
        pack_batch = partial(_pack_sequences, frequent, settings)
        sequences_df = materialize(
            map_batches(texts_df, pack_batch, "symbols binary, widths array<long>")
        )
        for _ in range(settings.iterations):
            initial, transitions, emissions = _run_e_step(sequences_df, params)
            emissions = emissions + settings.prior_tokens * class_priors
            params = _normalise(HmmParameters(initial + 1, transitions + 1, emissions))
    return params


def _run_e_step(sequences_df: DataFrame, params: HmmParameters) -> HmmParameters:
    """Run one E-step, summing expected counts within each partition and then across partitions."""
    params_f32 = HmmParameters(*(param.astype(np.float32) for param in params))
    offsets = counts_to_offsets([param.size for param in params])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(offsets[-1])
        for batch in batches:
            for symbols, batch_sizes in zip(
                batch["symbols"], batch["widths"], strict=True
            ):
                classes = np.frombuffer(symbols.as_buffer(), np.uint16).astype(np.intp)
                counts = expected_counts(
                    params_f32, classes, batch_sizes.values.to_numpy()
                )
                sums += np.concatenate(counts, axis=None)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "count": sums[sums != 0]})

    counts_df = (
        sequences_df.mapInArrow(aggregate_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
    )
    indices, values = (column.to_numpy() for column in counts_df.toArrow().columns)
    flat_counts = np.split(np.bincount(indices, values, offsets[-1]), offsets[1:-1])
    return HmmParameters(
        *(
            flat.reshape(param.shape)
            for flat, param in zip(flat_counts, params, strict=True)
        )
    )


def _normalise(counts: HmmParameters) -> HmmParameters:
    return HmmParameters(
        *(array / array.sum(axis=-1, keepdims=True) for array in counts)
    )


def _tokenise(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and the token count per text.

    The end-of-text token is the empty string, which cannot collide with a word.
    """
    texts = TextBuffer(column, lower=True)
    starts, ends, word_offsets = texts.words()
    spans = (
        np.insert(positions, word_offsets[1:], texts.offsets[1:])
        for positions in (starts, ends)
    )
    tokens = texts.strings(*spans).dictionary_encode()
    token_indices = tokens.indices.to_numpy().astype(np.intp)
    return tokens.dictionary.cast(pa.binary()), token_indices, np.diff(word_offsets) + 1


def _hash_token_shapes(tokens: pa.Array, shapes: int) -> np.ndarray:
    """Hash each token's first two and last two bytes into one of ``shapes`` buckets."""
    affixes = (
        pc.binary_slice(tokens, 0, 2),
        pc.binary_slice(pc.binary_reverse(tokens), 0, 2),
    )
    prefixes, suffixes = (
        texts.lanes[texts.offsets[:-1]] & ((1 << 8 * texts.sizes) - 1).astype(np.uint64)
        for texts in map(TextBuffer, affixes)
    )
    return (combine_hashes(prefixes, suffixes) % shapes).astype(np.int64)


def _assign_token_classes(
    tokens: pa.Array, frequent: list[bytes], shapes: int
) -> np.ndarray:
    ranks = (
        pc.index_in(tokens, pa.array(frequent, pa.binary())).fill_null(-1).to_numpy()
    )
    return np.where(ranks >= 0, shapes + ranks, _hash_token_shapes(tokens, shapes))


def _count_tokens(shapes: int, batch: pa.RecordBatch) -> dict:
    unique_tokens, token_indices, _ = _tokenise(batch["text"])
    return {
        "token": unique_tokens,
        "shape": _hash_token_shapes(unique_tokens, shapes),
        "count": np.bincount(token_indices),
    }


def _pack_sequences(
    frequent: list[bytes], settings: MarkovSettings, batch: pa.RecordBatch
) -> dict:
    unique_tokens, token_indices, lengths = _tokenise(batch["text"])
    max_length = settings.sequence_tokens
    num_sequences = -(-lengths // max_length)
    remaining = np.repeat(lengths, num_sequences) - max_length * concat_ranges(
        0, num_sequences
    )
    positions, batch_sizes = _time_major_layout(np.minimum(remaining, max_length))
    symbols = np.empty(len(token_indices), np.uint16)
    symbols[positions] = _assign_token_classes(
        unique_tokens, frequent, settings.shapes
    )[token_indices]
    return {"symbols": [symbols.tobytes()], "widths": [batch_sizes]}


def _distinct_tokens(block: int, rows: pa.Table, _: None) -> dict:
    unique_tokens, *_ = _tokenise(rows["text"])
    return {
        "block": np.full(len(unique_tokens), block, np.int32),
        "entry": np.arange(len(unique_tokens), dtype=np.int32),
        "token": unique_tokens,
    }
