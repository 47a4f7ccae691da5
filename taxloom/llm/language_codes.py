"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a binary codeword, and each bit has a logistic classifier over hashed byte
n-grams. The predicted language is the one whose codeword has the lowest loss, with each bit
weighted by its classifier's accuracy on that language (Escalera, Pujol and Radeva, 2008).
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.llm.frames import (
    ModelBroadcast,
    add_columns,
    configure_workers,
    materialize,
)
from taxloom.llm.texts import TextBuffer

UNDETERMINED = "und"

_MAX_LANGUAGES = 1024
_MAX_FEATURES = 1 << 16
_OVERSAMPLE_MARGIN = 50
_DOCUMENT_BATCH_SIZE = 64
_EXCERPT_CHARS = 48
_EPOCHS = 12
_MAX_EXHAUSTIVE_LANGUAGES = 6
# Knuth's multiplier for hashing 32-bit values.
_HASH_FACTOR = np.uint32(2_654_435_761)
# Lowercase ASCII letters, map other ASCII bytes to a space, and leave non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = np.array(
    [b if b > 127 else b | 32 if chr(b).isalpha() else 32 for b in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codes`` (codewords) and ``trust`` (per-bit loss weights) have one row per language;
    ``weights`` has one row per feature.
    """

    languages: list[str]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' margins into a probability for each language."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.codes > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.codes < 0)).T
        scores = np.exp(
            self.codes.shape[1] * (losses.min(axis=1, keepdims=True) - losses)
        )
        return scores / scores.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_df: DataFrame,
    max_examples: int = 3000,
    num_features: int = 4096,
    seed: int = 0,
) -> LanguageModel:
    """Train on at most ``max_examples`` rows with non-null ``text`` and ``lang``.

    Each language gets an equal quota. Texts are deduplicated and sampled by hash. The classifiers
    are fitted in a single executor task, and only the model is collected to the driver.
    """
    if not 0 < num_features <= _MAX_FEATURES:
        raise ValueError(f"there can be 1 to {_MAX_FEATURES} features")

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"model": [pickle.dumps(vars(_fit(batches, num_features, seed)))]}
        )

    configure_workers(labelled_df.sparkSession)
    sample_df = _sample_training_rows(labelled_df, max_examples, seed).coalesce(1)
    model_rows = sample_df.mapInArrow(fit_partition, "model binary").collect()
    return (
        LanguageModel(**pickle.loads(model_rows[0].model))
        if model_rows
        else _fit([], num_features, seed)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1) and ``ambiguous``, based on the full ``text``.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_lead``. Ties
    are broken by language, in code point order. Texts that are null or contain no letters get
    ``und`` with score 0, as do all texts if the model was trained without labels. Duplicate rows
    get the same result, and empty input gives an empty result. Existing columns are preserved
    unless an added column has the same name.
    """
    broadcast_model = ModelBroadcast(docs.sparkSession, model)
    return add_columns(
        docs.withColumn("text", F.col("text").cast("string")),
        ["text"],
        lambda batch: _predict(broadcast_model.value, min_lead, batch["text"]),
        "lang_pred string, score double, ambiguous boolean",
    )


def generate_codewords(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Generate well-separated codewords of 1 and -1, one row per language.

    Use an exhaustive code for a small number of languages, and random balanced splits otherwise.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, 1, -1).astype(
            np.float32
        )

    balanced_split = np.resize(np.float32([1, -1]), num_languages)
    columns = np.tile(balanced_split[:, None], math.ceil(10 * math.log2(num_languages)))
    off_diagonal = ~np.eye(num_languages, dtype=bool)
    candidates = (rng.permuted(columns, axis=0) for _ in range(100))
    return min(candidates, key=lambda codes: (codes @ codes.T)[off_diagonal].max())


def _sample_training_rows(
    labelled_df: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    examples_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    examples_df = examples_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), "lang", "text")
    )
    hashes_df = materialize(examples_df.select("lang", "draw").distinct())
    lang_counts_df = hashes_df.groupBy("lang").count()
    num_languages = lang_counts_df.count()
    if num_languages > min(_MAX_LANGUAGES, max_examples):
        raise ValueError(f"{num_languages} labels are too many to be told apart")

    # Only the lowest hashes can be sampled, so pre-filter to keep the window partitions small.
    quota = max_examples // max(num_languages, 1)
    candidates_df = hashes_df.join(F.broadcast(lang_counts_df), "lang").filter(
        (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
        <= 2 * quota + _OVERSAMPLE_MARGIN
    )
    ranked_df = candidates_df.selectExpr(
        "*", "row_number() over (partition by lang order by draw) as place"
    )
    sampled_hashes_df = ranked_df.filter(F.col("place") <= quota).select("draw")
    sample_df = examples_df.join(
        F.broadcast(sampled_hashes_df), "draw", "left_semi"
    ).distinct()
    return sample_df.orderBy("draw").limit(max_examples)


def _fit(
    batches: Iterable[pa.RecordBatch], num_features: int, seed: int
) -> LanguageModel:
    example_langs, vectors = [], []
    for batch in batches:
        example_langs += [lang for lang in batch["lang"].to_pylist() for _ in range(2)]
        vectors += _build_training_examples(batch["text"], num_features)
    languages, labels = np.unique(np.array(example_langs, object), return_inverse=True)

    rng = np.random.default_rng(seed)
    codes = generate_codewords(len(languages), rng)
    weights = _fit_bit_classifiers(vectors, num_features, codes[labels], rng)
    correct_counts = np.ones(codes.shape)
    for vector, label in zip(vectors, labels, strict=True):
        correct_counts[label] += (vector @ weights) * codes[label] > 0
    return LanguageModel(
        list(languages),
        codes,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
    )


def _build_training_examples(column: pa.Array, num_features: int) -> list[np.ndarray]:
    """Vectorise each text and an excerpt from its middle, so training also covers short texts."""
    texts = []
    for text in column.to_pylist():
        excerpt_start = max(len(text) - _EXCERPT_CHARS, 0) // 2
        texts += [text, text[excerpt_start : excerpt_start + _EXCERPT_CHARS]]
    return [
        row
        for batch in _iter_feature_batches(pa.array(texts), num_features)
        for row in batch.astype(np.float16)
    ]


def _iter_feature_batches(column: pa.Array, num_features: int):
    """Yield batches of square-rooted relative frequencies of hashed 2-, 3- and 4-grams per text."""
    space, empty = (pa.scalar(value, column.type) for value in (" ", ""))
    padded = pc.binary_join_element_wise(space, column.fill_null(""), space, empty)
    for start in range(0, len(padded), _DOCUMENT_BATCH_SIZE):
        texts = TextBuffer(padded[start : start + _DOCUMENT_BATCH_SIZE])
        num_cells = len(texts) * num_features
        row_offsets = np.repeat(
            np.arange(0, num_cells, num_features, dtype=np.uint32), texts.sizes
        )
        ngrams = folded_bytes = _CASE_FOLD_TABLE[texts.data]
        counts = np.zeros(num_cells + 1, np.float32)
        for shift in (1, 2, 3):
            ngrams = ngrams[:-1] << 8 | folded_bytes[shift:]
            buckets = (ngrams * _HASH_FACTOR >> 16) * num_features >> 16
            buckets += row_offsets[:-shift]
            buckets[row_offsets[:-shift] != row_offsets[shift:]] = num_cells
            counts += np.bincount(buckets, minlength=num_cells + 1)
        counts = counts[:-1].reshape(len(texts), num_features)
        yield np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _fit_bit_classifiers(
    vectors: list[np.ndarray],
    num_features: int,
    bits: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit one logistic regression per column of ``bits`` using mini-batch AdaGrad."""
    weights = np.zeros((num_features, bits.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-6)
    for _ in range(_EPOCHS):
        for batch_indices in np.array_split(
            rng.permutation(len(bits)), len(bits) // 64 + 1
        ):
            inputs = np.array(
                [vectors[idx] for idx in batch_indices], np.float32
            ).reshape(-1, num_features)
            targets = bits[batch_indices]
            error_probs = 0.5 - 0.5 * np.tanh(targets * (inputs @ weights) / 2)
            gradient = inputs.T @ (targets * error_probs) / max(len(batch_indices), 1)
            squared_grad_sum += gradient**2
            weights += 0.3 * gradient / np.sqrt(squared_grad_sum)
    return weights


def _predict(model: LanguageModel, min_lead: float, column: pa.Array) -> dict:
    probs = np.zeros((len(column), len(model.languages) + 2))
    is_classifiable = (
        pc.match_substring_regex(column, r"\pL").fill_null(False).to_numpy(False)
    )
    is_classifiable = is_classifiable & bool(model.languages)
    if is_classifiable.any():
        feature_batches = _iter_feature_batches(
            column.filter(is_classifiable), len(model.weights)
        )
        margins = np.concatenate(
            [batch @ model.weights.astype(np.float64) for batch in feature_batches]
        )
        probs[is_classifiable, :-2] = model.decode(margins)
    runner_up_score, top_score = np.sort(probs)[:, -2:].T
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())
    return {
        "lang_pred": labels.take(
            np.where(is_classifiable, probs.argmax(axis=1), len(labels) - 1)
        ),
        "score": top_score.round(9),
        "ambiguous": is_classifiable & (top_score - runner_up_score < min_lead),
    }
