"""Corpus pipeline: language filtering, two deduplication passes, source mixing and tokenization.

Each stage consumes the previous stage's output. All but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxloom.llm.byte_bpe import Vocabulary, round_trip
from taxloom.llm.fair_mixing import mix_documents
from taxloom.llm.frames import materialize, revise
from taxloom.llm.language_codes import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from taxloom.llm.minhash import drop_near_duplicates
from taxloom.llm.suffix_array import remove_later_repeats
from taxloom.sources.scratch import Scratch


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The model is trained on the documents' own labels. If no document is labelled, the ambiguity
    check is skipped and every document containing a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_identified = (
        (F.col("score") > 0)
        & ~F.col("ambiguous")
        & (F.col("lang_pred") != UNDETERMINED)
    )
    return revise(
        docs, ["text"], lambda df: identify_languages(df, model).filter(is_identified)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows, keeping the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and recompute ``n_chars``.

    Documents reduced to whitespace are dropped. Documents with nothing removed pass through
    unchanged, even if their text is null or empty.
    """

    def deduplicate_substrings(df: DataFrame) -> DataFrame:
        is_unchanged = F.col("n_removed") == 0
        updates = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text")}
        cleaned = remove_later_repeats(df).filter(
            is_unchanged | F.col("kept_text").rlike(r"\S")
        )
        return cleaned.withColumns(
            {
                name: F.when(is_unchanged, F.col(name)).otherwise(value)
                for name, value in updates.items()
                if name in df.columns
            }
        )

    return revise(docs, ["doc_id", "text", "n_chars"], deduplicate_substrings)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match source weights cycling through 1, 2, 3.

    Upsampled copies keep their id. A null source is treated as its own source, and documents
    with no words are dropped.
    """
    return revise(docs, ["doc_id", "text", "source"], mix_documents)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the tokens decode to the original text. Null text is encoded as an
    empty string. Existing columns with those three names are overwritten.
    """
    decoded = round_trip(docs, Vocabulary())
    original = F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "round_trip": F.col("decoded") == original,
        }
    ).drop("text", "decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_strings),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``; an empty table stays empty.

    Each stage's result is written as Parquet to the session's checkpoint folder and read again.
    It is freed as soon as the next stage has finished.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = Scratch(spark, name)
        with Scratch(spark, "stage"):
            docs = materialize(stage(spark, docs, sf_dir), output_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return docs
