"""Queries that run each corpus operator on a folder's full ``documents`` or ``embeddings`` table.

Texts and token lists are returned as SHA-256 hashes to keep results small and easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxloom.llm.adaptive_scan import ScanIndex
from taxloom.llm.block_max_search import top_inner_products
from taxloom.llm.byte_bpe import Vocabulary, round_trip
from taxloom.llm.fair_mixing import plan_mix
from taxloom.llm.hidden_markov import score_documents, train_markov_model
from taxloom.llm.language_codes import identify_languages, train_language_model
from taxloom.llm.minhash import MinHashSettings, find_near_duplicates
from taxloom.llm.minimax_shards import assign_shards
from taxloom.llm.recompression import remove_repeated_passages
from taxloom.llm.suffix_array import remove_later_repeats

_QUERY_PREDICATE = "vec_id % 100 = 0"


def block_max_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 integer inner products for every 100th vector."""
    embeddings = _read_embeddings(spark, folder)
    return top_inner_products(embeddings.filter(_QUERY_PREDICATE), embeddings)


def hidden_markov_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a model trained with 10% of documents held out."""
    docs = _read_documents(spark, folder).withColumn("held_out", _is_held_out(0, of=10))
    model = train_markov_model(docs.filter("not held_out"))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def recompression_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 35-word passage that occurs more than once in the corpus."""
    deduplicated = remove_repeated_passages(_read_documents(spark, folder))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text", "kept")
    )


def fair_queue_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words taken per document for a mix whose source weights cycle through 1, 2, 3."""
    plan = plan_mix(_read_documents(spark, folder, "source"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def minimax_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping duplicates together."""
    constant_columns = {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    assignments = assign_shards(_read_documents(spark, folder)).withColumns(
        constant_columns
    )
    return assignments.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def adaptive_scan_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 nearest neighbours found for every 100th vector."""
    embeddings = _read_embeddings(spark, folder)
    return ScanIndex(embeddings).search(embeddings.filter(_QUERY_PREDICATE))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode the tokens back to bytes."""
    return round_trip(_read_documents(spark, folder), Vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), "ids"),
        _sha256("decoded", "decoded"),
    )


def minhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, folder), MinHashSettings(shingle_words=4)
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the 50-byte substrings that occur in an earlier document."""
    return remove_later_repeats(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes", "kept"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of documents held out."""
    docs = _read_documents(spark, folder, "lang").withColumn(
        "held_out", _is_held_out(2, of=4)
    )
    model = train_language_model(docs.filter("not held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", *extra_columns
    )


def _read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def _is_held_out(fold: int, of: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))


def _sha256(column: Column | str, prefix: str) -> Column:
    return F.sha2(column, 256).alias(f"{prefix}_sha256")
