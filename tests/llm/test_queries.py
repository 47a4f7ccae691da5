"""Test the LLM data queries against the sample tables."""

from zlib import crc32

import duckdb
import pytest

from taxloom.llm import queries, queries_sql
from tests.llm import test_minhash, test_suffix_array
from tests.llm.corpora import WORD_PATTERN, in_order


@pytest.fixture
def folder(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture
def ask(folder):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return lambda statement: in_order(connection.sql(statement).fetchall())


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.block_max_search, queries_sql.TOP_INNER_PRODUCTS),
        (queries.recompression_dedup, queries_sql.WORDS_OUTSIDE_REPEATS),
    ],
    ids=["block_max_search", "recompression_dedup"],
)
def test_query_matches_reference_sql(spark, folder, ask, query, statement):
    assert in_order(query(spark, folder).collect()) == ask(statement)


def test_minhash_and_suffix_array_dedup_match_brute_force(spark, folder, ask):
    rows = ask("SELECT doc_id, text FROM documents")
    clusters = queries.minhash_near_duplicates(spark, folder).collect()
    assert in_order(clusters) == in_order(test_minhash.brute_force_clusters(rows, 4))
    dedup_stats = (
        queries.suffix_array_dedup(spark, folder).drop("kept_sha256").collect()
    )
    expected = test_suffix_array.brute_force_substring_dedup(rows, 50)
    assert in_order(dedup_stats) == in_order(row[:4] for row in expected)


def test_bpe_tokens_decode_to_original_text(spark, folder, ask):
    decoded_df = queries.byte_bpe_round_trip(spark, folder).select(
        "doc_id", "decoded_sha256"
    )
    assert in_order(decoded_df.collect()) == ask(
        "SELECT doc_id, sha256(text) FROM documents"
    )


def test_adaptive_scan_reaches_90_percent_recall_with_exact_distances(
    spark, folder, ask
):
    exact = {row[:2]: row[2] for row in ask(queries_sql.EXACT_NEIGHBOURS)}
    actual = queries.adaptive_scan_neighbours(spark, folder).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in exact]
    assert len(actual) == len(exact) and len(hits) >= 0.9 * len(exact) > 0
    assert all(
        row.score == pytest.approx(exact[row.query_id, row.vec_id]) for row in hits
    )


def test_mix_meets_each_source_target_within_one_document(spark, folder, ask):
    plan = queries.fair_queue_mix(spark, folder).toPandas()
    texts = ask("SELECT doc_id, coalesce(text, '') FROM documents")
    sizes = {doc_id: len(WORD_PATTERN.findall(text)) for doc_id, text in texts}
    assert in_order(zip(plan["doc_id"], plan["size"])) == in_order(sizes.items())
    by_source = plan.groupby("source", dropna=False)
    targets = by_source["target"].first()
    assert targets.sum() == pytest.approx(sum(sizes.values()))
    assert (by_source["taken"].sum() - targets).abs().max() <= max(sizes.values())
    assert (plan["taken"] <= 3 * plan["size"]).all()


def test_sharding_assigns_each_document_once_and_colocates_duplicates(
    spark, folder, ask
):
    assignments = queries.minimax_shards(spark, folder).toPandas()
    texts = ask("SELECT doc_id, encode(coalesce(text, '')) FROM documents")
    assert in_order(
        zip(assignments["doc_id"], assignments["size"], assignments["text_crc32"])
    ) == in_order((doc_id, len(data) + 1, crc32(data)) for doc_id, data in texts)
    by_checksum = assignments.groupby("text_crc32")
    by_shard = assignments.groupby("shard")
    assert by_checksum["shard"].nunique().max() == 1 and sorted(
        by_shard.groups
    ) == list(range(8))
    assert (
        by_shard["size"].sum().max()
        <= assignments["size"].sum() / 8 + by_checksum["size"].sum().max()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for _, slots in by_shard["slot"]
    )
