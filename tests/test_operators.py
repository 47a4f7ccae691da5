"""Tests that compare the generic operators with naive, non-scalable equivalents."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from taxloom.operators import joins, ordering
from taxloom.operators.components import connected_components
from taxloom.sources.scratch import save
from tests.support import settings, to_sorted_tuples, without_automatic_broadcasts


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where key 0 and the null key each cover a third of the rows."""
    key_expr = "case id % 3 when 0 then 0 when 1 then null else id % 500 end as key"
    return spark.range(9_000, numPartitions=4).selectExpr(
        "id", key_expr, "hash(id) as value"
    )


def test_row_numbers_start_after_offset(skewed):
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.orderBy("value", "id")) + 2**40
    )
    numbered_df = ordering.number_rows(skewed, ["value", "id"], "n", after=2**40)
    assert to_sorted_tuples(numbered_df) == to_sorted_tuples(expected_df)


def test_row_numbers_in_groups(skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "id",
        F.row_number().over(window.orderBy(F.desc("value"), "id")),
        F.count("*").over(window),
    )
    numbered_df = ordering.number_in_groups(
        skewed, ["key"], [F.desc("value"), "id"], "n"
    )
    assert to_sorted_tuples(numbered_df, "id", "n", "group_size") == to_sorted_tuples(
        expected_df
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals(skewed, by):
    window = Window.partitionBy(*by)
    total = F.sum("value")
    expected_df = skewed.select(
        "id", total.over(window.orderBy("id")), total.over(window)
    )
    totals_df = ordering.running_totals(skewed, by, ["id"], ["value"])
    assert to_sorted_tuples(
        totals_df, "id", "running_value", "all_value"
    ) == to_sorted_tuples(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(300).selectExpr("int(id % 299) as key", "id as payload")
    with without_automatic_broadcasts(spark):
        actual = to_sorted_tuples(
            joins.salted_join(skewed, lookup_df, ["key"], how, spread_by="id")
        )
    assert actual == to_sorted_tuples(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_keys_across_partitions(spark, skewed):
    lookup_df = spark.range(500).toDF("key")
    with without_automatic_broadcasts(spark), settings(
        spark, {"spark.sql.shuffle.partitions": 20}
    ):
        joined_df = joins.salted_join(
            skewed, lookup_df, ["key"], "left", spread_by="id"
        )
        partition_sizes = to_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes)[0] < 2 * 9_000 / 20


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="copies"):
        joins.salted_join(skewed, skewed, ["key"], "full", spread_by="id")


@pytest.mark.parametrize("keep", [True, False])
def test_bitmap_filter_keeps_or_drops_given_ids(spark, keep):
    ids = [-(2**63), *range(-200, 200), 2**63 - 1]
    filter_ids = {-(2**63), -65, -64, -1, 0, 63, 64, 127, 2**63 - 1}
    df, filter_df = (
        spark.createDataFrame(pa.table({"id": list(values)}))
        for values in (ids, filter_ids)
    )
    with without_automatic_broadcasts(spark):
        actual = to_sorted_tuples(joins.filter_by_ids(df, filter_df, "id", keep=keep))
    assert actual == [(id_,) for id_ in ids if (id_ in filter_ids) == keep]


def test_table_is_broadcast_only_below_size_threshold(skewed, monkeypatch):
    saved_df = save(skewed)
    assert joins.broadcast_if_small(saved_df) is not saved_df
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert joins.broadcast_if_small(saved_df) is saved_df


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = Random(0).sample(range(1_000), 300)
    star = range(2_000, 3_500)
    pairs = [(node, node + 1) for node in range(2**60, 2**60 + 40, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[7], node) for node in star if node != star[7]),
        *pairs,
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), names=["a", "b"])
    )
    labels_df = connected_components(edges_df)
    components_df = labels_df.groupBy("label").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert to_sorted_tuples(components_df, "nodes") == [
        (sorted(nodes),) for nodes in (chain, star, *pairs)
    ]
