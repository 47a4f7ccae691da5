"""Tests that jobs avoid unnecessary sorts, shuffles and scans of wide rows."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from taxloom.operators import joins
from taxloom.schema import DELIVERIES, ERRORS, FACTS, FILINGS, RAW_FILINGS, RUNS
from taxloom.sources.scratch import save
from tests.support import to_sorted_tuples, without_automatic_broadcasts

AMOUNT_SORT_PATTERN = r"\) Sort.*\nInput \[\d+]: .*it_aa"


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Yield a function that returns the plans of Parquet writes and explain() calls since its last call.

    Automatic broadcasts are disabled to simulate large tables.
    """
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with without_automatic_broadcasts(spark):
        yield lambda: capsys.readouterr().out


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_left_join_by_ids_matches_standard_left_join(
    spark, monkeypatch, broadcast_bytes
):
    def create_indexed_df(index_column, ids):
        return save(
            spark.createDataFrame(
                list(enumerate(ids)), f"{index_column} int, id bigint"
            )
        )

    left_df = create_indexed_df("place", [None, -65, -1, 0, 0, 1, 1, 64, 2**62])
    right_df = create_indexed_df("value", [None, -1, 0, 0, 2, 2**62])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    with without_automatic_broadcasts(spark):
        joined_df = joins.left_join_by_ids(left_df, right_df, "id")
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            left_df.join(right_df, "id", "left")
        )
