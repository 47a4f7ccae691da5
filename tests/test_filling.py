"""Tests that the tables of a new scratch database are populated concurrently."""

from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from taxloom.queries.maintenance import purge_tables
from taxloom.schema import DIM_YEAR, FILINGS, TABLES
from taxloom.sources import snapshot
from taxloom.sources.catalog import Database
from tests.support import create_arrow_table, create_df, to_sorted_tuples


def test_tables_are_populated_concurrently(spark, tmp_path, monkeypatch):
    row_counts = dict(zip(TABLES, range(1, 8), strict=True))
    for spec, row_count in row_counts.items():
        pq.write_table(
            create_arrow_table(spec, [{}] * row_count),
            tmp_path / f"{spec.name}.parquet",
        )
    barrier = Barrier(len(TABLES), timeout=30)
    original_append = Database.append

    def append_after_barrier(database, spec, df):
        barrier.wait()
        original_append(database, spec, df)

    monkeypatch.setattr(Database, "append", append_after_barrier)
    assert to_sorted_tuples(purge_tables(spark, str(tmp_path))) == sorted(
        (spec.name, row_count, 0, len(spec.columns))
        for spec, row_count in row_counts.items()
    )


def test_table_write_failure_fails_database_creation(spark):
    failing_df = spark.sql("SELECT raise_error('no') AS rfc_anon")
    with pytest.raises(PySparkException):
        snapshot.create_populated_database(
            spark, {DIM_YEAR: create_df(spark, DIM_YEAR, [{}]), FILINGS: failing_df}
        )
