"""Test that partitioned writes avoid a sort and restore the session config."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from taxloom.schema import FACTS, FILINGS
from tests.support import create_df, to_sorted_tuples

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitioned_write_avoids_sort(spark, database, monkeypatch):
    table_name = f"{database.name}.by_year"
    plans = []
    original_write = DataFrameWriter.parquet
    spark.sql(
        f"CREATE TABLE {table_name} (id bigint, year int) USING parquet PARTITIONED BY (year)"
    )
    explain_sql = f"EXPLAIN INSERT INTO {table_name} SELECT id_declaracion, ejercicio FROM {{rows}}"

    def explain_and_write(writer, *args, **kwargs):
        plans.append(spark.sql(explain_sql, rows=writer._df).first()[0])
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    years = [2000, None, *range(2000, 2025)] * 2
    database.append(
        FILINGS,
        create_df(spark, FILINGS, [{"ejercicio": y} for y in years]).coalesce(1),
    )
    stored_rows = to_sorted_tuples(
        database.read(FILINGS), "id_declaracion", "ejercicio"
    )
    assert stored_rows == list(enumerate(years, start=1))
    assert "WriteFiles" in plans[0] and "Sort " not in plans[0]
    assert spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None


def test_failed_write_restores_session_conf(spark, database):
    with pytest.raises(PySparkException):
        database.append(FILINGS, spark.sql("SELECT raise_error('no') AS rfc_anon"))
    assert spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None


def test_write_preserves_explicit_max_file_writers_conf(spark, database):
    session = spark.newSession()
    session.conf.set(MAX_FILE_WRITERS_CONF, 0)
    database.append(FILINGS, session.sql("SELECT 2014 AS ejercicio"))
    assert session.conf.get(MAX_FILE_WRITERS_CONF, None) == "0"


def test_max_file_writers_conf_stays_set_until_last_concurrent_write_ends(
    spark, database, monkeypatch
):
    df = spark.range(1)
    futures = []
    second_write_started = Event()
    first_write_done = Event()

    def fake_overlapping_write(_writer, _path, partitionBy, **_kwargs):
        if partitionBy == FILINGS.partition_column:
            futures.append(pool.submit(database.append, FACTS, df))
            assert second_write_started.wait(60)
        else:
            second_write_started.set()
            assert spark.conf.get(
                MAX_FILE_WRITERS_CONF
            ) != "0" and first_write_done.wait(60)
            assert spark.conf.get(MAX_FILE_WRITERS_CONF) != "0"

    monkeypatch.setattr(DataFrameWriter, "parquet", fake_overlapping_write)
    with ThreadPoolExecutor(1) as pool:
        database.append(FILINGS, df)
        first_write_done.set()
    futures[0].result()
    assert spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None
