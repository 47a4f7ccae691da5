"""Test helpers for building small tables and comparing results."""

import tracemalloc
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from taxloom.schema import AMOUNT_TYPE, TABLES, LANDING_TABLES, TableSpec

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT_TYPE: pa.decimal128(20, 4),
}
_DUCKDB_TYPES = {
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def create_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build a table with the spec's schema; the primary key defaults to 1, 2, ... and other columns to null."""
    rows = [
        {spec.primary_key: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]

    def build_column(name: str, sql_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if sql_type == AMOUNT_TYPE:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[sql_type])

    return pa.table(
        {name: build_column(name, sql_type) for name, sql_type in spec.columns.items()}
    )


def create_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.ddl)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return in_order(map(tuple, df.select(*columns or ["*"]).collect()))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(rows, key=sort_key)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def without_automatic_broadcasts(spark: SparkSession):
    """Disable automatic broadcast joins so joins are planned as they would be for large tables."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


def measure_peak_memory_mb(job: Callable[[], object]) -> float:
    """Run the job and return the peak memory, in MB, of its Python allocations in this process."""
    tracemalloc.start()
    try:
        job()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for spec in (*LANDING_TABLES, *TABLES):
        connection.execute(
            f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that column order, types and rows match the DuckDB query result, ignoring extra columns."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    expected_schema = dict(
        row[:2] for row in connection.sql("DESCRIBE expected").fetchall()
    )
    assert list(expected_schema.items()) == [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in actual_df.dtypes
        if name in expected_schema
    ]
    expected_rows = [
        tuple(pytest.approx(v, 1e-9, 1e-12) if isinstance(v, float) else v for v in row)
        for row in in_order(connection.sql("FROM expected").fetchall())
    ]
    assert to_sorted_tuples(actual_df, *expected_schema) == expected_rows
