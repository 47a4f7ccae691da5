"""Read from and write to a relational database over parallel JDBC connections."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxloom.operators.cleaning import conform_to_schema, normalize_headers
from taxloom.schema import TableSpec

BATCH_SIZE = 10_000
CONF_PREFIX = "spark.taxloom.jdbc."

_MAX_ATTEMPTS = 4

log = logging.getLogger(__name__)


class RowMismatchError(RuntimeError):
    """Raised when the rows in the database do not match the rows being written."""


@dataclass(frozen=True)
class Connection:
    """A JDBC URL, properties such as ``user`` and ``password``, and the number of connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    parallelism: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Connection | None:
        """Build a config from the ``spark.taxloom.jdbc.*`` settings, or return None if no URL is set."""
        settings = {
            name.removeprefix(CONF_PREFIX): spark.conf.get(name)
            for name in spark.conf.getAll
            if name.startswith(CONF_PREFIX)
        }
        url = settings.pop("url", None)
        parallelism = int(settings.pop("parallelism", cls.parallelism))
        return cls(url, settings, parallelism) if url else None


def read_table(
    spark: SparkSession, connection: Connection, table: str, partition_column: str
) -> DataFrame:
    """Read a table or a ``(SELECT ...) alias`` subquery, range-partitioned on an integer column.

    Partitions have roughly equal row counts even if the column has gaps. Computing the bounds takes
    a few dozen count queries, so the column should be indexed.
    """

    def scan(predicates: list[str] | None = None) -> DataFrame:
        reader = spark.read.option("preferTimestampNTZ", True).option(
            "fetchsize", BATCH_SIZE
        )
        properties = dict(connection.properties)
        return reader.jdbc(
            connection.url, table, predicates=predicates, properties=properties
        )

    column = _quote_identifier(
        spark, connection, _resolve_column_name(scan(), partition_column)
    )
    bounds = _compute_partition_bounds(spark, connection, table, column)
    if not bounds:
        return normalize_headers(scan())
    range_predicates = [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *(
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(bounds)
        ),
        f"{column} >= {bounds[-1]}",
    ]
    return normalize_headers(scan(range_predicates))


def append_table(
    df: DataFrame, connection: Connection, spec: TableSpec, batch_size: int = BATCH_SIZE
) -> None:
    """Batch-insert the rows missing from a table, creating the table if it does not exist.

    Each batch is committed separately, and a failed batch fails the job. A task retried after it
    has committed, e.g. after executor loss, violates the table's unique key. The append is then
    retried with the rows still missing, so each row is written exactly once. If any key already
    exists with different values, nothing is inserted.
    """
    df = conform_to_schema(df, spec)
    table = spec.relational_name
    is_empty = create_if_absent(df.sparkSession, connection, spec)
    options = {
        "batchsize": batch_size,
        "numPartitions": connection.parallelism,
        # Without an isolation level, Spark does not wrap a task's batches in a single transaction.
        "isolationLevel": "NONE",
    }
    for attempt in range(1, _MAX_ATTEMPTS + 1):
        missing_df = df if is_empty else _find_missing_rows(df, connection, spec)
        try:
            writer = missing_df.write.options(**options)
            writer.jdbc(connection.url, table, "append", dict(connection.properties))
            return
        except Py4JJavaError as error:
            if attempt == _MAX_ATTEMPTS or not _is_duplicate_key(error):
                raise
            log.warning("some rows had reached %s already; appending the rest", table)
            is_empty = False


def replace_tables(
    tables: Mapping[TableSpec, DataFrame],
    connection: Connection,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Atomically replace the contents of existing tables, which must be ordered parents first.

    The rows are written to temporary tables and verified against the source. A single database
    transaction then deletes the old rows, child tables first, and copies in the new ones.
    """
    spark = next(iter(tables.values())).sparkSession
    run_id = secrets.token_hex(4)
    statements = [f"DELETE FROM {spec.relational_name}" for spec in reversed(tables)]
    with ExitStack() as cleanup:
        for spec, df in tables.items():
            temp_table = f"{spec.relational_name}_{run_id}"
            temp_spec = replace(spec, relational_name=temp_table, foreign_keys={})
            create_with_keys(spark, connection, temp_spec)
            cleanup.callback(execute, spark, connection, f"DROP TABLE {temp_table}")
            append_table(df, connection, temp_spec, batch_size)
            if not _find_missing_rows(
                conform_to_schema(df, spec), connection, temp_spec
            ).isEmpty():
                raise RowMismatchError(
                    f"some rows for {spec.relational_name} did not arrive"
                )
            statements.append(
                f"INSERT INTO {spec.relational_name} ({_column_list_sql(spark, connection, spec)})"
                f" SELECT {_column_list_sql(spark, connection, temp_spec)} FROM {temp_table}"
            )
        _execute_in_transaction(spark, connection, statements)


def create_with_keys(
    spark: SparkSession, connection: Connection, spec: TableSpec
) -> None:
    """Create a table of numeric and short string columns, with primary and foreign keys, if absent."""
    if _can_read(spark, connection, spec.relational_name):
        return
    columns = {
        name: "VARCHAR(255)" if sql_type == "string" else sql_type.upper()
        for name, sql_type in spec.columns.items()
    }
    columns[spec.primary_key] += " NOT NULL PRIMARY KEY"
    clauses = [f"{name} {definition}" for name, definition in columns.items()] + [
        f"FOREIGN KEY ({column}) REFERENCES {parent.relational_name} ({parent.primary_key})"
        for column, parent in spec.foreign_keys.items()
    ]
    execute(
        spark, connection, f"CREATE TABLE {spec.relational_name} ({', '.join(clauses)})"
    )


def execute(spark: SparkSession, connection: Connection, statement: str) -> None:
    """Execute a single SQL statement and discard any results."""
    with _connect(spark, connection) as conn, closing(conn.createStatement()) as cursor:
        cursor.execute(statement)


def create_if_absent(
    spark: SparkSession, connection: Connection, spec: TableSpec
) -> bool:
    """Create a table with a unique index on its first column if absent. Return True if created."""
    table = spec.relational_name
    if _can_read(spark, connection, table):
        return False
    empty_df = conform_to_schema(spark.range(0), replace(spec, defaults={}))
    empty_df.write.jdbc(connection.url, table, "error", dict(connection.properties))
    key = _quote_identifier(spark, connection, spec.primary_key)
    execute(spark, connection, f"CREATE UNIQUE INDEX {table}_key ON {table} ({key})")
    return True


def _find_missing_rows(
    df: DataFrame, connection: Connection, spec: TableSpec
) -> DataFrame:
    """Return the rows whose key is not in the table. Raise if an existing key has different values."""
    key = spec.primary_key
    row_struct = F.struct(*spec.columns)
    existing_df = conform_to_schema(
        read_table(df.sparkSession, connection, spec.relational_name, key), spec
    )
    joined_df = df.join(
        existing_df.select(key, row_struct.alias("present")), key, "left"
    )
    if mismatch := joined_df.filter(F.col("present") != row_struct).first():
        raise RowMismatchError(
            f"{spec.relational_name} has other values for {key} {mismatch[key]}"
        )
    return joined_df.filter("present is null").drop("present")


def _column_list_sql(
    spark: SparkSession, connection: Connection, spec: TableSpec
) -> str:
    table_df = spark.read.jdbc(
        connection.url, spec.relational_name, properties=dict(connection.properties)
    )
    names = (_resolve_column_name(table_df, name) for name in spec.columns)
    return ", ".join(_quote_identifier(spark, connection, name) for name in names)


def _execute_in_transaction(
    spark: SparkSession, connection: Connection, statements: list[str]
) -> None:
    with _connect(spark, connection) as conn, closing(conn.createStatement()) as cursor:
        conn.setAutoCommit(False)
        try:
            for statement in statements:
                cursor.execute(statement)
            conn.commit()
        except BaseException:
            conn.rollback()
            raise


def _compute_partition_bounds(
    spark: SparkSession, connection: Connection, table: str, column: str
) -> list[int]:
    """Bisect the column's range into small subranges, then group them into balanced partitions."""
    num_partitions = connection.parallelism
    with _connect(spark, connection) as conn, closing(conn.createStatement()) as cursor:

        def query_stats(condition: str) -> tuple[int, int, int]:
            result_set = cursor.executeQuery(
                f"SELECT MIN({column}), MAX({column}), COUNT(*) FROM {table} WHERE {condition}"
            )
            result_set.next()
            return result_set.getLong(1), result_set.getLong(2), result_set.getLong(3)

        def bisect_range(low: int, high: int, count: int) -> Iterator[tuple[int, int]]:
            if low == high or 2 * num_partitions * count <= total:
                yield low, count
                return
            middle = (low + high) // 2
            yield from bisect_range(
                *query_stats(f"{column} BETWEEN {low} AND {middle}")
            )
            yield from bisect_range(
                *query_stats(f"{column} BETWEEN {middle + 1} AND {high}")
            )

        *min_max, total = query_stats(f"{column} IS NOT NULL")
        lower_bounds, rows_before = {}, 0
        for low, count in bisect_range(*min_max, total):
            lower_bounds.setdefault(num_partitions * rows_before // max(total, 1), low)
            rows_before += count
    return list(lower_bounds.values())[1:]


def _can_read(spark: SparkSession, connection: Connection, table: str) -> bool:
    try:
        execute(spark, connection, f"SELECT 1 FROM {table} WHERE 1 = 0")
    except Py4JJavaError:
        return False
    return True


def _is_duplicate_key(error: Py4JJavaError) -> bool:
    message = str(error).lower()
    return "duplicate" in message or "unique constraint" in message


def _resolve_column_name(df: DataFrame, column: str) -> str:
    return {name.lower(): name for name in df.columns}[column.lower()]


def _quote_identifier(spark: SparkSession, connection: Connection, name: str) -> str:
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(connection.url)
    return dialect.quoteIdentifier(name)


def _connect(spark: SparkSession, connection: Connection) -> closing:
    # DriverManager cannot find a JDBC driver added with ``--jars`` until Spark has registered it.
    if driver_class := connection.properties.get("driver"):
        jdbc_package = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        jdbc_package.DriverRegistry.register(driver_class)
    properties = spark._jvm.java.util.Properties()
    for name, value in connection.properties.items():
        properties.setProperty(name, value)
    return closing(
        spark._jvm.java.sql.DriverManager.getConnection(connection.url, properties)
    )
