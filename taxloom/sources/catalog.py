"""Store the staging tables and star schema as partitioned Parquet tables in the Spark catalog.

Parquet tables do not support updates, and an in-place overwrite loses data if the job fails.
New data is therefore staged in a separate directory, for the whole table or only the affected
partitions, and committed once fully written. Assumes a single writer per database.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxloom.functions.sql_text import quoted
from taxloom.operators.cleaning import conform_to_schema
from taxloom.schema import AMOUNT_TYPE, JOURNAL_TABLES, TABLES, TableSpec
from taxloom.sources import editions, files
from taxloom.sources.fan_out import append_partitioned

Transform = Callable[[DataFrame], DataFrame]

# Spark's placeholder for a null value in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Database:
    """A catalog database called ``name`` whose tables are stored under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot be the name of a database")
        self.spark = spark
        self.name = name
        self.location = files.qualify_path(spark, location)
        self._own_folders: set[str] = set()

    def create(
        self, specs: Iterable[TableSpec] = (*TABLES, *JOURNAL_TABLES)
    ) -> Database:
        """Create the database and any tables missing from the catalog.

        Also recovers tables from files that earlier sessions left under the location, completes
        interrupted partition updates, and rewrites tables whose partition layout does not match
        their spec.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {quoted(self.location)}"
        )
        tables = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        existing_tables = {table.tableName for table in tables if not table.isTemporary}
        for spec in specs:
            if spec.name not in existing_tables:
                is_derived = spec.partition_column != spec.partition
                ddl = (
                    f"{spec.ddl}, {spec.partition_column} bigint"
                    if is_derived
                    else spec.ddl
                )
                # Spark's partition discovery makes registering partitions in the catalog unnecessary.
                self.spark.sql(
                    f"CREATE TABLE {self.table_name(spec)} ({ddl})"
                    f" USING parquet LOCATION {quoted(self._first_folder(spec))}"
                )
            elif (
                spec.partition
                and spec.partition_column not in self._table(spec).columns
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.table_name(spec)} ADD COLUMN {spec.partition_column} bigint"
                )
            for patch_path in editions.list_interrupted_patches(
                self.spark, self.root_of(spec)
            ):
                editions.apply_patch(self.spark, patch_path, self.folder_of(spec))
            if spec.partition:
                self._renew_layout(spec)
        return self

    def create_views(self) -> Database:
        """Create views over the seven tables for SQL written against the relational schema."""
        for spec in TABLES:
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS `{self.name}`.{spec.relational_name}"
                f" AS SELECT {', '.join(spec.columns)} FROM {self.table_name(spec)}"
            )
        return self

    def table_name(self, spec: TableSpec) -> str:
        return f"`{self.name}`.{spec.name}"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table. The result stays readable after ``replace``, but not after ``revise``."""
        df = self._table(spec)
        if spec.partition_column != spec.partition:
            # Always true, but lets Spark prune partitions for lookups on the source column.
            df = df.filter(f"{spec.partition_column} <=> ({spec.partition})")
        return df.selectExpr(*spec.columns)

    def read_undecoded(self, spec: TableSpec) -> DataFrame:
        """Like ``read``, but for null checks only: amounts may be returned as raw binary.

        Decoding high-precision decimals accounts for a large part of the scan cost.
        """
        reader = self.spark.read.schema(spec.ddl.replace(AMOUNT_TYPE, "binary"))
        return reader.parquet(self.folder_of(spec)).selectExpr(*spec.columns)

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        _write_parquet(spec, rows, self.folder_of(spec))
        self.spark.catalog.refreshTable(self.table_name(spec))

    def append_absent(self, spec: TableSpec, rows: DataFrame, among: Column) -> None:
        """Append the rows whose primary key is not already in the table filtered by ``among``."""
        existing_keys_df = self.read(spec).filter(among).select(spec.primary_key)
        self.append(spec, rows.join(existing_keys_df, spec.primary_key, "left_anti"))

    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        with self.replacing() as replacement:
            replacement.write(spec, rows)

    def revise(
        self, spec: TableSpec, affected_df: DataFrame, transform: Transform
    ) -> None:
        """Apply ``transform`` to only the partitions that the rows of ``affected_df`` belong to."""
        with self.replacing() as replacement:
            replacement.revise(spec, affected_df, transform)

    @contextmanager
    def replacing(self) -> Iterator[StagedReplacement]:
        """Stage changes to several tables, then commit them one by one after all are written."""
        replacement = StagedReplacement(self)
        yield replacement
        for commit in replacement.switches:
            commit()

    def empty(self, spec: TableSpec) -> None:
        self.switch_to(spec, self.new_folder(spec))

    def root_of(self, spec: TableSpec) -> str:
        """Return the table's root directory, which holds all of its versions and patches."""
        return f"{self.location}/{spec.name}"

    def folder_of(self, spec: TableSpec) -> str:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.table_name(spec)}"
        ).collect()
        location = next(row.data_type for row in details if row.col_name == "Location")
        return files.qualify_path(self.spark, location)

    def unused_folders(self, specs: Iterable[TableSpec] = TABLES) -> list[str]:
        """List the directories of superseded or abandoned versions and patches."""
        unused_paths = set()
        for spec in specs:
            spark, root = self.spark, self.root_of(spec)
            unused_paths.update(
                editions.list_versions(spark, root), editions.list_patches(spark, root)
            )
            unused_paths -= {
                self.folder_of(spec),
                *editions.list_interrupted_patches(spark, root),
            }
        return sorted(unused_paths)

    def reclaim(self, specs: Iterable[TableSpec] = TABLES) -> list[str]:
        """Delete the unused directories that contain only files written by this instance.

        Returns the remaining unused directories, from earlier sessions, which the storage owner
        can safely delete. DataFrames read before the last change become unreadable.
        """
        unused_paths = set(self.unused_folders(specs))
        for path in unused_paths & self._own_folders:
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
        return sorted(unused_paths - self._own_folders)

    def new_folder(self, spec: TableSpec) -> str:
        version_path = editions.new_version_path(
            self.root_of(spec), self.folder_of(spec)
        )
        files.make_folder(self.spark, version_path)
        self._own_folders.add(version_path)
        return version_path

    def switch_to(self, spec: TableSpec, version_path: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.table_name(spec)} SET LOCATION {quoted(version_path)}"
        )
        editions.mark_complete(self.spark, version_path)

    def is_partitioned(self, spec: TableSpec) -> bool:
        return spec.partition is not None

    def write_patch(
        self, spec: TableSpec, partition_values: list[int | None], transform: Transform
    ) -> Callable[[], None]:
        """Stage the transformed rows of the given partitions and return a commit callback."""
        partition_col = F.col(spec.partition_column)
        patch_path = editions.new_patch_path(self.root_of(spec))
        is_affected = partition_col.isin(partition_values) | (
            partition_col.isNull() & F.lit(None in partition_values)
        )
        affected_df = self._table(spec).filter(is_affected)
        _write_parquet(
            spec, transform(affected_df.selectExpr(*spec.columns)), f"{patch_path}/new"
        )

        expected_partitions = {
            f"{spec.partition_column}={_NULL_PARTITION if v is None else v}"
            for v in partition_values
        }
        written_partitions = set(
            editions.list_partitions(self.spark, f"{patch_path}/new")
        )
        if written_partitions - expected_partitions:
            raise ValueError(
                f"a change of {spec.name} reached into {min(written_partitions - expected_partitions)}"
            )
        for empty_partition in expected_partitions - written_partitions:
            files.make_folder(self.spark, f"{patch_path}/new/{empty_partition}")

        def commit() -> None:
            version_path = self.folder_of(spec)
            editions.apply_patch(self.spark, patch_path, version_path)
            self.spark.catalog.refreshTable(self.table_name(spec))
            if version_path in self._own_folders:
                self._own_folders.add(patch_path)

        return commit

    def _table(self, spec: TableSpec) -> DataFrame:
        self.spark.catalog.refreshTable(self.table_name(spec))
        return self.spark.table(self.table_name(spec))

    def _renew_layout(self, spec: TableSpec) -> None:
        version_path = self.folder_of(spec)
        if not all(
            _is_valid_partition(spec, name)
            for name in editions.list_partitions(self.spark, version_path)
        ):
            self.replace(spec, self.spark.read.schema(spec.ddl).parquet(version_path))

    def _first_folder(self, spec: TableSpec) -> str:
        if existing_path := editions.get_current_version(
            self.spark, self.root_of(spec)
        ):
            return existing_path
        version_path = editions.new_version_path(self.root_of(spec), None)
        editions.mark_complete(self.spark, version_path)
        self._own_folders.add(version_path)
        return version_path


class StagedReplacement:
    """Changes to one or more tables that have been written but not yet committed."""

    def __init__(self, database: Database):
        self._database = database
        self.switches: list[Callable[[], None]] = []

    def write(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Stage a new version of the table and return a DataFrame over the staged files."""
        version_path = self._database.new_folder(spec)
        _write_parquet(spec, rows, version_path)
        self.switches.append(lambda: self._database.switch_to(spec, version_path))
        return (
            self._database.spark.read.schema(spec.ddl)
            .parquet(version_path)
            .selectExpr(*spec.columns)
        )

    def revise(
        self, spec: TableSpec, affected_df: DataFrame, transform: Transform
    ) -> None:
        """Stage a rewrite of the partitions that ``affected_df`` maps to; no-op if it is empty."""
        database = self._database
        if not database.is_partitioned(spec):
            if not affected_df.isEmpty():
                self.write(spec, transform(database.read(spec)))
        elif partition_values := [
            row[0]
            for row in affected_df.selectExpr(spec.partition).distinct().collect()
        ]:
            self.switches.append(
                database.write_patch(spec, partition_values, transform)
            )


def _is_valid_partition(spec: TableSpec, partition_name: str) -> bool:
    column, _, value = partition_name.partition("=")
    if column != spec.partition_column:
        return False
    count = spec.partition_count
    return count is None or value == _NULL_PARTITION or int(value) in range(count)


def _write_parquet(spec: TableSpec, rows: DataFrame, path: str) -> None:
    rows = conform_to_schema(rows, spec)
    if spec.partition_column != spec.partition:
        rows = rows.withColumn(spec.partition_column, F.expr(spec.partition))
    # A unique attempt id keeps the output committer from picking up files left by a killed job.
    write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    if spec.partition:
        append_partitioned(rows, path, spec.partition_column, **write_options)
    else:
        rows.write.options(**write_options).parquet(path, mode="append")
