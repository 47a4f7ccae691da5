"""Read snapshot directories of ``<name>.parquet`` tables and seed scratch databases from them."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from taxloom.operators.cleaning import conform_to_schema, require_columns
from taxloom.schema import JOURNAL_TABLES, TABLES, TableSpec
from taxloom.sources.catalog import Database
from taxloom.sources.scratch import Scratch


class ScratchDatabase(Database):
    """A temporary database whose files are deleted when the Spark application exits.

    Tables can be seeded with existing data. Seed rows are read in place, unioned with rows appended
    later, and copied only when a job modifies some of them (copy-on-write).
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"scratch_{uuid.uuid4().hex}", Scratch(spark, "database").path
        )
        self._given: dict[TableSpec, DataFrame] = {}

    def create(
        self,
        specs: Iterable[TableSpec] = (*TABLES, *JOURNAL_TABLES),
        start_from: Mapping[TableSpec, str] | None = None,
    ) -> Database:
        """Create the tables, seeding those in ``start_from`` from the given Parquet paths."""
        for spec, path in (start_from or {}).items():
            self._given[spec] = self.spark.read.parquet(path)
            require_columns(self._given[spec], spec.columns, spec.name)
        return super().create(specs)

    def read(self, spec: TableSpec) -> DataFrame:
        stored_df = super().read(spec)
        return (
            conform_to_schema(self._given[spec], spec).union(stored_df)
            if spec in self._given
            else stored_df
        )

    def read_undecoded(self, spec: TableSpec) -> DataFrame:
        return self.read(spec) if spec in self._given else super().read_undecoded(spec)

    def is_partitioned(self, spec: TableSpec) -> bool:
        return spec not in self._given and super().is_partitioned(spec)

    def switch_to(self, spec: TableSpec, folder: str) -> None:
        super().switch_to(spec, folder)
        self._given.pop(spec, None)


def read_table(spark: SparkSession, snapshot_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.ddl).parquet(_get_table_path(snapshot_dir, spec))


def read_tables(
    spark: SparkSession, snapshot_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, snapshot_dir, spec) for spec in specs]


def create_working_copy(
    spark: SparkSession, snapshot_dir: str, *specs: TableSpec
) -> Database:
    """Create a scratch database with the given tables seeded from the snapshot and the rest empty."""
    return ScratchDatabase(spark).create(
        start_from={spec: _get_table_path(snapshot_dir, spec) for spec in specs}
    )


def create_populated_database(
    spark: SparkSession, tables: Mapping[TableSpec, DataFrame]
) -> Database:
    """Create a scratch database and write the given DataFrames to its tables.

    The database has no readers until it is fully populated, so the tables are written concurrently.
    This keeps cores from idling on a small table or on the last tasks of a large one.
    """
    database = ScratchDatabase(spark).create()
    with ThreadPoolExecutor(len(TABLES)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(database.append), spec, df)
            for spec, df in tables.items()
        ]
    for future in futures:
        future.result()
    return database


def _get_table_path(snapshot_dir: str, spec: TableSpec) -> str:
    return f"{snapshot_dir}/{spec.name}.parquet"
