"""Create, audit, repair and truncate working copies of the tables."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxloom.operators import constraints
from taxloom.operators.cleaning import parse_keys
from taxloom.plans import corrections, maintenance, run_log, warehouse
from taxloom.reports.inventory import describe_table, table_sizes
from taxloom.schema import (
    ERRORS,
    FILINGS,
    KEY_COLUMNS,
    RAW_FILINGS,
    RUNS,
    STAGING_TABLES,
    TABLES,
    TableSpec,
)
from taxloom.sources.catalog import Database
from taxloom.sources.scratch import save
from taxloom.sources.snapshot import (
    create_populated_database,
    read_table,
    create_working_copy,
)


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and populate the seven tables, rerun the setup, and describe their columns.

    Setup may run before every job, so it must be idempotent and preserve existing tables and rows.
    """
    database = _create_populated_database(spark, folder).create()
    return _union_all(describe_table(database, spec) for spec in TABLES)


def purge_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Populate and then truncate the seven tables, and return row counts before and after.

    Purging resets the database. The tables keep their schemas and can be reloaded immediately.
    """
    database = _create_populated_database(spark, folder)
    rows_before = dict(table_sizes(database.read, "rows_before").collect())
    maintenance.purge(database)

    def summarize_table(spec: TableSpec) -> DataFrame:
        df = database.read(spec)
        return df.agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(rows_before[spec.name]).cast("bigint").alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.lit(len(df.columns)).alias("columns_after"),
        )

    return _union_all(map(summarize_table, TABLES))


def reclaim_deleted_rows(
    spark: SparkSession, folder: str, year: int = 2014
) -> DataFrame:
    """Delete a year and refresh the warehouse, then purge; vacuum and count rows after each stage.

    Deleted rows remain readable on disk until their directories are vacuumed. ``rows_on_disk``
    counts rows in all of a table's files, current or stale, to confirm they were physically removed.
    """
    database = _create_populated_database(spark, folder)

    def delete_year_and_refresh() -> None:
        maintenance.withdraw_year(database, year)
        warehouse.refresh_warehouse(database)

    def read_all_files(spec: TableSpec) -> DataFrame:
        return spark.read.schema(spec.ddl).parquet(
            database.root_of(spec), recursiveFileLookup=True
        )

    def materialize_counts(
        reader: Callable[[TableSpec], DataFrame], count_column: str
    ) -> DataFrame:
        return save(table_sizes(reader, count_column))

    stage_counts = []
    counts_after = materialize_counts(database.read, "rows_after")
    for stage, job in enumerate(
        (delete_year_and_refresh, lambda: maintenance.purge(database)), start=1
    ):
        counts_before = counts_after.selectExpr(
            f"{stage} as stage", "table_name", "rows_after as rows_before"
        )
        job()
        database.reclaim()
        counts_after = materialize_counts(database.read, "rows_after")
        joined_counts = counts_after.join(
            materialize_counts(read_all_files, "rows_on_disk"), "table_name"
        )
        stage_counts.append(counts_before.join(joined_counts, "table_name"))
    return _union_all(stage_counts).select(
        "stage", "table_name", "rows_before", "rows_after", "rows_on_disk"
    )


def delete_runs_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete failed and unfinished runs and their errors, and return the remaining staging IDs.

    This cleans up the run log. Filings loaded by those runs are retained.
    """
    database = create_working_copy(spark, folder, *STAGING_TABLES)
    maintenance.delete_broken_runs(database)
    return _ids(database, STAGING_TABLES)


def delete_filings_cascade(
    spark: SparkSession, folder: str, year: int = 2014
) -> DataFrame:
    """Delete a fiscal year's filings and their linked errors, and return the remaining IDs.

    Loads skip rows whose key already exists, so a year must be deleted before it can be reloaded.
    """
    database = create_working_copy(spark, folder, FILINGS, ERRORS)
    maintenance.withdraw_year(database, year)
    return _ids(database, (FILINGS, ERRORS))


def close_stuck_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Close runs left open by a crash, and return the status and end time of every run.

    A stuck run appears to be in progress. It is marked as failed, with the timestamp of its last
    logged error as its end time.
    """
    database = create_working_copy(spark, folder, RUNS, ERRORS)
    closed_runs = run_log.close_stuck_runs(database).withColumn(
        "was_stuck", F.lit(True)
    )
    return (
        database.read(RUNS)
        .join(closed_runs, "logid", "left")
        .fillna({"was_stuck": False})
        .select("logid", "estadogeneral", "fechahorafin", "was_stuck")
    )


def revalidate_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Update statuses that are pending or inconsistent with the amounts, and return the changes.

    Statuses go stale when filings are edited or inserted manually, and pending filings are never
    loaded into the warehouse.
    """
    return corrections.revalidate_filings(
        create_working_copy(spark, folder, FILINGS, ERRORS)
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Check all key constraints on the seven tables, and natural key uniqueness in the raw rows.

    Parquet does not enforce constraints, so they are checked explicitly. Returns one row per check,
    including checks that pass.
    """
    tables = {spec: read_table(spark, folder, spec) for spec in TABLES}
    raw_keys = parse_keys(read_table(spark, folder, RAW_FILINGS))
    return constraints.check_constraints(tables).unionByName(
        constraints.check_unique(raw_keys, KEY_COLUMNS, RAW_FILINGS.name, "natural_key")
    )


def _create_populated_database(spark: SparkSession, folder: str) -> Database:
    return create_populated_database(
        spark, {spec: read_table(spark, folder, spec) for spec in TABLES}
    )


def _ids(database: Database, specs: Iterable[TableSpec]) -> DataFrame:
    return _union_all(
        database.read(spec).select(
            F.lit(spec.name).alias("table_name"), F.col(spec.primary_key).alias("id")
        )
        for spec in specs
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
