"""Build and update a working copy of the star schema, and reconcile it with staging."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxloom.operators.star import with_taxpayer, with_year
from taxloom.plans import warehouse
from taxloom.reports import reconciliation
from taxloom.reports.star import quality_distribution
from taxloom.schema import (
    AMOUNT_COLUMNS,
    DIM_QUALITY,
    DIM_TAXPAYER,
    DIM_YEAR,
    DIMENSION_TABLES,
    ERRORS,
    FACTS,
    FILINGS,
    KEY_COLUMNS,
    STAR_TABLES,
    TOTAL_TYPE,
    TableSpec,
)
from taxloom.sources.snapshot import read_table, read_tables, create_working_copy

log = logging.getLogger(__name__)


class SimulatedCrashError(Exception):
    """Raised to simulate a job failure."""


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema from staging and return the facts with their taxpayer and year.

    Surrogate keys restart at 1. Filings whose status and first error have no match in the quality
    dimension are dropped.
    """
    database = create_working_copy(spark, folder, FILINGS, ERRORS)
    warehouse.refresh_warehouse(database)
    facts_with_taxpayer = with_taxpayer(
        database.read(FACTS), database.read(DIM_TAXPAYER)
    )
    return with_year(facts_with_taxpayer, database.read(DIM_YEAR)).select(
        *KEY_COLUMNS, *FACTS.columns
    )


def refresh_keeping_invalid_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema, keeping all invalid filings, and count facts by quality category.

    A default refresh drops filings whose first error is unmapped (e.g. a negative amount), which
    understates the yearly totals. Here those filings are mapped to ``OTRO``.
    """
    database = create_working_copy(spark, folder, FILINGS, ERRORS)
    warehouse.refresh_warehouse(database, keep_unmapped=True)
    return quality_distribution(*map(database.read, (FACTS, DIM_YEAR, DIM_QUALITY)))


def refresh_warehouse_after_crash(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash before the facts are written, rerun the refresh and summarize each table.

    No rows from the previous star schema or the failed attempt may remain, so each table's
    surrogate keys must run from 1 to its row count.
    """
    database = create_working_copy(spark, folder, FILINGS, ERRORS)
    for spec in STAR_TABLES:
        database.append(spec, read_table(spark, folder, spec))

    def fail_after_dimensions(written_table: TableSpec) -> None:
        if written_table is DIMENSION_TABLES[-1]:
            raise SimulatedCrashError("the dimensions are written, the facts are not")

    try:
        warehouse.refresh_warehouse(database, on_written=fail_after_dimensions)
    except SimulatedCrashError as exc:
        log.warning("the refresh failed and will be run again: %s", exc)
    warehouse.refresh_warehouse(database)

    def summarize_table(spec: TableSpec) -> DataFrame:
        return database.read(spec).agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(spec.primary_key).alias("min_key"),
            F.max(spec.primary_key).alias("max_key"),
            (F.sum("it_aa") if spec is FACTS else F.lit(None))
            .cast(TOTAL_TYPE)
            .alias("income"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, STAR_TABLES))


def merge_into_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staging into the published star schema and return every fact with its merge action.

    Unlike a full refresh, this preserves the surrogate keys, which downstream consumers may have
    stored. ``old_key`` is null for inserted facts.
    """
    database = create_working_copy(spark, folder, FILINGS, ERRORS, *STAR_TABLES)
    merge_actions = warehouse.merge_into_warehouse(database)
    old_key = F.when(F.col("action") != "inserted", F.col("declaracion_key"))
    return (
        database.read(FACTS)
        .join(merge_actions, "declaracion_key")
        .select(
            *KEY_COLUMNS,
            old_key.alias("old_key"),
            "action",
            "calidad_key",
            *AMOUNT_COLUMNS
        )
    )


def extend_taxpayer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Append new taxpayers from staging to the taxpayer dimension and return all of its rows.

    New surrogate keys start after the current maximum, so published facts keep valid references.
    """
    database = create_working_copy(spark, folder, FILINGS, DIM_TAXPAYER)
    previous_max_key = warehouse.extend_dimension(database, DIM_TAXPAYER)
    is_new = (F.col("contribuyente_key") > previous_max_key).alias("is_new")
    return database.read(DIM_TAXPAYER).select("rfc_anon", "contribuyente_key", is_new)


def dropped_from_facts(spark: SparkSession, folder: str) -> DataFrame:
    """List the filings that a refresh drops from the fact table.

    They explain why warehouse totals are lower than staging totals. ``fallback_code`` identifies
    the quality dimension member that a filing could be mapped to instead.
    """
    return reconciliation.find_dropped_filings(
        *read_tables(spark, folder, FILINGS, ERRORS)
    )


def unresolved_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count filings with no match in the published dimensions, by year.

    These filings would be dropped if facts were loaded without extending the dimensions first.
    """
    return reconciliation.count_unresolved_keys_by_year(
        *read_tables(spark, folder, FILINGS, ERRORS, *DIMENSION_TABLES)
    )


def warehouse_staging_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Count filings added, removed, changed and unchanged since the last publish, by year.

    Together with the change in income, this indicates whether the warehouse needs a refresh.
    """
    tables = read_tables(spark, folder, FILINGS, FACTS, DIM_TAXPAYER, DIM_YEAR)
    return reconciliation.staging_diff(*tables)
