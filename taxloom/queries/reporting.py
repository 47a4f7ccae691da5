"""Report queries over the staging tables and the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxloom.operators import rules
from taxloom.operators.cleaning import parse_keys
from taxloom.reports import staging, star
from taxloom.schema import (
    DIM_QUALITY,
    DIM_TAXPAYER,
    DIM_YEAR,
    DIMENSION_TABLES,
    ERRORS,
    FACTS,
    FILINGS,
    RAW_FILINGS,
    RUNS,
    ErrorCode,
)
from taxloom.sources.snapshot import read_table, read_tables

PROPOSED_RULES = {
    "income_required": rules.required("it_aa"),
    "result_non_negative": rules.non_negative("rfis_c_aa"),
    "luxury_credit_expected": rules.expected_value("impsun_aa", 0),
    "profit_difference": rules.difference(
        "upaptu_c_aa", "it_aa", "td_aa", code=ErrorCode.PROFIT_GAP, tolerance=1
    ),
    "tax_sum": rules.total(
        "isreje_c_aa",
        ["cfdim_aa", "rpm_aa", "orisr_aa", "impceje_c_aa"],
        code="INCONSISTENCIA_ISREJE",
        tolerance=1,
    ),
}


def report_recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the two most recent load runs.

    Check this report first after a load.
    """
    return staging.recent_runs(read_table(spark, folder, RUNS))


def report_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count filings that are valid or have an error in run 2, grouped by validation status.

    Filings have no run ID, so they can only be linked to a run through their errors.
    """
    return staging.status_counts(*read_tables(spark, folder, FILINGS, ERRORS))


def report_error_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the error codes of the latest load run by frequency.

    The most frequent code is the first one to raise with the sender.
    """
    return staging.error_frequency(*read_tables(spark, folder, ERRORS, RUNS))


def report_error_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten filings that failed the profit cross-check in the latest load run.

    Full records help identify the root cause of a frequent error code.
    """
    return staging.error_samples(*read_tables(spark, folder, FILINGS, ERRORS, RUNS))


def report_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (taxpayer, year) keys within the stored filings and within the raw rows.

    Staging should have no duplicates. A load would store at most one raw row per key.
    """

    def find_duplicates(df: DataFrame, table_name: str) -> DataFrame:
        return staging.duplicate_keys(df).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    filings, raw_filings = read_tables(spark, folder, FILINGS, RAW_FILINGS)
    raw_keys = parse_keys(raw_filings)
    return find_duplicates(filings, FILINGS.name).unionByName(
        find_duplicates(raw_keys, RAW_FILINGS.name)
    )


def run_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each run's counters with the validation errors table.

    Returns one row per run, including its duration. Inconsistent counters mean that the run was
    interrupted or edited.
    """
    return staging.reconcile_runs(*read_tables(spark, folder, RUNS, ERRORS))


def error_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of load runs and the invalid row rate by month.

    A spike suggests a change in a sender's data or in the tax form.
    """
    return staging.error_rate_trend(read_table(spark, folder, RUNS))


def error_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of fields that tend to fail validation in the same filing.

    A ``lift`` well above 1 suggests that the two errors share a root cause.
    """
    return staging.error_cooccurrence(read_table(spark, folder, ERRORS))


def cross_check_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the discrepancy for stored filings that fail either accounting cross-check.

    The size of the discrepancy distinguishes rounding differences from incorrect amounts.
    """
    return staging.cross_check_gaps(read_table(spark, folder, FILINGS))


def validate_custom_rules(
    spark: SparkSession,
    folder: str,
    proposed_rules: Mapping[str, rules.Rule] = PROPOSED_RULES,
) -> DataFrame:
    """Count the stored filings that would fail each proposed rule.

    Use this to assess a rule's impact before adopting it: ``newly_failing`` counts the failing
    filings that are currently valid.
    """
    return staging.evaluate_proposed_rules(
        read_table(spark, folder, FILINGS), proposed_rules
    )


def report_years(spark: SparkSession, folder: str) -> DataFrame:
    """List the year dimension with the fact count for each year.

    Mistyped years show up as dimension members with few or no facts.
    """
    return star.list_years(*read_tables(spark, folder, FACTS, DIM_YEAR))


def report_fact_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the fact table.

    Compare this with the filing count to see how many filings a refresh dropped.
    """
    return star.fact_count(read_table(spark, folder, FACTS))


def report_fact_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first twenty facts joined to their dimensions.

    Use this to spot-check that the foreign keys reference the correct dimension members.
    """
    return star.fact_sample(*read_tables(spark, folder, FACTS, *DIMENSION_TABLES))


def report_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum income and fiscal result by year.

    Invalid filings are included, so the totals reflect the amounts as declared.
    """
    return star.yearly_totals(*read_tables(spark, folder, FACTS, DIM_YEAR))


def report_quality_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count facts by year, validation status and primary error code.

    This shows whether data quality improves from year to year.
    """
    return star.quality_distribution(
        *read_tables(spark, folder, FACTS, DIM_YEAR, DIM_QUALITY)
    )


def report_tax_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the mean tax of valid filings with that of filings failing the profit cross-check.

    A large difference means that the errors are not random, so those filings cannot be ignored.
    """
    return star.tax_by_quality(
        *read_tables(spark, folder, FACTS, DIM_YEAR, DIM_QUALITY)
    )


def report_top_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest tax losses of 2015.

    Losses reduce tax in later years, so the largest ones are worth reviewing.
    """
    return star.top_losses(*read_tables(spark, folder, FACTS, DIM_TAXPAYER, DIM_YEAR))


def report_profit_sharing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean profit sharing paid and the number of paying companies by year.

    Companies that paid nothing are excluded so that zeros do not lower the mean.
    """
    return star.profit_sharing(*read_tables(spark, folder, FACTS, DIM_YEAR))


def warehouse_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dashboard totals by year and primary error code, with subtotals.

    Distinct taxpayer counts are non-additive, so a dashboard cannot derive the subtotals
    itself.
    """
    return star.dashboard_cube(
        *read_tables(spark, folder, FACTS, DIM_YEAR, DIM_QUALITY)
    )


def incentive_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total claimed and the number of claimants for each tax incentive by year.

    A large total with few claimants means that the benefit is concentrated in a few companies.
    """
    return star.incentive_usage(*read_tables(spark, folder, FACTS, DIM_YEAR))
