"""Longitudinal analysis of taxpayers across filing years.

Parquet does not enforce uniqueness on taxpayer and year, so duplicates are aggregated first.
Each taxpayer's window partition then has one row per year, regardless of the number of filings.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from taxloom.functions.amounts import safe_divide
from taxloom.operators.star import with_year
from taxloom.schema import AMOUNT_TYPE, KEY_COLUMNS, TOTAL_TYPE, ValidationStatus


def aggregate_by_taxpayer_year(
    filings: DataFrame, /, **aggregates: Column
) -> DataFrame:
    return filings.groupBy(*KEY_COLUMNS).agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )


def taxpayer_year_window() -> WindowSpec:
    """Return a per-taxpayer window ordered by year, for ``aggregate_by_taxpayer_year`` output."""
    return Window.partitionBy("rfc_anon").orderBy("ejercicio")


def year_over_year(filings: DataFrame) -> DataFrame:
    """Compare each filing with the same taxpayer's filing for the immediately preceding year."""
    previous_row = F.lag(F.struct("ejercicio", "it_aa", "upaptu_c_aa")).over(
        taxpayer_year_window()
    )
    income = F.col("it_aa")
    previous_income = F.col("before.it_aa")
    turned_to_loss = (F.col("upaptu_c_aa") < 0) & (F.col("before.upaptu_c_aa") > 0)
    sums = {
        name: F.sum(name).try_cast(AMOUNT_TYPE) for name in ("it_aa", "upaptu_c_aa")
    }
    return (
        aggregate_by_taxpayer_year(filings, **sums)
        .withColumn("before", previous_row)
        .filter("before.ejercicio + 1L = ejercicio")
        .select(
            *KEY_COLUMNS,
            income.alias("income"),
            previous_income.alias("previous_income"),
            F.when(
                previous_income > 0,
                safe_divide(income - previous_income, previous_income),
            ).alias("growth"),
            turned_to_loss.eqNullSafe(True).alias("turned_to_loss"),
        )
    )


def taxpayer_history(filings: DataFrame) -> DataFrame:
    """Summarize each taxpayer's year range, skipped years and longest streak of invalid filings."""
    yearly = aggregate_by_taxpayer_year(
        filings,
        filings=F.count("*"),
        invalid=F.count_if(F.col("estadovalidacion") == ValidationStatus.INVALID),
        status=F.max_by("estadovalidacion", "id_declaracion"),
    )
    year = F.col("ejercicio").cast("bigint")
    is_invalid = F.col("invalid") > 0
    skipped = F.greatest(year - F.lag(year).over(taxpayer_year_window()) - 1, F.lit(0))
    continues_streak = F.lag(is_invalid, 1, False).over(taxpayer_year_window()) & (
        skipped == 0
    )
    streak = year - F.max("streak_start").over(taxpayer_year_window()) + 1
    return (
        yearly.withColumns(
            {
                "skipped": skipped,
                "streak_start": F.when(is_invalid & ~continues_streak, year),
            }
        )
        .withColumn("streak", F.when(is_invalid, streak).otherwise(0))
        .groupBy("rfc_anon")
        .agg(
            F.min("ejercicio").alias("first_year"),
            F.max("ejercicio").alias("last_year"),
            F.sum("filings").alias("filing_count"),
            F.sum("skipped").alias("skipped_years"),
            F.sum("invalid").alias("invalid_count"),
            F.max("streak").alias("longest_invalid_streak"),
            F.max_by("status", "ejercicio").alias("latest_status"),
        )
    )


def loss_carryforward(filings: DataFrame) -> DataFrame:
    """Carry tax losses forward and split each claim into allowed and unsupported amounts.

    Flooring the balance at zero makes it a recurrence, which has a closed form: cumulative
    disallowed claims equal the running maximum of the excess of claims over prior losses.
    """
    window = taxpayer_year_window()
    claimed = F.col("claimed")
    new_loss = F.col("new_loss")
    total_disallowed = F.col("refused")
    excess = F.sum(claimed - new_loss).over(window) + new_loss
    unsupported = total_disallowed - F.lag(total_disallowed, 1, 0).over(window)
    remaining_balance = total_disallowed - F.col("excess")
    amounts = {
        "opening": remaining_balance + claimed - unsupported,
        "claimed": claimed,
        "allowed": claimed - unsupported,
        "unsupported": unsupported,
        "new_loss": new_loss,
        "closing": remaining_balance + new_loss,
    }
    return (
        aggregate_by_taxpayer_year(
            filings,
            claimed=F.expr("sum(greatest(pfea_aa, 0))"),
            new_loss=F.expr("sum(greatest(pfe_c_aa, 0))"),
        )
        .withColumn("excess", excess)
        .withColumn("refused", F.greatest(F.max("excess").over(window), F.lit(0)))
        .select(
            *KEY_COLUMNS,
            *[amount.cast(TOTAL_TYPE).alias(name) for name, amount in amounts.items()],
        )
    )


def cohort_retention(facts: DataFrame, years: DataFrame) -> DataFrame:
    """Compute yearly retention for taxpayer cohorts defined by first filing year."""
    cohort_size = F.max("active").over(Window.partitionBy("cohort_year"))
    return (
        with_year(facts, years)
        .select("contribuyente_key", "ejercicio")
        .distinct()
        .withColumn(
            "cohort_year",
            F.min("ejercicio").over(Window.partitionBy("contribuyente_key")),
        )
        .groupBy("cohort_year", "ejercicio")
        .agg(F.count("*").alias("active"))
        .select("cohort_year", "ejercicio", cohort_size.alias("cohort_size"), "active")
        .withColumn("retention", safe_divide("active", "cohort_size"))
    )
