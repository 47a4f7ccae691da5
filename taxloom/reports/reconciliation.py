"""Reports that reconcile the staging tables with the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.functions.amounts import amounts_digest
from taxloom.operators import star
from taxloom.schema import (
    DIMENSION_TABLES,
    KEY_COLUMNS,
    TOTAL_TYPE,
    ErrorCode,
    ValidationStatus,
)


def find_dropped_filings(filings: DataFrame, errors: DataFrame) -> DataFrame:
    """Return the filings that a refresh drops, with the fallback code they could be mapped to."""
    status = F.col("estadovalidacion")
    return (
        star.classify_filings(filings, errors)
        .filter(~star.is_quality_member(status, F.col("codigo_error_principal")))
        .select(
            "id_declaracion",
            *KEY_COLUMNS,
            "estadovalidacion",
            "it_aa",
            "codigo_error_principal",
            "first_errorid",
            "linked_errors",
            F.when(status == ValidationStatus.INVALID, ErrorCode.OTHER).alias(
                "fallback_code"
            ),
        )
    )


def count_unresolved_keys_by_year(
    filings: DataFrame,
    errors: DataFrame,
    taxpayers: DataFrame,
    years: DataFrame,
    qualities: DataFrame,
) -> DataFrame:
    """Count failed lookups per dimension and the total filings that would be dropped, by year."""
    dimensions = map(
        star.first_members, DIMENSION_TABLES, (taxpayers, years, qualities)
    )
    resolved = star.resolve_dimension_keys(
        star.classify_filings(filings, errors), *dimensions
    )
    return resolved.groupBy("ejercicio").agg(*star.count_unresolved_keys())


def staging_diff(
    filings: DataFrame, facts: DataFrame, taxpayers: DataFrame, years: DataFrame
) -> DataFrame:
    """Count staging-only, warehouse-only, unchanged and changed filings by year.

    Facts are deduplicated by taxpayer and year, keeping the one with the highest surrogate key.
    """
    amounts_summary = F.struct(
        amounts_digest().alias("digest"), F.col("it_aa").alias("income")
    )
    published = (
        star.with_taxpayer(facts.withColumn("figures", amounts_summary), taxpayers)
        .transform(star.with_year, years)
        .groupBy(*KEY_COLUMNS)
        .agg(F.max_by("figures", "declaracion_key").alias("old"))
    )
    income_change = F.zeroifnull(F.sum("new.income")) - F.zeroifnull(
        F.sum("old.income")
    )
    return (
        filings.select(*KEY_COLUMNS, amounts_summary.alias("new"))
        .join(published, list(KEY_COLUMNS), "full")
        .groupBy("ejercicio")
        .agg(
            F.count_if(F.col("old").isNull()).alias("only_staging"),
            F.count_if(F.col("new").isNull()).alias("only_warehouse"),
            F.count_if(F.col("new.digest") == F.col("old.digest")).alias("same"),
            F.count_if(F.col("new.digest") != F.col("old.digest")).alias("changed"),
            income_change.cast(TOTAL_TYPE).alias("income_change"),
        )
    )
