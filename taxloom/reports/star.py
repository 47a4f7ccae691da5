"""Reports on the star schema. Facts with no match in a joined dimension are excluded.

The year and quality dimensions are broadcast after a size check, so the facts are not shuffled
before aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxloom.functions.amounts import safe_divide
from taxloom.operators.star import with_quality, with_taxpayer, with_year
from taxloom.schema import (
    DIM_QUALITY,
    INCENTIVE_COLUMNS,
    KEY_COLUMNS,
    TOTAL_TYPE,
    ErrorCode,
)

_CANDIDATES_PER_FACT = 10
_CUBE_MEASURES = {
    "income": "it_aa",
    "tax": "isreje_c_aa",
    "tax_due": "isrcareje_c_aa",
    "tax_in_favour": "isrfaveje_c_aa",
}


def list_years(facts: DataFrame, years: DataFrame) -> DataFrame:
    """Return every row of the year dimension with its fact count."""
    counts_df = facts.groupBy("tiempo_key").agg(F.count("*").alias("total_hechos"))
    return (
        years.join(counts_df, "tiempo_key", "left")
        .fillna({"total_hechos": 0})
        .orderBy("ejercicio")
    )


def fact_count(facts: DataFrame) -> DataFrame:
    return facts.agg(F.count("*").alias("total_hechos"))


def fact_sample(
    facts: DataFrame,
    taxpayers: DataFrame,
    years: DataFrame,
    qualities: DataFrame,
    count: int = 20,
) -> DataFrame:
    """Return the first ``count`` facts by year and key, with taxpayer, quality and main amounts.

    Facts rarely lack a matching taxpayer, so a small candidate set is joined first. The full join
    runs only if that yields too few rows.
    """
    sort_columns = ["ejercicio", "declaracion_key"]
    output_columns = [
        "declaracion_key",
        *KEY_COLUMNS,
        *DIM_QUALITY.natural_key,
        "it_aa",
        "td_aa",
        "upaptu_c_aa",
    ]
    enriched_df = _with_year_and_quality(facts, years, qualities).select(
        "contribuyente_key", *[name for name in output_columns if name != "rfc_anon"]
    )
    candidates_df = enriched_df.orderBy(sort_columns).limit(
        _CANDIDATES_PER_FACT * count
    )
    joined_df = taxpayers.join(F.broadcast(candidates_df), "contribuyente_key")
    if joined_df.count() < count:
        joined_df = with_taxpayer(enriched_df, taxpayers)
    return joined_df.select(output_columns).orderBy(sort_columns).limit(count)


def yearly_totals(facts: DataFrame, years: DataFrame) -> DataFrame:
    """Sum income and fiscal result by year, regardless of validation status."""
    return (
        with_year(facts, years)
        .groupBy("ejercicio")
        .agg(
            F.sum("it_aa").alias("totalingresosacumulables"),
            F.sum("rfis_c_aa").alias("totalresultadofiscal"),
        )
        .orderBy("ejercicio")
    )


def quality_distribution(
    facts: DataFrame, years: DataFrame, qualities: DataFrame
) -> DataFrame:
    """Count facts by year, status and primary error code, largest count first within each year."""
    return (
        _with_year_and_quality(facts, years, qualities)
        .groupBy("ejercicio", "estado_validacion", "codigo_error_principal")
        .agg(F.count("*").alias("numerodedeclaraciones"))
        .orderBy("ejercicio", F.desc("numerodedeclaraciones"), "codigo_error_principal")
    )


def tax_by_quality(
    facts: DataFrame,
    years: DataFrame,
    qualities: DataFrame,
    codes: tuple[str, ...] = (ErrorCode.NONE, ErrorCode.PROFIT_GAP),
) -> DataFrame:
    """Return the average income tax by year for each of the given primary error codes.

    The count includes facts whose tax is null.
    """
    return (
        _with_year_and_quality(facts, years, qualities)
        .filter(F.col("codigo_error_principal").isin(*codes))
        .groupBy("ejercicio", "codigo_error_principal")
        .agg(
            F.avg("isreje_c_aa").alias("promedio_isr_ejercicio"),
            F.count("*").alias("numerodedeclaraciones"),
        )
        .orderBy("ejercicio", "codigo_error_principal")
    )


def top_losses(
    facts: DataFrame,
    taxpayers: DataFrame,
    years: DataFrame,
    year: int = 2015,
    count: int = 5,
) -> DataFrame:
    """Return the ``count`` taxpayers with the largest tax losses in ``year``."""
    total_column = f"totalperdidafiscal_{year}"
    return (
        facts.filter("pfe_c_aa > 0")
        .transform(with_year, years.filter(F.col("ejercicio") == year))
        .groupBy("contribuyente_key")
        .agg(F.sum("pfe_c_aa").alias("loss"))
        .join(taxpayers, "contribuyente_key")
        .groupBy("rfc_anon")
        .agg(F.sum("loss").cast(TOTAL_TYPE).alias(total_column))
        .orderBy(F.desc(total_column), "rfc_anon")
        .limit(count)
    )


def profit_sharing(facts: DataFrame, years: DataFrame) -> DataFrame:
    """Return the average positive profit-sharing payment and the number of payers, by year."""
    return (
        facts.filter("ptu_aa > 0")
        .transform(with_year, years)
        .groupBy("ejercicio")
        .agg(
            F.avg("ptu_aa").alias("promedio_ptu_pagada"),
            F.count_distinct("contribuyente_key").alias(
                "numerodeempresasquepagaronptu"
            ),
        )
        .orderBy("ejercicio")
    )


def dashboard_cube(
    facts: DataFrame, years: DataFrame, qualities: DataFrame
) -> DataFrame:
    """Cube the totals over year and primary error code; ``grain`` identifies the grouping set.

    Sums and distinct counts are cubed separately to avoid shuffling amounts with taxpayer keys.
    """
    group_columns = ["ejercicio", "codigo_error_principal"]
    enriched_df = _with_year_and_quality(facts, years, qualities)
    grain = F.expr(
        "array('year_code', 'year', 'code', 'total')[int(grouping_id())] as grain"
    )
    totals_df = (
        enriched_df.groupBy(group_columns)
        .agg(
            F.count("*").alias("facts"),
            *[F.sum(c).alias(c) for c in _CUBE_MEASURES.values()],
        )
        .cube(group_columns)
        .agg(
            grain,
            F.sum("facts").alias("fact_count"),
            *[
                F.sum(column).cast(TOTAL_TYPE).alias(name)
                for name, column in _CUBE_MEASURES.items()
            ],
        )
    )
    taxpayer_counts_df = enriched_df.cube(group_columns).agg(
        grain, F.expr("count(distinct contribuyente_key) taxpayers")
    )
    join_key = F.struct("grain", *group_columns).alias("place")
    return (
        totals_df.select("*", join_key)
        .join(taxpayer_counts_df.select(join_key, "taxpayers"), "place")
        .select("grain", *group_columns, "fact_count", "taxpayers", *_CUBE_MEASURES)
    )


def incentive_usage(facts: DataFrame, years: DataFrame) -> DataFrame:
    """Return the claimant count, total claimed and largest claim by year and tax incentive.

    ``year_share`` is the incentive's share of that year's total across all four incentives.
    """
    year_total = F.sum("total").over(Window.partitionBy("ejercicio"))
    return (
        facts.filter(" or ".join(f"{incentive} > 0" for incentive in INCENTIVE_COLUMNS))
        .transform(with_year, years)
        .unpivot(
            ["ejercicio", "contribuyente_key"],
            list(INCENTIVE_COLUMNS),
            "incentive",
            "claim",
        )
        .filter("claim > 0")
        .groupBy("ejercicio", "incentive")
        .agg(
            F.count_distinct("contribuyente_key").alias("claimants"),
            F.sum("claim").alias("total"),
            F.max("claim").alias("largest"),
        )
        .withColumn("year_share", safe_divide("total", year_total))
    )


def _with_year_and_quality(
    facts: DataFrame, years: DataFrame, qualities: DataFrame
) -> DataFrame:
    return with_quality(with_year(facts, years), qualities)
