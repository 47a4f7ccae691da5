"""Exact ranks, deciles and distribution distances, without sorting a whole year in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxloom.functions.amounts import safe_divide
from taxloom.functions.numbers import normalize_number
from taxloom.operators.joins import broadcast_if_small, salted_join
from taxloom.operators.ordering import number_in_groups, running_totals
from taxloom.operators.star import with_year
from taxloom.schema import AMOUNT_TYPE, TOTAL_TYPE
from taxloom.sources.scratch import save


def top_taxpayers(
    facts: DataFrame, taxpayers: DataFrame, years: DataFrame, top: int = 100
) -> DataFrame:
    """Return each year's top payers of income tax, with their tax share and prior-year rank.

    Tied taxpayers share a rank and are all included.
    """
    payers = save(
        _aggregate_tax_by_payer(facts, years)
        .join(taxpayers, "contribuyente_key")
        .groupBy("ejercicio", "rfc_anon")
        .agg(F.sum("tax").cast(TOTAL_TYPE).alias("tax"))
    )
    rank_keys = ["ejercicio", "tax"]
    ranks = _cumulative_tax_distribution(payers).select(
        *rank_keys,
        F.expr("running_payers - payers + 1 as tax_rank"),
        safe_divide("tax", "all_paid").alias("year_share"),
    )
    top_payers = payers.join(
        broadcast_if_small(save(ranks.filter(F.col("tax_rank") <= top))), rank_keys
    )

    payer_keys = ["ejercicio", "rfc_anon"]
    prior_year_lookup = top_payers.selectExpr(
        "try_subtract(ejercicio, 1) as ejercicio", "rfc_anon"
    )
    previous_ranks = salted_join(
        save(payers.join(prior_year_lookup, payer_keys)),
        ranks,
        rank_keys,
        "inner",
        spread_by="rfc_anon",
    ).selectExpr("ejercicio + 1 as ejercicio", "rfc_anon", "tax_rank as previous_rank")
    return top_payers.join(previous_ranks, payer_keys, "left").select(
        *payer_keys, "tax", "tax_rank", "year_share", "previous_rank"
    )


def tax_concentration(facts: DataFrame, years: DataFrame) -> DataFrame:
    """Compute each year's top 1% tax share, fewest payers covering half the tax, and Gini index."""
    distribution = _cumulative_tax_distribution(
        _aggregate_tax_by_payer(facts, years)
    ).withColumns(
        {
            "richer": F.expr("running_payers - payers"),
            "poorer": F.expr("all_payers - running_payers"),
            "short_of_half": F.expr("0.5 * all_paid - (running_paid - paid)"),
        }
    )
    top_percent_payers = F.expr(
        "greatest(0, least(payers, (all_payers + 99) div 100 - richer))"
    )
    payers_for_half = F.expr("""case
        when short_of_half <= 0 then 0
        when short_of_half >= paid then payers
        else short_of_half div tax + if(short_of_half % tax > 0, 1, 0)
    end""")
    # Summed over the sorted tax values, this is half the total absolute difference over all
    # ordered pairs of payers.
    gini_term = F.col("paid").cast("double") * (F.col("poorer") - F.col("richer"))
    total = F.sum("paid")
    return distribution.groupBy("ejercicio").agg(
        F.sum("payers").alias("payers"),
        total.cast(TOTAL_TYPE).alias("total"),
        safe_divide(F.sum(top_percent_payers * F.col("tax")), total).alias(
            "top_percent_share"
        ),
        F.sum(payers_for_half).alias("payers_for_half"),
        safe_divide(F.sum(gini_term) / F.sum("payers"), total).alias("gini"),
    )


def compute_income_deciles(facts: DataFrame, years: DataFrame) -> DataFrame:
    """Compute the effective tax rate by year and decile of positive income (1 is the lowest)."""
    facts_with_income = (
        facts.filter("it_aa > 0")
        .transform(with_year, years)
        .select("ejercicio", "it_aa", "declaracion_key", "isreje_c_aa")
    )
    return (
        number_in_groups(
            facts_with_income, ["ejercicio"], ["it_aa", "declaracion_key"], "position"
        )
        .groupBy(
            "ejercicio", F.expr("int(10 * (position - 1) div group_size + 1) as decile")
        )
        .agg(
            F.count("*").alias("fact_count"),
            F.min("it_aa").alias("min_income"),
            F.max("it_aa").alias("max_income"),
            F.sum("it_aa").alias("income"),
            F.zeroifnull(F.sum("isreje_c_aa")).alias("tax"),
        )
        .withColumn("effective_rate", safe_divide("tax", "income"))
    )


def measure_delivery_drift(raw_rows: DataFrame, filings: DataFrame) -> DataFrame:
    """Compute each delivery's median income and Kolmogorov-Smirnov distance from stored incomes.

    The maximum difference between the two CDFs occurs at, or just below, one of the delivery's
    own values, so the baseline is ranked once rather than replicated per delivery.
    """
    income = F.expr(normalize_number("it_aa")).try_cast(AMOUNT_TYPE).alias("income")
    counts = save(
        raw_rows.groupBy("delivery_id", income).agg(F.count("*").alias("rows"))
    )
    delivery_counts = counts.filter("income > 0")
    # Add the delivery values with zero weight so the baseline CDF is also evaluated at them.
    baseline_counts = (
        filings.filter("it_aa > 0")
        .selectExpr("it_aa as income", "1 as stored")
        .unionByName(delivery_counts.selectExpr("income", "0 as stored"))
        .groupBy("income")
        .agg(F.sum("stored").alias("stored"))
    )
    baseline = running_totals(baseline_counts, [], ["income"], ["stored"])

    def cdf_diff(rows_sql: str, stored_sql: str) -> Column:
        return F.abs(
            safe_divide(F.expr(rows_sql), "all_rows")
            - safe_divide(F.expr(stored_sql), "all_stored")
        )

    max_cdf_diff = F.greatest(
        cdf_diff("running_rows", "running_stored"),
        cdf_diff("running_rows - rows", "running_stored - stored"),
    )
    return (
        running_totals(delivery_counts, ["delivery_id"], ["income"], ["rows"])
        .join(baseline, "income")
        .groupBy("delivery_id")
        .agg(
            F.sum("rows").alias("value_count"),
            F.expr(
                "min(income) filter (where 2 * running_rows >= all_rows) as median_income"
            ),
            F.max(max_cdf_diff).alias("distance"),
        )
    )


def _aggregate_tax_by_payer(facts: DataFrame, years: DataFrame) -> DataFrame:
    return (
        facts.filter("isreje_c_aa > 0")
        .transform(with_year, years)
        .groupBy("ejercicio", "contribuyente_key")
        .agg(F.sum("isreje_c_aa").alias("tax"))
    )


def _cumulative_tax_distribution(payers: DataFrame) -> DataFrame:
    """Return each year's distinct tax values with running totals of payers and tax, descending."""
    histogram = payers.groupBy("ejercicio", "tax").agg(
        F.count("*").alias("payers"), F.sum("tax").alias("paid")
    )
    return running_totals(histogram, ["ejercicio"], [F.desc("tax")], ["payers", "paid"])
