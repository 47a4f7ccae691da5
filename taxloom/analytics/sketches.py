"""Approximate aggregations using mergeable sketches, where exact results need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxloom.functions.amounts import amount_name, explode_amounts
from taxloom.functions.numbers import parse_integer_key
from taxloom.operators.joins import broadcast_if_small
from taxloom.operators.ordering import running_totals
from taxloom.schema import AMOUNT_TYPE, ValidationStatus
from taxloom.sources.scratch import save

_HLL_LG_CONFIG_K = 14  # 0.8% standard error
_KLL_K = 2_000  # rank error below 0.15% with 99% confidence
_MAX_SKETCH_AMOUNT = (
    9 * 10**14
)  # amounts up to this limit fit in a bigint when scaled by 10,000


def estimate_distinct_taxpayers(filings: DataFrame) -> DataFrame:
    """Estimate cumulative distinct taxpayer counts by year, overall and with an invalid filing."""
    invalid_taxpayer = F.when(
        F.col("estadovalidacion") == ValidationStatus.INVALID, F.col("rfc_anon")
    )
    sketches = filings.groupBy("ejercicio").agg(
        F.count("*").alias("filing_count"),
        F.hll_sketch_agg("rfc_anon", _HLL_LG_CONFIG_K).alias("taxpayers"),
        F.hll_sketch_agg(invalid_taxpayer, _HLL_LG_CONFIG_K).alias("invalid"),
    )

    def cumulative_count(sketch_col: str) -> Column:
        # An unpartitioned window is safe here because there is only one row per year.
        merged = F.hll_union_agg(sketch_col).over(Window.orderBy("ejercicio"))
        return F.hll_sketch_estimate(merged).alias(f"{sketch_col}_so_far")

    return sketches.select(
        "ejercicio",
        "filing_count",
        cumulative_count("taxpayers"),
        cumulative_count("invalid"),
    )


def find_frequent_taxpayers(raw_rows: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find taxpayers with roughly ``min_share`` or more of a delivery's rows that have a valid id.

    The count error is less than a tenth of that share.
    """
    top_k = F.call_function(
        "approx_top_k",
        "rfc_anon",
        F.lit(int(2 / min_share)),
        F.lit(int(40 / min_share)),
    )
    return (
        raw_rows.select(
            "delivery_id",
            F.expr(parse_integer_key("rfc_anon", "bigint")).alias("rfc_anon"),
        )
        .groupBy("delivery_id")
        .agg(F.count("rfc_anon").alias("usable_rows"), top_k.alias("top"))
        .select(
            "delivery_id",
            "usable_rows",
            F.inline("top").alias("rfc_anon", "estimated_rows"),
        )
        .filter(F.col("rfc_anon").isNotNull())
        .filter(F.col("estimated_rows") >= min_share * F.col("usable_rows"))
        .select("delivery_id", "rfc_anon", "usable_rows", "estimated_rows")
    )


def estimate_amount_quantiles(
    filings: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each amount column by year. Every estimate is an observed value.

    Amounts are scaled by 10,000 and sketched as integers, which loses no precision. In the rare
    case that a percentile exceeds the supported range, that year and column is computed exactly.
    """
    values = filings.select("ejercicio", explode_amounts()).filter("value is not null")
    group_cols = ["ejercicio", "place"]
    estimates = save(_approx_quantiles(values, group_cols, percentiles))

    out_of_range = (
        estimates.filter(F.abs("estimate") == _MAX_SKETCH_AMOUNT)
        .select(group_cols)
        .distinct()
    )
    if not out_of_range.isEmpty():
        fallback_groups = broadcast_if_small(out_of_range)
        exact = _exact_quantiles(
            values.join(fallback_groups, group_cols), group_cols, percentiles
        )
        estimates = estimates.join(
            fallback_groups, group_cols, "left_anti"
        ).unionByName(exact)

    column_name = amount_name("place").alias("column_name")
    return estimates.select(
        "ejercicio", column_name, "percent", "value_count", "estimate"
    )


def _approx_quantiles(
    values: DataFrame, group_cols: list[str], percentiles: Sequence[int]
) -> DataFrame:
    scaled_value = F.expr(
        f"bigint(greatest(-{_MAX_SKETCH_AMOUNT}, least(value, {_MAX_SKETCH_AMOUNT})) * 10000)"
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(scaled_value, _KLL_K), ranks
    )
    quantile_map = F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    return (
        values.groupBy(group_cols)
        .agg(F.count("*").alias("value_count"), quantile_map.alias("quantiles"))
        .select(
            *group_cols, "value_count", F.explode("quantiles").alias("percent", "units")
        )
        .withColumn("estimate", F.expr(f"cast(units * 0.0001 as {AMOUNT_TYPE})"))
        .drop("units")
    )


def _exact_quantiles(
    values: DataFrame, group_cols: list[str], percentiles: Sequence[int]
) -> DataFrame:
    return (
        running_totals(
            values.groupBy(*group_cols, "value").count(),
            group_cols,
            ["value"],
            ["count"],
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter("100 * running_count >= percent * all_count")
        .groupBy(*group_cols, "percent")
        .agg(F.max("all_count").alias("value_count"), F.min("value").alias("estimate"))
    )
