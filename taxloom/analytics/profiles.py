"""Per-year data profiling of the stored amount columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.functions.amounts import amount_name, explode_amounts, safe_divide
from taxloom.operators.joins import broadcast_if_small
from taxloom.sources.scratch import save

_DIGITS = range(1, 10)
# Prevents floating-point error from clipping a value that lies exactly on a bound.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def profile_amounts(filings: DataFrame) -> DataFrame:
    """Compute null, zero, negative and positive counts, min, max and sum by year and column."""
    value = F.col("value")
    return (
        filings.select("ejercicio", explode_amounts())
        .groupBy("ejercicio", "place")
        .agg(
            amount_name("place").alias("column_name"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(value == 0).alias("zero_count"),
            F.count_if(value < 0).alias("negative_count"),
            F.count_if(value > 0).alias("positive_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(value).alias("total"),
        )
        .drop("place")
    )


def first_digit_distribution(
    filings: DataFrame, columns: Sequence[str] = ("it_aa", "td_aa")
) -> DataFrame:
    """Compare observed leading-digit frequencies with those expected under Benford's law."""
    digit = F.expr("int(left(trim(leading '-0.' from string(value)), 1))")
    return (
        filings.unpivot("ejercicio", list(columns), "column_name", "value")
        .filter("value != 0")
        .withColumn("digit", digit)
        .groupBy("ejercicio", "column_name")
        .agg(
            F.count("*").alias("all_values"),
            F.array(*[F.count_if(F.col("digit") == d) for d in _DIGITS]).alias(
                "counts"
            ),
        )
        .select("*", F.posexplode("counts").alias("place", "observed"))
        .withColumn("digit", F.col("place") + _DIGITS.start)
        .select(
            "ejercicio",
            "column_name",
            "digit",
            "observed",
            safe_divide("observed", "all_values").alias("observed_share"),
            F.log10(1 + 1 / F.col("digit")).alias("expected_share"),
        )
    )


def sigma_clipped_margin_stats(
    filings: DataFrame, num_sigmas: float = 3.0
) -> DataFrame:
    """Compute each year's profit margin mean and standard deviation with iterative sigma clipping.

    Iterates until no outliers remain. The retained margins always form an interval, so each
    iteration only needs to collect two bounds per year and does not shuffle the margins.
    """
    # Divide as decimals so that equal margins convert to identical doubles.
    margins = save(
        filings.filter("it_aa > 0 and td_aa is not null").selectExpr(
            "ejercicio", "double((it_aa - td_aa) / it_aa) as margin"
        )
    )
    inliers = margins.selectExpr("*", "0 as rounds", "bigint(null) as filings")
    while True:
        stats = _compute_margin_stats(inliers, num_sigmas)
        arrow_stats = stats.toArrow()
        if not any(arrow_stats["has_outliers"].to_pylist()):
            break
        bounds = filings.sparkSession.createDataFrame(arrow_stats).selectExpr(
            "ejercicio",
            "low",
            "high",
            "rounds + int(has_outliers) as rounds",
            "filings",
        )
        with_bounds = margins.join(broadcast_if_small(bounds), "ejercicio")
        inliers = with_bounds.filter("margin between low and high")
    return stats.selectExpr(
        "ejercicio",
        "kept",
        "filings - kept as removed",
        "rounds",
        "mean_margin",
        "sd_margin",
    )


def _compute_margin_stats(margins: DataFrame, num_sigmas: float) -> DataFrame:
    """Compute per-year margin statistics and the clipping bounds for the next iteration."""
    mean = F.avg("margin")
    stddev = F.stddev_pop("margin")
    min_margin = F.min("margin")
    max_margin = F.max("margin")
    threshold = F.when(
        min_margin < max_margin, num_sigmas * _ROUNDING_TOLERANCE_FACTOR * stddev
    )
    low = F.greatest(min_margin, mean - threshold)
    high = F.least(max_margin, mean + threshold)
    return margins.groupBy("ejercicio", "rounds").agg(
        F.coalesce(F.max("filings"), F.count("*")).alias("filings"),
        F.count("*").alias("kept"),
        mean.alias("mean_margin"),
        stddev.alias("sd_margin"),
        low.alias("low"),
        high.alias("high"),
        ((min_margin < low) | (high < max_margin)).alias("has_outliers"),
    )
