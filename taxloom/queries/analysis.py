"""Analytical queries on filings and facts: exact metrics, approximations and ML models."""

import sys

from pyspark.sql import DataFrame, SparkSession

from taxloom.analytics import (
    distributions,
    history,
    models,
    profiles,
    screens,
    sketches,
)
from taxloom.operators.cleaning import parse_keys
from taxloom.operators.key_screen import KeyScreen
from taxloom.schema import DIM_TAXPAYER, DIM_YEAR, FACTS, FILINGS, RAW_FILINGS
from taxloom.sources.scratch import Scratch
from taxloom.sources.snapshot import read_table, read_tables


def amount_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all 36 amount columns by year.

    Reveals columns that were submitted empty, zero-filled or with the wrong sign in a given year.
    """
    return profiles.profile_amounts(read_table(spark, folder, FILINGS))


def first_digit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Test the leading digits of income and deductions against Benford's law.

    Fabricated amounts rarely follow this distribution, so a year that deviates warrants an audit.
    """
    return profiles.first_digit_distribution(read_table(spark, folder, FILINGS))


def clipped_margin_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sigma-clipped profit margin statistics for each year.

    Margins beyond three standard deviations are removed iteratively until none remain, since a few
    very small incomes would otherwise dominate the mean.
    """
    return profiles.sigma_clipped_margin_stats(read_table(spark, folder, FILINGS))


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift between each delivery's income distribution and the stored one.

    A delivery reported in thousands passes every validation rule, but its ``distance`` is near 1.
    """
    return distributions.measure_delivery_drift(
        *read_tables(spark, folder, RAW_FILINGS, FILINGS)
    )


def top_taxpayers_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 100 taxpayers by income tax for each year.

    Includes each taxpayer's share of the total and prior-year rank, to identify the main revenue
    contributors and new entrants.
    """
    return distributions.top_taxpayers(
        *read_tables(spark, folder, FACTS, DIM_TAXPAYER, DIM_YEAR)
    )


def income_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the effective tax rate by year and income decile.

    Shows whether large companies pay a higher or lower rate than small ones.
    """
    return distributions.compute_income_deciles(
        *read_tables(spark, folder, FACTS, DIM_YEAR)
    )


def tax_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the concentration of tax revenue across taxpayers for each year.

    The fewer taxpayers account for half the total, the more sensitive revenue is to a single late
    or incorrect filing.
    """
    return distributions.tax_concentration(*read_tables(spark, folder, FACTS, DIM_YEAR))


def taxpayer_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each filing with the same taxpayer's prior-year filing.

    Large income changes and swings from profit to loss are common reasons for a review.
    """
    return history.year_over_year(read_table(spark, folder, FILINGS))


def taxpayer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each taxpayer's skipped years and streaks of invalid filings.

    Distinguishes one-off errors from recurring ones.
    """
    return history.taxpayer_history(read_table(spark, folder, FILINGS))


def loss_carryforward(spark: SparkSession, folder: str) -> DataFrame:
    """Carry tax losses forward and identify claims that exceed the available balance.

    ``unsupported`` is the part of a claim not covered by losses in the taxpayer's earlier filings.
    """
    return history.loss_carryforward(read_table(spark, folder, FILINGS))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly taxpayer retention, with cohorts defined by first filing year.

    A sudden drop across all cohorts indicates missing files rather than company closures.
    """
    return history.cohort_retention(*read_tables(spark, folder, FACTS, DIM_YEAR))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic 5% sample of filings, stratified by year and status.

    Every stratum is represented, and ``weight`` extrapolates audit findings to the full
    population.
    """
    return screens.draw_audit_sample(read_table(spark, folder, FILINGS))


def identical_figures_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of taxpayers linked by identical amounts.

    Identical income and deductions in a year suggest a shared template or related companies. Links
    are transitive.
    """
    return screens.group_by_identical_amounts(read_table(spark, folder, FILINGS))


def unusual_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each valid filing from its amounts relative to its size.

    These filings pass every validation rule, so the highest scores identify audit candidates that
    the rules miss.
    """
    return screens.score_filing_anomalies(read_table(spark, folder, FILINGS))


def approx_distinct_taxpayers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cumulative distinct taxpayer count for each year.

    Merges yearly HyperLogLog sketches, which takes one scan and has a relative error of about 1%.
    """
    return sketches.estimate_distinct_taxpayers(read_table(spark, folder, FILINGS))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of every amount column by year.

    Amounts are heavy-tailed, so quantiles are more informative than means. The rank error is well
    under 0.5%.
    """
    return sketches.estimate_amount_quantiles(read_table(spark, folder, FILINGS))


def approx_frequent_taxpayers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters among the taxpayer IDs in a delivery.

    Each taxpayer should appear once, so an ID on 1.5% of rows is a placeholder or an export bug.
    """
    return sketches.find_frequent_taxpayers(read_table(spark, folder, RAW_FILINGS))


def approx_stored_key_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Save a Bloom filter of the stored keys and check the raw rows against it.

    If ``maybe_stored`` is false the key is definitely new, so only the remaining rows need an exact
    lookup.
    """
    path = f"{Scratch(spark, 'screen').path}/stored_keys"
    KeyScreen.of(read_table(spark, folder, FILINGS)).save(path)
    raw_keys = parse_keys(read_table(spark, folder, RAW_FILINGS), "row_id")
    return KeyScreen.load(spark, path).screen(raw_keys.dropna())


def predict_invalid_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the risk that each 2015 filing is invalid, based on earlier years.

    The scores help target support and reminders at the taxpayers most likely to need them. Ranking
    performance against the actual outcomes is printed to stderr.
    """
    prediction = models.predict_invalid_filings(read_table(spark, folder, FILINGS))
    print(prediction, file=sys.stderr)
    return prediction.scores


def forecast_income(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each taxpayer's 2015 income from earlier years.

    Includes taxpayers who have not filed yet, which gives an estimate of unreported income. The
    forecast error for those who have filed is printed to stderr.
    """
    forecast = models.forecast_income(read_table(spark, folder, FILINGS))
    print(forecast, file=sys.stderr)
    return forecast.forecasts


def segment_taxpayers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster taxpayers into five peer groups.

    Allows benchmarking against companies with similar size, deductions and loss history.
    """
    return models.segment_taxpayers(read_table(spark, folder, FILINGS))
