"""Tests for report and analytics edge cases that random data rarely covers."""

from decimal import Decimal
from itertools import product

import pytest

from taxloom.analytics import distributions, history, profiles
from taxloom.operators.star import build_quality_dimension
from taxloom.reports import star
from taxloom.schema import DIM_TAXPAYER, DIM_YEAR, FACTS, FILINGS, RAW_FILINGS
from tests.support import create_df, to_sorted_tuples


@pytest.fixture
def years(spark):
    return create_df(spark, DIM_YEAR, [{"ejercicio": 2014}, {"ejercicio": 2015}])


@pytest.fixture
def taxpayers(spark):
    return create_df(
        spark, DIM_TAXPAYER, [{"rfc_anon": 100 + key} for key in range(1, 10)]
    )


def create_facts_with_taxes(spark, *taxes_by_year):
    rows = [
        {
            "tiempo_key": year_key,
            "contribuyente_key": taxpayer_key,
            "calidad_key": 1,
            "isreje_c_aa": tax,
        }
        for year_key, taxes in enumerate(taxes_by_year, start=1)
        for taxpayer_key, tax in enumerate(taxes, start=1)
    ]
    return create_df(spark, FACTS, rows)


def test_fact_sample_skips_orphaned_facts(spark, taxpayers, years):
    taxpayer_keys = [404] * 50 + [1, 2, 3]
    rows = [
        {"contribuyente_key": key, "tiempo_key": 1, "calidad_key": 1}
        for key in taxpayer_keys
    ]
    facts_df = create_df(spark, FACTS, rows)
    sample_df = star.fact_sample(
        facts_df, taxpayers, years, build_quality_dimension(spark), count=2
    )
    assert to_sorted_tuples(sample_df, "declaracion_key", "rfc_anon") == [
        (51, 101),
        (52, 102),
    ]


def test_mean_is_rounded_half_away_from_zero(spark, years):
    facts_df = create_facts_with_taxes(
        spark, ["0.0001", *[0] * 31], ["-0.0001", *[0] * 31]
    )
    means_df = star.tax_by_quality(facts_df, years, build_quality_dimension(spark))
    assert to_sorted_tuples(means_df, "ejercicio", "promedio_isr_ejercicio") == [
        (2014, Decimal("0.00000313")),
        (2015, Decimal("-0.00000313")),
    ]


def test_top_taxpayers_includes_ties_and_previous_ranks_outside_top_n(
    spark, taxpayers, years
):
    facts_df = create_facts_with_taxes(spark, [9, 8, 7, 1], [1, 5, 9, 5, 5])
    top_df = distributions.top_taxpayers(facts_df, taxpayers, years, top=2).filter(
        "ejercicio = 2015"
    )
    assert to_sorted_tuples(top_df, "rfc_anon", "tax_rank", "previous_rank") == [
        (102, 2, 2),
        (103, 1, 3),
        (104, 2, 4),
        (105, 2, None),
    ]


def test_tax_concentration_matches_metric_definitions(spark, years):
    taxes = [50] * 3 + [1] * 150
    abs_diff_sum = sum(abs(a - b) for a, b in product(taxes, repeat=2))
    assert to_sorted_tuples(
        distributions.tax_concentration(
            create_facts_with_taxes(spark, taxes, [7]), years
        )
    ) == [
        (
            2014,
            153,
            300,
            pytest.approx(1 / 3),
            3,
            pytest.approx(abs_diff_sum / (2 * 153 * 300)),
        ),
        (2015, 1, 7, 1, 1, 0),
    ]


def test_sigma_clipping_keeps_boundary_and_identical_margins(spark):
    deductions_by_year = {1: [3] * 9 + [0], 2: [3] * 10 + [0], 3: [1] * 7}
    rows = [
        {"ejercicio": year, "it_aa": 3 * multiplier, "td_aa": deduction * multiplier}
        for year, deductions in deductions_by_year.items()
        for multiplier, deduction in enumerate(deductions, start=1)
    ]
    stats_df = profiles.sigma_clipped_margin_stats(create_df(spark, FILINGS, rows))
    assert to_sorted_tuples(stats_df, "ejercicio", "kept", "removed", "rounds") == [
        (1, 10, 0, 0),
        (2, 10, 1, 1),
        (3, 7, 0, 0),
    ]


def test_drift_distance_is_null_without_baseline(spark):
    raw_df = create_df(
        spark, RAW_FILINGS, [{"delivery_id": 1, "it_aa": cell} for cell in "12x"]
    )
    drift_df = distributions.measure_delivery_drift(
        raw_df, create_df(spark, FILINGS, [])
    )
    assert to_sorted_tuples(drift_df) == [(1, 2, 1, None)]


def test_history_aggregates_multiple_filings_in_same_year(spark):
    filing = {
        "rfc_anon": 1,
        "estadovalidacion": "Invalido",
        "pfe_c_aa": 5,
        "pfea_aa": 7,
    }
    years = (2010, 2011, 2011, 2012, 2015)
    filings_df = create_df(
        spark, FILINGS, [{**filing, "ejercicio": year} for year in years]
    )
    history_df = history.taxpayer_history(filings_df)
    assert to_sorted_tuples(
        history_df, "filing_count", "skipped_years", "longest_invalid_streak"
    ) == [(5, 2, 3)]
    losses_df = history.loss_carryforward(filings_df)
    assert to_sorted_tuples(
        losses_df, "ejercicio", "opening", "unsupported", "closing"
    ) == [
        (2010, 0, 7, 5),
        (2011, 5, 9, 10),
        (2012, 10, 0, 8),
        (2015, 8, 0, 6),
    ]
