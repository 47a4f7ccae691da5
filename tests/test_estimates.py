"""Test sketches, sampling and models against exact results and held-out data."""

import math
import re
from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxloom.analytics import models, screens, sketches
from taxloom.operators.cleaning import conform_to_schema
from taxloom.operators.key_screen import KeyScreen
from taxloom.queries import analysis
from taxloom.schema import AMOUNT_COLUMNS, FILINGS, KEY_COLUMNS, RAW_FILINGS
from taxloom.sources.snapshot import read_table
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import create_df, to_sorted_tuples

APPROX_QUERIES = [
    analysis.approx_distinct_taxpayers,
    analysis.approx_amount_quantiles,
    analysis.approx_frequent_taxpayers,
    analysis.approx_stored_key_screen,
    analysis.audit_sample,
    analysis.unusual_filings,
    analysis.predict_invalid_filings,
    analysis.forecast_income,
    analysis.segment_taxpayers,
]
BASE_FILING = {"rfc_anon": 1, "it_aa": 5, "td_aa": 0, "estadovalidacion": "Valido"}
SMALL_DATASETS = {
    "awkward": generate_edge_case_tables(),
    "empty": {},
    "one taxpayer": {
        FILINGS: [{**BASE_FILING, "ejercicio": year} for year in (2014, 2015)],
        RAW_FILINGS: [{"delivery_id": 1}],
    },
}


@pytest.fixture(scope="module")
def filings(spark, data_folder):
    return read_table(spark, str(data_folder / "sf0.1"), FILINGS)


@pytest.fixture(params=["sample", "awkward"])
def any_filings(spark, filings, request):
    if request.param == "sample":
        return filings
    return create_df(spark, FILINGS, SMALL_DATASETS["awkward"][FILINGS])


@pytest.mark.parametrize("tables", SMALL_DATASETS)
@pytest.mark.parametrize("query", APPROX_QUERIES, ids=lambda query: query.__name__)
def test_estimates_are_finite_on_small_datasets(spark, tmp_path, query, tables):
    result = query(spark, str(write_tables(tmp_path, SMALL_DATASETS[tables])))
    for row in result.drop("estadovalidacion").collect():
        assert None not in row
        assert all(math.isfinite(value) for value in row if isinstance(value, float))


def test_distinct_taxpayer_estimates_are_within_tolerance(any_filings):
    rows = to_sorted_tuples(any_filings, "rfc_anon", "ejercicio", "estadovalidacion")
    for year, count, taxpayers, invalid in sketches.estimate_distinct_taxpayers(
        any_filings
    ).collect():
        cumulative_rows = [row for row in rows if row[1] <= year]
        assert count == sum(row[1] == year for row in rows)
        assert taxpayers == pytest.approx(
            len({row[0] for row in cumulative_rows}), rel=0.05
        )
        assert invalid == pytest.approx(
            len({r[0] for r in cumulative_rows if r[2] == "Invalido"}), rel=0.05
        )


def test_amount_quantiles_are_within_rank_tolerance(spark, any_filings):
    extreme_rows = [
        {"ejercicio": 1, "it_aa": Decimal("9999999999999999.9999") - i}
        for i in range(400)
    ]
    filings = any_filings.unionByName(create_df(spark, FILINGS, extreme_rows))
    agg_exprs = [
        F.sort_array(F.collect_list(name)).alias(name) for name in AMOUNT_COLUMNS
    ]
    exact = {
        row.ejercicio: row
        for row in filings.groupBy("ejercicio").agg(*agg_exprs).collect()
    }
    estimates = to_sorted_tuples(sketches.estimate_amount_quantiles(filings))
    assert len(estimates) == 5 * sum(
        bool(row[name]) for row in exact.values() for name in AMOUNT_COLUMNS
    )
    for year, name, percentile, count, estimate in estimates:
        values = exact[year][name]
        tolerance = 0.005 * count + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_finds_frequent_taxpayers(spark):
    taxpayer = """case when id % 3 = 0 then '7.0' when id % 48 = 1 then '8'
        when id % 120 = 2 then '9' else string(id + 10) end as rfc_anon"""
    raw_df = spark.range(120_000).selectExpr("id div 60000 as delivery_id", taxpayer)
    assert to_sorted_tuples(sketches.find_frequent_taxpayers(raw_df)) == [
        (delivery_id, taxpayer, 60_000, pytest.approx(row_count, abs=600))
        for delivery_id in (0, 1)
        for taxpayer, row_count in ((7, 20_000), (8, 1_250))
    ]


def test_saved_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    keys_df = (
        spark.range(100_000)
        .selectExpr("id", "id div 4", "id % 4")
        .toDF("row_id", *KEY_COLUMNS)
    )
    KeyScreen.of(keys_df.where("row_id % 3 = 0")).save(str(tmp_path / "screen"))
    flagged_df = KeyScreen.load(spark, str(tmp_path / "screen")).screen(keys_df)
    hit_rates_df = flagged_df.groupBy(F.expr("row_id % 3 = 0")).agg(
        F.expr("avg(int(maybe_stored))")
    )
    assert to_sorted_tuples(hit_rates_df) == [
        (False, pytest.approx(0, abs=0.01)),
        (True, 1.0),
    ]


def test_audit_sample_is_deterministic_uniform_and_exactly_sized(any_filings):
    sample_df = screens.draw_audit_sample(any_filings)
    assert to_sorted_tuples(
        screens.draw_audit_sample(any_filings.repartition(7))
    ) == to_sorted_tuples(sample_df)
    sorted_ids = F.sort_array(F.collect_list("id_declaracion"))
    strata = to_sorted_tuples(
        any_filings.groupBy("ejercicio", "estadovalidacion").agg(sorted_ids)
    )
    sampled_strata = to_sorted_tuples(
        sample_df.groupBy(sample_df.columns[1:]).agg(sorted_ids)
    )
    for (*_, stratum_ids), (*_, size, weight, sampled_ids) in zip(
        strata, sampled_strata, strict=True
    ):
        assert (size, len(sampled_ids)) == (len(stratum_ids), math.ceil(size / 20))
        assert set(sampled_ids) <= set(stratum_ids) and weight == size / len(
            sampled_ids
        )
        fraction_below_median = np.mean(
            [filing_id < stratum_ids[size // 2] for filing_id in sampled_ids]
        )
        assert abs(fraction_below_median - 0.5) <= 2.5 / math.sqrt(len(sampled_ids))


def test_injected_outlier_has_highest_anomaly_score(spark):
    filings_df = spark.range(500).selectExpr(
        "id as id_declaracion",
        "1000 + id as it_aa",
        "if(id = 77, 900000, 10 + id % 5) as ptu_aa",
        "if(id = 78, -1, 800) as td_aa",
        "'Valido' as estadovalidacion",
    )
    scores_df = screens.score_filing_anomalies(conform_to_schema(filings_df, FILINGS))
    top_row = scores_df.orderBy(F.desc("score")).first()
    assert (scores_df.count(), top_row.id_declaracion, top_row.top_amount) == (
        499,
        77,
        "ptu_aa",
    )


def inject_drift_from_2015(filings):
    overrides = {
        "it_aa": "12345",
        "estadovalidacion": "if(rfc_anon % 2 = 0, 'Valido', 'Invalido')",
    }
    return filings.withColumns(
        {
            name: F.expr(f"if(ejercicio < 2015, {name}, {expr})")
            for name, expr in overrides.items()
        }
    )


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_risk_model_meets_baselines_without_data_leakage(filings):
    result = models.predict_invalid_filings(filings)
    labelled_df = filings.where(
        "estadovalidacion in ('Valido', 'Invalido')"
    ).selectExpr("rfc_anon", "ejercicio", "int(estadovalidacion = 'Invalido') as label")
    history = labelled_df.where("ejercicio < 2015").toPandas()
    held_out = (
        labelled_df.where("ejercicio = 2015").join(result.scores, "rfc_anon").toPandas()
    )
    past_invalid_rate = held_out.rfc_anon.map(
        history.groupby("rfc_anon").label.mean()
    ).fillna(0)

    auc = area_under_roc(held_out.risk, held_out.label)
    assert result.area_under_roc == pytest.approx(auc, abs=1e-3)
    assert auc >= area_under_roc(past_invalid_rate, held_out.label) - 0.01
    baseline_mse = ((history.label.mean() - held_out.label) ** 2).mean()
    assert ((held_out.risk - held_out.label) ** 2).mean() < baseline_mse
    drifted_scores_df = models.predict_invalid_filings(
        inject_drift_from_2015(filings)
    ).scores
    assert to_sorted_tuples(drifted_scores_df) == to_sorted_tuples(result.scores)


def test_forecast_beats_last_income_baseline_without_data_leakage(filings):
    result = models.forecast_income(filings)
    actuals_df = filings.where("ejercicio = 2015 and it_aa > 0").join(
        result.forecasts, "rfc_anon"
    )
    log_errors = actuals_df.selectExpr(
        "ln(forecast / it_aa)", "ln(last_income / it_aa)"
    ).toPandas()
    expected_rmse = list((log_errors**2).mean() ** 0.5)
    assert [result.error, result.last_income_error] == pytest.approx(expected_rmse)
    assert result.error < result.last_income_error
    drifted_forecasts_df = models.forecast_income(
        inject_drift_from_2015(filings)
    ).forecasts
    assert to_sorted_tuples(drifted_forecasts_df) == to_sorted_tuples(result.forecasts)


def test_segment_inertia_is_close_to_best_kmeans_restart(filings):
    segments = models.segment_taxpayers(filings).toPandas()
    points = segments[["log_income", "deduction_ratio", "loss_share"]].to_numpy()
    points = points / points.std(axis=0)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_inertia(labels):
        return (
            (
                points
                - compute_centroids(labels)[np.unique(labels, return_inverse=True)[1]]
            )
            ** 2
        ).sum()

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = compute_centroids(labels)
        return compute_inertia(labels)

    assert set(segments.segment) == set(range(5))
    assert compute_inertia(segments.segment.to_numpy()) <= 1.25 * min(
        map(run_kmeans, range(15))
    )


@pytest.mark.parametrize("years", [14, 15])
def test_risk_model_separates_taxpayers_with_few_training_examples(spark, years):
    rows = [
        {"rfc_anon": taxpayer, "ejercicio": year, "estadovalidacion": status}
        for taxpayer, status in enumerate(["Valido", "Invalido"])
        for year in range(2015 - years, 2016)
    ]
    scores_df = models.predict_invalid_filings(create_df(spark, FILINGS, rows)).scores
    (_, valid_filer_risk), (_, invalid_filer_risk) = to_sorted_tuples(
        scores_df, "rfc_anon", "risk"
    )
    assert valid_filer_risk < 0.01 and invalid_filer_risk > 0.99


def test_model_queries_report_evaluation_metrics(spark, data_folder, capsys):
    analysis.predict_invalid_filings(spark, str(data_folder / "sf0.001"))
    analysis.forecast_income(spark, str(data_folder / "sf0.001"))
    assert re.search(
        r"ROC curve: 0\.\d+\n.*log error: \d\.\d+, against", capsys.readouterr().err
    )
