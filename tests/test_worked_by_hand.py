"""Tests for reports and analytics on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest

from taxloom.queries import analysis, intake, reporting, warehouse
from taxloom.schema import (
    DELIVERIES,
    DIM_QUALITY,
    DIM_TAXPAYER,
    DIM_YEAR,
    ERRORS,
    FACTS,
    FILINGS,
    RAW_FILINGS,
    RUNS,
)
from tests.awkward_tables import write_tables
from tests.support import to_sorted_tuples


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


STAR_SCHEMA_TABLES = {
    DIM_TAXPAYER: table("rfc_anon", (11,), (12,), (13,)),
    DIM_YEAR: table("ejercicio", (2013,), (2015,)),
    DIM_QUALITY: table(
        "estado_validacion codigo_error_principal",
        ("Valido", "NINGUNO"),
        ("Invalido", "OTRO"),
    ),
    FACTS: table(
        "contribuyente_key tiempo_key calidad_key it_aa isreje_c_aa estec_aa escine_aa",
        (1, 1, 1, 100, 10, 6, None),
        (2, 1, 2, 400, None, 9, 5),
        (1, 2, 1, 200, 50, -1, 0),
        (3, 2, 1, 0, 1, None, 2),
        (3, 99, 1, 999, 9, 9, 9),
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, tables: query(spark, str(write_tables(tmp_path, tables)))


def test_income_deciles(run):
    assert to_sorted_tuples(run(analysis.income_deciles, STAR_SCHEMA_TABLES)) == [
        (2013, 1, 1, 100, 100, 100, 10, 0.1),
        (2013, 6, 1, 400, 400, 400, 0, 0.0),
        (2015, 1, 1, 200, 200, 200, 50, 0.25),
    ]


def test_cohort_retention(run):
    assert to_sorted_tuples(run(analysis.cohort_retention, STAR_SCHEMA_TABLES)) == [
        (2013, 2013, 2, 2, 1.0),
        (2013, 2015, 2, 1, 0.5),
        (2015, 2015, 1, 1, 1.0),
    ]


def test_warehouse_cube(run):
    assert to_sorted_tuples(
        run(reporting.warehouse_cube, STAR_SCHEMA_TABLES).drop(
            "tax_due", "tax_in_favour"
        )
    ) == [
        ("code", None, "NINGUNO", 3, 2, 300, 61),
        ("code", None, "OTRO", 1, 1, 400, None),
        ("total", None, None, 4, 3, 700, 61),
        ("year", 2013, None, 2, 2, 500, 10),
        ("year", 2015, None, 2, 2, 200, 51),
        ("year_code", 2013, "NINGUNO", 1, 1, 100, 10),
        ("year_code", 2013, "OTRO", 1, 1, 400, None),
        ("year_code", 2015, "NINGUNO", 2, 2, 200, 51),
    ]


def test_incentive_usage(run):
    assert to_sorted_tuples(run(reporting.incentive_usage, STAR_SCHEMA_TABLES)) == [
        (2013, "escine_aa", 1, 5, 5, 0.25),
        (2013, "estec_aa", 2, 15, 9, 0.75),
        (2015, "escine_aa", 1, 2, 2, 1.0),
    ]


def test_warehouse_staging_diff(run):
    filings = table(
        "rfc_anon ejercicio it_aa isreje_c_aa estec_aa escine_aa",
        (11, 2013, 100, 10, 6, None),
        (12, 2013, 400, 0, 9, 5),
        (13, 2013, 7, None, None, None),
    )
    assert to_sorted_tuples(
        run(warehouse.warehouse_staging_diff, STAR_SCHEMA_TABLES | {FILINGS: filings})
    ) == [
        (2013, 1, 0, 1, 1, 7),
        (2015, 0, 2, 0, 0, -200),
    ]


TWO_TAXPAYER_HISTORY = {
    FILINGS: table(
        "rfc_anon ejercicio it_aa upaptu_c_aa",
        (1, 2012, 200, 5),
        (1, 2013, 150, -5),
        (1, 2015, None, None),
        (2, 2012, 0, None),
        (2, 2013, "-0.03", -1),
    )
}


def test_taxpayer_year_over_year(run):
    changes_df = run(analysis.taxpayer_year_over_year, TWO_TAXPAYER_HISTORY).drop(
        "income"
    )
    assert to_sorted_tuples(changes_df) == [
        (1, 2013, 200, -0.25, True),
        (2, 2013, 0, None, False),
    ]


def test_first_digit_audit(run):
    digits_df = run(analysis.first_digit_audit, TWO_TAXPAYER_HISTORY)
    assert digits_df.count() == 2 * 9
    assert to_sorted_tuples(digits_df.filter("observed > 0")) == [
        (2012, "it_aa", 2, 1, 1.0, pytest.approx(math.log10(3 / 2))),
        (2013, "it_aa", 1, 1, 0.5, pytest.approx(math.log10(2))),
        (2013, "it_aa", 3, 1, 0.5, pytest.approx(math.log10(4 / 3))),
    ]


def test_amount_profile(run):
    profile_df = run(analysis.amount_profile, TWO_TAXPAYER_HISTORY)
    assert profile_df.count() == 3 * 36
    assert to_sorted_tuples(
        profile_df.filter("column_name = 'upaptu_c_aa'").drop("column_name")
    ) == [
        (2012, 1, 0, 0, 1, 5, 5, 5),
        (2013, 0, 0, 2, 0, -5, -1, -6),
        (2015, 1, 0, 0, 0, None, None, None),
    ]


def test_error_cooccurrence(run):
    error_rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, "c"),
        (None, "b"),
        (4, None),
    ]
    tables = {ERRORS: table("id_declaracion_fk nombrecampo", *error_rows)}
    assert to_sorted_tuples(run(reporting.error_cooccurrence, tables)) == [
        ("a", "b", 1, 2, 1, 1.5)
    ]


def test_error_rate_trend(run):
    runs = table(
        "fechahorainicio estadogeneral registrosprocesados registrosinvalidos",
        (datetime(2015, 12, 1), "Completado", 8, 2),
        (datetime(2015, 12, 31, 23), "Fallido", None, None),
        (datetime(2016, 1, 9), "Iniciado", 4, 3),
        (datetime(2016, 3, 1), None, 2, 1),
        (None, "Fallido", 9, 9),
    )
    assert to_sorted_tuples(run(reporting.error_rate_trend, {RUNS: runs})) == [
        (date(2015, 12, 1), 2, 1, 8, 2, 0.25, None),
        (date(2016, 1, 1), 1, 1, 4, 3, 0.75, 0.5),
        (date(2016, 3, 1), 1, 0, 2, 1, 0.5, None),
    ]


def test_run_ledger_reconciliation(run):
    runs = table(
        "fechahorainicio fechahorafin totalregistrosarchivo registrosprocesados"
        " registrosvalidoscargados registrosinvalidos",
        (datetime(2016, 1, 1), datetime(2016, 1, 1, 0, 1, 30), 5, 5, 4, 1),
        (datetime(2016, 1, 1), None, 5, 5, 5, 0),
        (None, None, None, 0, 0, 0),
    )
    errors = table(
        "logid_fk id_declaracion_fk", (1, 7), (1, 7), (1, None), (2, 8), (9, 8)
    )
    assert to_sorted_tuples(
        run(reporting.run_ledger_reconciliation, {RUNS: runs, ERRORS: errors})
    ) == [
        (1, 3, 1, 1, 90.0, True),
        (2, 1, 0, 1, None, False),
        (3, 0, 0, 0, None, False),
    ]


def test_nullification_effects(run):
    raw_rows = table(
        "delivery_id rfc_anon ejercicio estec_aa totes_c_aa",
        (1, "1", "2014", "5", "0"),
        (1, "2", "2014", "-5", "0.0"),
        (2, "3", "2014", "5", "0"),
        (2, "4", "2014", "5", "5"),
    )
    deliveries = table("file_path expected_year", ("a", 2014), ("b", 2014))
    effects_df = run(
        intake.blanking_effects, {RAW_FILINGS: raw_rows, DELIVERIES: deliveries}
    )
    assert to_sorted_tuples(effects_df) == [(1, 2, 2, 2, 1), (2, 2, 0, 0, 0)]
