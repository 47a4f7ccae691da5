"""Tests that validation casts only the amounts its rules need to high-precision decimals."""

import re

from taxloom.operators import rules
from taxloom.operators.cleaning import pack_cells
from taxloom.operators.validation import validate_cells
from taxloom.schema import INCENTIVE_COLUMNS, RAW_FILINGS
from taxloom.sources.scratch import save
from tests.support import create_df, settings, to_sorted_tuples


def create_packed_rows(spark, rows):
    packed_df = pack_cells(create_df(spark, RAW_FILINGS, rows), "row_id")
    return save(packed_df.selectExpr("*", "2014 as expected_year"))


def test_only_cross_check_operands_are_always_cast_to_decimal(spark, capsys):
    with settings(spark, {"spark.sql.debug.maxToStringFields": 1_000}):
        validate_cells(create_packed_rows(spark, [{}])).explain("formatted")
    cast_columns = re.findall(
        r"] as decimal\(31,10\)\) AS (\w+_aa)#", capsys.readouterr().out
    )
    assert set(cast_columns) == {
        "it_aa",
        "td_aa",
        "upaptu_c_aa",
        *INCENTIVE_COLUMNS,
        "totes_c_aa",
    }


def test_detects_negative_amounts_in_any_number_format(spark):
    negative_cells = ["-5", " -.5 ", "-1e-10", "-02", " -1e25", "-" + "9" * 45]
    other_cells = ["5", "0", "-0", "-0.0", "5e-3", "-1e-12", "1e25", "-", "1-2", None]
    rows = [{"ptu_aa": cell} for cell in negative_cells + other_cells]
    validated_df = validate_cells(
        create_packed_rows(spark, rows), [rules.non_negative("ptu_aa")]
    )
    assert to_sorted_tuples(
        validated_df.selectExpr("explode(violations.sent)")
    ) == sorted(zip(negative_cells))


def test_rule_expected_value_can_reference_column_outside_its_condition(spark):
    rule = rules.Rule("LOW", "ptu_aa", "Too low.", "ptu_aa < 0", computed="occ_aa")
    packed_df = create_packed_rows(spark, [{"ptu_aa": "-1", "occ_aa": "7"}])
    validated_df = validate_cells(packed_df, [rule, rules.non_negative("occ_aa")])
    assert to_sorted_tuples(
        validated_df.selectExpr("inline(violations)"), "rule", "expected"
    ) == [(0, 7)]
