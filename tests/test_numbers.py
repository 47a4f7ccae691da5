from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from taxloom.functions import numbers
from taxloom.operators.chunks import drop_unused_columns, find_unused_columns
from taxloom.operators.cleaning import conform_to_schema, conform_cells
from taxloom.schema import FILINGS, RAW_FILINGS, RUNS
from tests import awkward_tables as awkward
from tests.row_by_row import fits_amount, parse_decimal, round_half_up, to_valid_key
from tests.support import create_df, settings, to_sorted_tuples

KNOWN_CELLS = [
    *awkward.MALFORMED_CELLS,
    *awkward.ZERO_CELLS,
    *awkward.NUMERIC_CELLS,
    *awkward.BOUNDARY_CELLS,
    *awkward.OVERFLOW_CELLS,
    *awkward.TAXPAYER_CELLS,
    *awkward.YEAR_CELLS,
    *[
        "5\n",
        "0.00004999999999",
        "0.00000000005",
        "-9223372036854775808",
        "0" * 60 + "1",
    ],
]
ANY_CELL = st.one_of(
    st.text("019.+-, ", max_size=8),
    st.from_regex(
        r" ?[+-]?[0-9]{0,19}\.?[0-9]{0,13}([eE][+-]?[0-9]{1,2})? ?", fullmatch=True
    ),
)


def assert_parsing_matches_reference(spark, cells):
    rows = [{"rfc_anon": cell, "ejercicio": cell, "td_aa": cell} for cell in cells]
    typed_df = conform_cells(create_df(spark, RAW_FILINGS, rows).repartition(2))
    columns = [
        "row_id",
        "rfc_anon",
        "ejercicio",
        "td_aa",
        "junk_cells",
        "overflow_cells",
    ]
    for cell, (_, *actual) in zip(
        cells, to_sorted_tuples(typed_df, *columns), strict=True
    ):
        value = parse_decimal(cell)
        assert actual == [
            to_valid_key(value, 63),
            to_valid_key(value, 31),
            round_half_up(value, 4) if fits_amount(value) else None,
            value is None and bool((cell or "").strip(" ")),
            not fits_amount(value),
        ], cell


@pytest.mark.parametrize(
    "mode",
    [
        {},
        {"spark.sql.ansi.enabled": "false"},
        {
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        },
    ],
    ids=["default", "not ansi", "interpreted"],
)
def test_parsing_matches_reference_for_known_inputs(spark, mode):
    with settings(spark, mode):
        assert_parsing_matches_reference(spark, KNOWN_CELLS)
        cells_df = spark.createDataFrame(pa.table({"cell": KNOWN_CELLS}))
        non_zero_flags = cells_df.selectExpr(
            numbers.is_non_zero(numbers.normalize_number("cell"))
        ).collect()
        assert [bool(row[0]) for row in non_zero_flags] == [
            bool(parse_decimal(cell)) for cell in KNOWN_CELLS
        ]


@hypothesis_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(cells=st.lists(ANY_CELL, min_size=60, max_size=90))
def test_parsing_matches_reference_for_generated_inputs(spark, cells):
    assert_parsing_matches_reference(spark, cells)


def test_extreme_exponents_do_not_fail_or_hang(spark):
    cells = ["1e99999999999", "-1e999999", "1e-99999999999", "0e99999999999"]
    typed_df = conform_cells(
        create_df(spark, RAW_FILINGS, [{"it_aa": cell} for cell in cells])
    )
    assert to_sorted_tuples(typed_df, "row_id", "it_aa", "overflow_cells") == [
        (1, None, 1),
        (2, None, 1),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_input_columns_are_case_insensitive_and_optional(spark):
    raw_df = spark.sql(
        "SELECT 1L AS row_id, '7' AS RFC_ANON, 2.5 AS It_Aa, 'x' AS ` td_aa`"
    )
    actual = to_sorted_tuples(
        conform_cells(raw_df), "rfc_anon", "ejercicio", "it_aa", "td_aa", "junk_cells"
    )
    assert actual == [(7, None, Decimal("2.5"), None, 0)]


def test_missing_columns_get_default_values(spark):
    filing = conform_to_schema(
        spark.sql("SELECT 1 AS RFC_ANON, 'x' AS unknown"), FILINGS
    ).first()
    assert list(filing.asDict()) == list(FILINGS.columns)
    assert (filing.rfc_anon, filing.it_aa, filing.estadovalidacion) == (
        1,
        None,
        "Pendiente",
    )
    assert filing.fechacarga is not None
    run = conform_to_schema(
        spark.sql("SELECT null AS registrosinvalidos"), RUNS
    ).first()
    assert (run.registrosprocesados, run.registrosinvalidos) == (0, None)


def test_detects_unused_columns_per_chunk_and_overall(spark):
    incomes = [None, "", "0", "junk", "0", "5", "0.0"]
    rows = [
        {"delivery_id": 1, "rfc_anon": "0", "it_aa": cell, "td_aa": "0"}
        for cell in incomes
    ]
    raw_df = create_df(spark, RAW_FILINGS, rows)
    assert to_sorted_tuples(
        find_unused_columns(raw_df, ["rfc_anon", "it_aa"], chunk_rows=2)
    ) == [
        (1, 0, "it_aa", "empty", 2),
        (1, 1, "it_aa", "zero", 2),
        (1, 3, "it_aa", "zero", 1),
    ]
    columns = ["rfc_anon", "ejercicio", "it_aa", "td_aa"]
    assert drop_unused_columns(raw_df.select(columns), columns).columns == [
        "rfc_anon",
        "it_aa",
    ]


def test_drop_unused_columns_supports_wide_schemas(spark):
    wide_df = spark.range(1).selectExpr(
        *[f"'{int(i % 65 == 0)}' as c{i}" for i in range(140)]
    )
    assert drop_unused_columns(wide_df, wide_df.columns).columns == [
        "c0",
        "c65",
        "c130",
    ]
