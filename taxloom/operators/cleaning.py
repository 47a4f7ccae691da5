"""Parse raw string cells into rows that are ready for validation and storage.

The 36 amounts are packed into one array column during processing, so a single expression handles
all of them. This keeps query plans small and generated methods short enough for the JVM to compile.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxloom.functions import numbers
from taxloom.functions.amounts import amount_name
from taxloom.functions.sql_text import quoted_array
from taxloom.schema import (
    AMOUNT_TYPE,
    AMOUNT_COLUMNS,
    CELL_COLUMNS,
    FILINGS,
    KEY_TYPES,
    KEY_COLUMNS,
    TableSpec,
)

# SQL map from column name to raw cell value for a packed row.
CELLS_BY_NAME = (
    f"map_from_arrays({quoted_array(CELL_COLUMNS)}, key_cells || amount_cells)"
)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lowercase the column names without trimming whitespace."""
    return df.toDF(*[name.lower() for name in df.columns])


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    present = {name.lower() for name in df.columns}
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast columns to match a table's schema; missing ones get their default or null."""
    source_exprs = {
        **spec.defaults,
        **{name.lower(): f"`{name}`" for name in df.columns},
    }
    return df.selectExpr(
        *[
            f"cast({source_exprs.get(name, 'null')} as {sql_type}) as {name}"
            for name, sql_type in spec.columns.items()
        ]
    )


def pack_cells(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` and pack the raw cells into ``key_cells`` and ``amount_cells``.

    Column names are matched case-insensitively, and missing columns yield null cells.
    """
    source_exprs = {name.lower(): f"`{name}`" for name in df.columns}

    def build_array_sql(names: Sequence[str]) -> str:
        cells = [f"string({source_exprs.get(name, 'null')})" for name in names]
        return f"array({', '.join(cells)})"

    return df.selectExpr(
        *[f"`{name}`" for name in passthrough_columns],
        f"{build_array_sql(KEY_COLUMNS)} as key_cells",
        f"{build_array_sql(AMOUNT_COLUMNS)} as amount_cells",
    )


def unpack_cells() -> list[Column]:
    """Return the 38 raw cells of a packed row as separate columns."""
    key_exprs = [f"{key_cell(key)} as {key}" for key in KEY_COLUMNS]
    amount_exprs = [
        f"get(amount_cells, {index}) as {name}"
        for index, name in enumerate(AMOUNT_COLUMNS)
    ]
    return [F.expr(expr) for expr in key_exprs + amount_exprs]


def parse_cells(packed_df: DataFrame) -> DataFrame:
    """Add the two parsed keys, ``amounts`` as normalized strings, and the ``storable`` flag."""
    key_exprs = [
        f"{numbers.parse_integer_key(key_cell(key), KEY_TYPES[key])} as {key}"
        for key in KEY_COLUMNS
    ]
    no_overflow = f"plain or not exists(amount_cells, cell -> {numbers.overflows_amount_type('cell')})"
    return (
        with_normalized_numbers(
            packed_df, "amount_cells", len(AMOUNT_COLUMNS), "amounts"
        )
        .selectExpr("*", *key_exprs)
        .selectExpr(
            "*",
            f"rfc_anon is not null and ejercicio is not null and ({no_overflow}) as storable",
        )
    )


def key_cell(key: str) -> str:
    """Return the SQL expression for the raw value of a key column in a packed row."""
    return f"get(key_cells, {KEY_COLUMNS.index(key)})"


def with_normalized_numbers(
    df: DataFrame, input_column: str, cell_count: int, output_column: str
) -> DataFrame:
    """Normalize an array of ``cell_count`` cells into numeric strings in ``output_column``.

    Also adds ``plain``, which is true if the cells needed no normalization.
    """
    normalized_sql = (
        f"transform({input_column}, cell -> {numbers.normalize_number('cell')})"
    )
    flagged_df = df.selectExpr(
        "*", f"{numbers.all_plain_numbers(input_column, cell_count)} as plain"
    )
    return flagged_df.selectExpr(
        "*", f"if(plain, {input_column}, {normalized_sql}) as {output_column}"
    )


def unpack_amounts(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` and one typed column per amount, null on overflow."""
    typed_amounts = (
        F.col("amounts").try_cast(f"array<{AMOUNT_TYPE}>").alias("stored_amounts")
    )
    return parsed_df.select(*passthrough_columns, typed_amounts).selectExpr(
        *passthrough_columns,
        *[
            f"get(stored_amounts, {index}) as {name}"
            for index, name in enumerate(AMOUNT_COLUMNS)
        ],
    )


def parse_keys(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` and the two keys, each null unless it is an in-range integer."""
    keys_sql = ", ".join(
        f"{numbers.parse_integer_key(key, KEY_TYPES[key])} as {key}"
        for key in KEY_COLUMNS
    )
    # The generator stops Spark from inlining the parsing into every downstream predicate.
    return raw_df.selectExpr(*passthrough_columns, f"inline(array(struct({keys_sql})))")


def first_rejection_reason() -> Column:
    """Return the first ``column_name`` that makes a parsed row unstorable, and the ``reason``."""

    def build_rejection(column_name: Column, reason: Column) -> Column:
        return F.struct(column_name.alias("column_name"), reason.alias("reason"))

    key_rejections = []
    for key in KEY_COLUMNS:
        reason = F.expr(f"""case
            when not {numbers.is_whole(numbers.parse_decimal(key_cell(key)))} then 'fractional_key'
            when {numbers.is_number(key_cell(key))} then 'key_out_of_range'
            else 'missing_key'
        end""")
        key_rejections.append(
            F.when(F.col(key).isNull(), build_rejection(F.lit(key), reason))
        )

    overflow_flags = (
        f"transform(amount_cells, cell -> {numbers.overflows_amount_type('cell')})"
    )
    overflow_column = amount_name(
        F.expr(f"int(array_position({overflow_flags}, true)) - 1")
    )
    return F.when(
        ~F.col("storable"),
        F.coalesce(
            *key_rejections, build_rejection(overflow_column, F.lit("amount_overflow"))
        ),
    )


def snapshot() -> Column:
    """Serialize the non-null raw cells of an unstorable row as a JSON object; null if storable."""
    non_null_cells = f"map_filter({CELLS_BY_NAME}, (name, cell) -> cell is not null)"
    return F.expr(f"if(storable, null, to_json({non_null_cells}))")


def conform_cells(raw_df: DataFrame) -> DataFrame:
    """Cast every row to a pending filing and count its non-numeric and overflowing amounts."""
    error_conditions = {
        "junk_cells": numbers.is_non_numeric("cell"),
        "overflow_cells": numbers.overflows_amount_type("cell"),
    }
    counted_df = parse_cells(pack_cells(raw_df, "row_id")).withColumns(
        {
            name: F.expr(
                f"if(plain, 0, size(filter(amount_cells, cell -> {condition})))"
            )
            for name, condition in error_conditions.items()
        }
    )
    status_expr = f"{FILINGS.defaults['estadovalidacion']} as estadovalidacion"
    typed_df = unpack_amounts(counted_df, "row_id", *KEY_COLUMNS, *error_conditions)
    return typed_df.selectExpr("row_id", *CELL_COLUMNS, *error_conditions, status_expr)
