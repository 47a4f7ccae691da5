"""Detect and nullify the columns that are unused within a chunk of a delivery.

Senders fill form fields that do not apply with zeros. An amount column with no non-zero value in
an entire chunk of a delivery is therefore treated as undeclared in that chunk. Chunks are defined
by row count, so the result does not depend on file or partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxloom.functions.numbers import is_non_zero, build_bitmask
from taxloom.functions.sql_text import string_array_column
from taxloom.operators import ordering
from taxloom.operators.cleaning import parse_cells, with_normalized_numbers
from taxloom.operators.joins import broadcast_if_small
from taxloom.operators.rules import Rule
from taxloom.operators.validation import validate_rows, is_valid
from taxloom.schema import AMOUNT_COLUMNS, KEY_COLUMNS
from taxloom.sources.scratch import save

CHUNK_ROWS = 100_000
LOAD_ORDER = ("delivery_id", "row_id")

_CHUNK_KEY = ["delivery_id", "chunk_id"]
_MASK_BITS = 64


def number_source_rows(df: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Assign each row a chunk id and sequence numbers within its delivery and the whole load."""
    sorted_df = save(ordering.sort_into_slices(df.select(*LOAD_ORDER), LOAD_ORDER))
    position, _ = ordering.compute_global_position(sorted_df)
    return with_chunks(sorted_df, chunk_rows).select(
        "row_id", "delivery_id", "row_seq", "chunk_id", position.alias("load_seq")
    )


def with_chunks(sorted_df: DataFrame, chunk_rows: int) -> DataFrame:
    """Add ``row_seq`` and ``chunk_id`` to materialized slices sorted in load order."""
    numbered_df = ordering.with_group_position(sorted_df, ["delivery_id"], "row_seq")
    return numbered_df.withColumn(
        "chunk_id", F.expr(f"(row_seq - 1) div {chunk_rows:d}")
    )


def nullify_unused_amounts(parsed_df: DataFrame) -> DataFrame:
    """Set amounts to null in the chunks where they are unused.

    ``parsed_df`` must have a ``chunk_id`` column and is scanned twice.
    """
    # One aggregate per amount supports codegen; a lambda over the array would be interpreted.
    used_mask_sql = " | ".join(
        f"bit_or(if({is_non_zero(f'get(amounts, {index})')}, {1 << index}L, 0L))"
        for index in range(len(AMOUNT_COLUMNS))
    )
    used_masks = save(
        parsed_df.groupBy(_CHUNK_KEY).agg(F.expr(used_mask_sql).alias("used"))
    )
    declared_amounts = F.expr(
        "transform(amounts, (amount, i) -> if(bit_get(used, i) = 1, amount, null))"
    )
    return parsed_df.join(broadcast_if_small(used_masks), _CHUNK_KEY).withColumn(
        "amounts", declared_amounts
    )


def measure_nullification_effects(
    packed_df: DataFrame, rules: Sequence[Rule], chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Report per delivery how nullifying unused amounts affects the validation of packed rows.

    Counts the zeros that become null, the violations that are suppressed, and the rows that become
    valid as a result.
    """
    sorted_df = save(ordering.sort_into_slices(packed_df, LOAD_ORDER))
    parsed_df = parse_cells(with_chunks(sorted_df, chunk_rows))
    non_null_count = F.size(F.array_compact("amounts"))
    baseline_df = validate_rows(parsed_df, rules).withColumns(
        {"broken": F.col("violations.rule"), "filled": non_null_count}
    )
    nullified_df = validate_rows(
        nullify_unused_amounts(baseline_df.drop("violations")), rules
    )
    return nullified_df.groupBy("delivery_id").agg(
        F.count("*").alias("rows_read"),
        F.sum(F.col("filled") - non_null_count).alias("zeros_blanked"),
        F.sum(F.size(F.array_except("broken", "violations.rule"))).alias(
            "violations_withdrawn"
        ),
        F.count_if((F.size("broken") > 0) & is_valid()).alias("rows_turned_valid"),
    )


def find_unused_columns(
    raw_df: DataFrame,
    columns: Sequence[str],
    protected_columns: Sequence[str] = KEY_COLUMNS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """List the unused columns of each chunk.

    The ``reason`` is ``empty`` if a column has no values, or ``zero`` if it has only zeros and
    non-numeric values. A protected column is listed only if it is empty.
    """
    chunk_masks = (
        _sort_into_chunks(_build_row_masks(raw_df, columns, *LOAD_ORDER), chunk_rows)
        .groupBy(_CHUNK_KEY)
        .agg(*_aggregate_masks(columns), F.count("*").alias("chunk_rows"))
    )
    return _decode_masks(chunk_masks, columns, protected_columns).select(
        *_CHUNK_KEY, "column_name", "reason", "chunk_rows"
    )


def drop_unused_columns(
    raw_df: DataFrame,
    columns: Sequence[str],
    protected_columns: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Drop any of ``columns`` that are unused across all rows, not just within a chunk."""
    masks = _build_row_masks(raw_df, columns).agg(*_aggregate_masks(columns))
    unused_df = _decode_masks(masks, columns, protected_columns).select("column_name")
    return raw_df.drop(*[row.column_name for row in unused_df.collect()])


def _sort_into_chunks(df: DataFrame, chunk_rows: int) -> DataFrame:
    """Sort rows into load order and assign chunk ids.

    The input is materialized first so that sampling for the sort does not recompute it.
    """
    return with_chunks(
        save(ordering.sort_into_slices(save(df), LOAD_ORDER)), chunk_rows
    )


def _build_row_masks(
    raw_df: DataFrame, columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Encode each row's ``filled`` and ``non_zero`` cells as bitmask arrays, 64 columns a mask."""

    def build_mask_array(array_column: str, condition: str) -> Column:
        slices = [
            f"slice({array_column}, {offset + 1}, {_MASK_BITS})"
            for offset in _mask_offsets(columns)
        ]
        return F.array(
            *[F.expr(build_bitmask(slice_sql, condition)) for slice_sql in slices]
        )

    packed_df = raw_df.select(*passthrough_columns, F.array(*columns).alias("cells"))
    return with_normalized_numbers(packed_df, "cells", len(columns), "numbers").select(
        *passthrough_columns,
        build_mask_array("cells", "cell != ''").alias("filled"),
        build_mask_array("numbers", is_non_zero("cell")).alias("non_zero"),
    )


def _aggregate_masks(columns: Sequence[str]) -> list[Column]:
    word_indices = range(len(_mask_offsets(columns)))
    return [
        F.array(*[F.bit_or(F.get(mask_column, index)) for index in word_indices]).alias(
            mask_column
        )
        for mask_column in ("filled", "non_zero")
    ]


def _decode_masks(
    masks: DataFrame, columns: Sequence[str], protected_columns: Sequence[str]
) -> DataFrame:
    def is_bit_unset(mask_column: str) -> Column:
        word = f"get({mask_column}, int(place div {_MASK_BITS}))"
        return F.expr(f"bit_get({word}, place % {_MASK_BITS}) = 0")

    only_zeros = is_bit_unset("non_zero") & ~F.col("column_name").isin(
        *protected_columns
    )
    return (
        masks.select(
            "*",
            F.posexplode(string_array_column(columns)).alias("place", "column_name"),
        )
        .withColumn(
            "reason", F.when(is_bit_unset("filled"), "empty").when(only_zeros, "zero")
        )
        .filter(F.col("reason").isNotNull())
    )


def _mask_offsets(columns: Sequence[str]) -> range:
    return range(0, len(columns), _MASK_BITS)
