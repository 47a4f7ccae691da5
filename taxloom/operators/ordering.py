"""Distributed row numbers and running totals over groups of any size.

A standard window function processes each group in a single task. Here the rows are split into
range partitions (slices) of about equal size, and each slice only needs an offset aggregated from
the preceding ones. Range boundaries are sampled, so slices are materialized before being counted.
"""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxloom.operators.joins import broadcast_if_small
from taxloom.sources.scratch import save

Order = Sequence[Column | str]

SLICE_COLUMN = "_slice"
SLOT_COLUMN = "_slot"
_GROUP_COLUMN = "_group"


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ``order_by`` order, starting at ``after`` + 1."""
    sliced_df = save(sort_into_slices(df, order_by))
    position, _ = compute_global_position(sliced_df)
    return sliced_df.withColumn(output_col, position + after).drop(
        SLICE_COLUMN, SLOT_COLUMN
    )


def get_max_id(*id_dfs: DataFrame) -> int:
    """Return the maximum id across single-column DataFrames, or 0 if all are empty."""
    ids = reduce(DataFrame.union, id_dfs).toDF("id")
    return ids.agg(F.zeroifnull(F.max("id"))).first()[0]


def number_in_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``, plus ``group_size``."""
    sliced_df = save(sort_into_slices(df, [*group_cols, *order_by]))
    return with_group_position(sliced_df, group_cols, output_col).drop(
        SLICE_COLUMN, SLOT_COLUMN
    )


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, value_cols: Sequence[str]
) -> DataFrame:
    """For each value column ``c``, add its cumulative sum ``running_c`` and group total ``all_c``.

    Rows that tie on ``order_by`` land in the same slice, so pre-aggregate them if ties are common.
    """
    partition_exprs = {
        SLICE_COLUMN: F.spark_partition_id(),
        _GROUP_COLUMN: F.struct(*group_cols) if group_cols else F.lit(0),
    }
    sliced_df = save(
        df.repartitionByRange(*group_cols, *order_by).withColumns(partition_exprs)
    )
    slice_sums = sliced_df.groupBy(_GROUP_COLUMN, SLICE_COLUMN).agg(
        *[F.sum(c).alias(c) for c in value_cols]
    )
    offsets = slice_sums.select(
        _GROUP_COLUMN,
        SLICE_COLUMN,
        *[_sum_over_preceding_slices(c).alias(f"running_{c}") for c in value_cols],
        *[
            F.sum(c).over(Window.partitionBy(_GROUP_COLUMN)).alias(f"all_{c}")
            for c in value_cols
        ],
    )
    slice_window = Window.partitionBy(_GROUP_COLUMN, SLICE_COLUMN).orderBy(*order_by)
    return (
        sliced_df.join(broadcast_if_small(save(offsets)), [_GROUP_COLUMN, SLICE_COLUMN])
        .withColumns(
            {
                f"running_{c}": F.col(f"running_{c}") + F.sum(c).over(slice_window)
                for c in value_cols
            }
        )
        .drop(_GROUP_COLUMN, SLICE_COLUMN)
    )


def sort_into_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort rows, adding a partition id (slice) and an increasing id (slot).

    Intended for callers that add columns before materializing the result. Slice ids start at 0, and
    slots are consecutive within a slice. Do not filter rows between this step and computing
    positions from the materialized result.
    """
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                SLOT_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )


def is_first_in_slice() -> Column:
    """Return whether a row is the first in its slice.

    ``monotonically_increasing_id`` stores the row's index within its partition in the low 33 bits.
    """
    return F.col(SLOT_COLUMN) % 2**33 == 0


def compute_global_position(sliced_df: DataFrame) -> tuple[Column, int]:
    """Return the 1-based global row number column and the row count for materialized slices.

    Collects one row per slice to the driver.
    """
    offsets, row_count = {}, 0
    for slice_id, size, first_slot in sorted(
        _compute_slice_extents(sliced_df, SLICE_COLUMN).collect()
    ):
        offsets[slice_id] = row_count + 1 - first_slot
        row_count += size
    offsets_json = json.dumps(
        [offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)]
    )
    return (
        F.col(SLOT_COLUMN)
        + F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), SLICE_COLUMN),
        row_count,
    )


def with_group_position(
    sliced_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the row number within each group as ``output_col``, plus ``group_size``.

    The slices must be materialized, with ``group_cols`` as the leading sort keys.
    """
    with_group_df = sliced_df.withColumn(_GROUP_COLUMN, F.struct(*group_cols))
    offsets = _compute_slice_extents(with_group_df, _GROUP_COLUMN, SLICE_COLUMN).select(
        _GROUP_COLUMN,
        SLICE_COLUMN,
        (_sum_over_preceding_slices("size") + 1 - F.col("first_slot")).alias(
            output_col
        ),
        F.sum("size").over(Window.partitionBy(_GROUP_COLUMN)).alias("group_size"),
    )
    return (
        with_group_df.join(
            broadcast_if_small(save(offsets)), [_GROUP_COLUMN, SLICE_COLUMN]
        )
        .withColumn(output_col, F.col(output_col) + F.col(SLOT_COLUMN))
        .drop(_GROUP_COLUMN)
    )


def _compute_slice_extents(sliced_df: DataFrame, *group_cols: str) -> DataFrame:
    return sliced_df.groupBy(*group_cols).agg(
        F.count("*").alias("size"), F.min(SLOT_COLUMN).alias("first_slot")
    )


def _sum_over_preceding_slices(column: str) -> Column:
    return F.sum(column).over(
        Window.partitionBy(_GROUP_COLUMN).orderBy(SLICE_COLUMN)
    ) - F.col(column)
