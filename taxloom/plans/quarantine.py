"""Separate the rows that staging would reject from those that it can store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.operators.cleaning import (
    pack_cells,
    parse_cells,
    first_rejection_reason,
    snapshot,
    unpack_cells,
)
from taxloom.schema import CELL_COLUMNS


def quarantine_rows(cells: DataFrame, output_dir: str) -> DataFrame:
    """Write rows to a new directory, partitioned as ``verdict=quarantined`` or ``verdict=storable``.

    A single write produces both partitions, so no row is lost or duplicated. Returns each
    quarantined row with its first invalid ``column_name``, the ``reason`` and a ``snapshot`` for
    repair.
    """
    extra_cols = [name for name in cells.columns if name.lower() not in CELL_COLUMNS]
    classified_df = (
        parse_cells(pack_cells(cells, *extra_cols))
        .withColumn("refusal", first_rejection_reason())
        .select(
            *[f"`{name}`" for name in extra_cols],
            *unpack_cells(),
            "refusal.*",
            snapshot().alias("snapshot"),
            F.when(F.col("storable"), "storable")
            .otherwise("quarantined")
            .alias("verdict"),
        )
    )
    classified_df.write.partitionBy("verdict").parquet(output_dir)
    written_df = cells.sparkSession.read.schema(classified_df.schema).parquet(
        output_dir
    )
    return written_df.filter("verdict = 'quarantined'").drop("verdict")
