"""Start ``foreachBatch`` streaming queries and write their results to tables.

Spark can replay the last micro-batch after a restart, so every sink here is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxloom.schema import TableSpec
from taxloom.sources.catalog import Database
from taxloom.sources.scratch import Scratch, save

Sink = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Progress:
    """The checkpoint location (on shared storage) and trigger of a streaming query.

    By default the query processes all available data and stops. A trigger such as
    ``{"processingTime": "1 minute"}`` keeps it running. A query's tables are tied to its checkpoint.
    """

    folder: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )

    def start(
        self, stream: DataFrame, sink: Sink, output_mode: str = "append"
    ) -> StreamingQuery:
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(sink)
            .option("checkpointLocation", self.folder)
            .trigger(**self.trigger)
            .start()
        )

    def load_key(self, batch_id: int) -> str:
        return f"{self.folder}#{batch_id}"

    def files_of(self, spark: SparkSession, batch_id: int) -> list[str]:
        """Return a micro-batch's input paths from the file source log, since only it lists empty files."""
        entries = spark.read.json(
            f"{self.folder}/sources/0/{batch_id}{{,.compact}}",
            "path string, batchId bigint",
        )
        paths = entries.filter(F.col("batchId") == batch_id).select("path").collect()
        return sorted(unquote(row.path) for row in paths)


def make_upsert_sink(database: Database, spec: TableSpec) -> Sink:
    """Return a sink that upserts an aggregation's updated rows by natural key.

    Only the affected partitions are rewritten.
    """
    value_columns = [name for name in spec.columns if name not in spec.natural_key]

    def merge_updates(updates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        return (
            stored_df.withColumn("is_new", F.lit(False))
            .unionByName(updates_df.withColumn("is_new", F.lit(True)))
            .groupBy(*spec.natural_key)
            .agg(*[F.max_by(name, "is_new").alias(name) for name in value_columns])
        )

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        with Scratch(database.spark, "upsert"):
            updates_df = save(batch_df)
            database.revise(spec, updates_df, partial(merge_updates, updates_df))

    return upsert


def make_additive_sink(database: Database, spec: TableSpec) -> Sink:
    """Return a sink that adds each micro-batch's increments to the stored totals by natural key.

    The table's ``batch_id`` is updated atomically with the totals and is used to skip replayed
    batches. The first summed column is a count; groups whose count drops to zero are removed.
    """
    sum_columns = [
        name for name in spec.columns if name not in (*spec.natural_key, "batch_id")
    ]

    def apply_increments(increments_df: DataFrame, batch_id: int) -> None:
        stored_df = database.read(spec)
        if not stored_df.filter(F.col("batch_id") >= batch_id).isEmpty():
            return
        totals_df = (
            stored_df.drop("batch_id")
            .unionByName(increments_df)
            .groupBy(*spec.natural_key)
            .agg(*[F.sum(name).alias(name) for name in sum_columns])
            .filter(F.col(sum_columns[0]) != 0)
        )
        database.replace(spec, totals_df.withColumn("batch_id", F.lit(batch_id)))

    return apply_increments
