"""Replay stored rows or files into a stream in batches, for backfills or test runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxloom.sources import files
from taxloom.sources.csv_archive import restore_csv_files
from taxloom.sources.scratch import Scratch
from taxloom.streaming.batches import Progress

NUM_BATCHES = 3


@dataclass(frozen=True)
class _PendingFile:
    instalment: int
    source: str
    destination: str


class Replay:
    """Stages files and moves them into streaming input directories one batch at a time."""

    def __init__(self, spark: SparkSession, num_batches: int = NUM_BATCHES):
        self._spark = spark
        self._instalments = num_batches
        self._folder = Scratch(spark, "replay").path
        self._arrivals: list[_PendingFile] = []
        self.progress = Progress(f"{self._folder}/progress")

    def scattered(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Return a stream of the rows, hash-partitioned into batches by ``key``."""
        return self._stream(name, df, F.pmod(F.hash(key), F.lit(self._instalments)))

    def in_order(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Return a stream of the rows, range-partitioned into batches by ascending ``key``."""
        quantiles = [i / self._instalments for i in range(1, self._instalments)]
        boundaries = df.agg(F.percentile_approx(key, quantiles, 100)).first()[0] or []
        above_boundary = [
            (F.col(key) > boundary).cast("int") for boundary in boundaries
        ]
        return self._stream(name, df, sum(above_boundary, F.lit(0)))

    def csv_inbox(self, csv_files: DataFrame, csv_lines: DataFrame) -> str:
        """Return an input directory that will receive whole archived CSV files by ascending id."""
        staging_dir, _ = self._folders("files")
        restored_files = restore_csv_files(csv_files, csv_lines, staging_dir)
        return self.inbox_for(staging_dir, [file.path for file in restored_files])

    def inbox_for(self, staging_dir: str, paths: Sequence[str]) -> str:
        """Return an input directory that will receive ``paths`` from ``staging_dir``, in order."""
        _, input_dir = self._folders("files")
        for i, path in enumerate(paths):
            batch_index = i * self._instalments // len(paths)
            self._arrivals.append(
                _PendingFile(
                    batch_index, path, input_dir + path.removeprefix(staging_dir)
                )
            )
        return input_dir

    def deliver(self, batch_index: int) -> None:
        for pending in self._arrivals:
            if pending.instalment == batch_index and files.exists(
                self._spark, pending.source
            ):
                files.move(self._spark, pending.source, pending.destination)

    def play(self, start_query: Callable[[Progress], StreamingQuery]) -> None:
        """Deliver each batch, then run the query from its checkpoint until it terminates."""
        for batch_index in range(self._instalments):
            self.deliver(batch_index)
            start_query(self.progress).awaitTermination()

    def _stream(self, name: str, df: DataFrame, batch_col: Column) -> DataFrame:
        staging_dir, input_dir = self._folders(name)
        df.withColumn("instalment", batch_col).write.partitionBy("instalment").parquet(
            staging_dir
        )
        self._arrivals += [
            _PendingFile(i, f"{staging_dir}/instalment={i}", f"{input_dir}/{i}")
            for i in range(self._instalments)
        ]
        return self._spark.readStream.schema(df.schema).parquet(
            input_dir, recursiveFileLookup=True
        )

    def _folders(self, name: str) -> tuple[str, str]:
        input_dir = f"{self._folder}/{name}/inbox"
        files.make_folder(self._spark, input_dir)
        return f"{self._folder}/{name}/waiting", input_dir
