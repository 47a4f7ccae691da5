"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from taxloom.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scratch: ContextVar[Scratch | None] = ContextVar("open_scratch", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, fall back to a local temporary directory, but only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="taxloom-")
        fs, hadoop_path = resolve_hadoop_path(spark, checkpoint_dir)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


class Scratch:
    """A temporary directory under the checkpoint root, deleted no later than Spark shutdown.

    As a context manager, it stores everything saved inside the block and is deleted on exit.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = (
            f"{get_checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        )
        self._system, self._folder = resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)

    def __enter__(self) -> Scratch:
        self._outer = _active_scratch.get()
        self._entered = _active_scratch.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _active_scratch.reset(self._entered)
        self.remove()

    @contextmanager
    def outside(self) -> Iterator[None]:
        """Temporarily restore the enclosing scratch scope, so saved results outlive this directory."""
        token = _active_scratch.set(self._outer)
        try:
            yield
        finally:
            _active_scratch.reset(token)

    def save(self, rows: DataFrame) -> DataFrame:
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)


def save(rows: DataFrame) -> DataFrame:
    """Materialize rows as Parquet. Unlike ``checkpoint``, this gives column pruning and accurate size stats."""
    return _get_or_create_scratch(rows.sparkSession).save(rows)


def save_bucketed(rows: DataFrame, key: str, buckets: int, database: str) -> DataFrame:
    """Save rows already repartitioned by ``key`` as buckets, so joins on it avoid another shuffle.

    Bucketing requires a catalog table, so one is registered in ``database`` during the write.
    """
    spark = rows.sparkSession
    name = f"rows_{uuid.uuid4().hex}"
    table = f"`{database}`.{name}"
    path = f"{_get_or_create_scratch(spark).path}/{name}"
    rows.write.bucketBy(buckets, key).saveAsTable(table, "parquet", path=path)
    bucketed_df = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return bucketed_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Reliably checkpoint rows and truncate their lineage. The result outlives any ``Scratch``."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def _get_or_create_scratch(spark: SparkSession) -> Scratch:
    return _active_scratch.get() or Scratch(spark, "rows")
