"""Write partitioned output with concurrent file writers instead of sorting each task's rows first.

A filing takes about 900 bytes in a sort, ten times its size on disk, so a task that sorts its part
of a table runs out of memory and spills. With one open writer per output partition, the task only
buffers the row groups in progress.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 20
_ROW_GROUP_BYTES = 16 * 2**20

# Spark targets one split per core but usually creates a few more, which then run as stragglers.
_SPLITS_PER_CORE = 3

_active_writes: Counter[tuple[JavaObject, str]] = Counter()
_lock = Lock()


def append_partitioned(
    rows: DataFrame, path: str, partition_column: str, **options: int | str
) -> None:
    """Append rows to a Parquet dataset partitioned by ``partition_column``."""
    spark = rows.sparkSession
    min_splits = _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).options(
        **options
    )
    with (
        _with_default_conf(spark, MAX_WRITERS_CONF, _MAX_CONCURRENT_WRITERS),
        _with_default_conf(spark, MIN_PARTITIONS_CONF, min_splits),
    ):
        writer.parquet(path, mode="append", partitionBy=partition_column)


@contextmanager
def _with_default_conf(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily set a session config, unless the user has already set it.

    Spark reads these settings only from the session. A write planned with one may fail if it is
    unset, so it is reference-counted and stays set until the last concurrent write finishes.
    """
    key = spark._jsparkSession, setting
    with _lock:
        is_managed = key in _active_writes or spark.conf.get(setting, None) is None
        if is_managed:
            spark.conf.set(setting, value)
            _active_writes[key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _active_writes[key] -= 1
                if not _active_writes[key]:
                    del _active_writes[key]
                    spark.conf.unset(setting)
