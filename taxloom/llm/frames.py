"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxloom.sources.scratch import Scratch, save

ROW_KEY = "_row_key"

_ROW_KEY_COLUMNS = ["_identity", "_twin"]
_WORKER_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # A worker can deadlock if its socket fills in both directions. Kill it so the task is retried.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "120",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, scratch_dir: Scratch | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage and immediately clean up its shuffle files."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch_dir.save(df) if scratch_dir else save(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def configure_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size and an idle timeout for Python workers, unless already set."""
    for name, value in _WORKER_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


class ModelBroadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its class definition."""

    def __init__(self, spark: SparkSession, model: object):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self):
        return cloudpickle.loads(self._pickled.value)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each non-empty Arrow batch with ``func``, which returns the output columns by name."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(batch)) for batch in batches if batch.num_rows)

    configure_workers(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def long_array(values: list[int]) -> Column:
    """Build a constant ``array<long>`` column from a single literal, regardless of its length."""
    return F.from_json(F.lit(str(values)), "array<long>")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


class PassthroughRows:
    """Preserve existing columns through Python tasks that append the ``added_schema`` columns.

    Columns not in ``input_cols`` get temporary positional names to avoid name collisions.
    """

    def __init__(self, docs: DataFrame, input_cols: Sequence[str], added_schema: str):
        self._added = StructType.fromDDL(added_schema)
        retained_df = docs.drop(
            *[name for name in self._added.names if name not in input_cols]
        )
        self._names = retained_df.columns
        self.rows = _with_positional_names(retained_df, input_cols)
        self.schema = StructType([*self.rows.schema, *self._added])

    def restore(self, result_df: DataFrame) -> DataFrame:
        """Restore the original column names on a DataFrame that matches ``schema``."""
        return result_df.toDF(*self._names, *self._added.names)


def add_columns(
    docs: DataFrame,
    input_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], dict],
    added_schema: str,
) -> DataFrame:
    """Add the columns that ``func`` computes from each batch's ``input_cols``."""
    passthrough = PassthroughRows(docs, input_cols, added_schema)

    def append_columns(batch: pa.RecordBatch) -> dict:
        return to_column_dict(batch) | func(batch)

    return passthrough.restore(
        map_batches(passthrough.rows, append_columns, passthrough.schema)
    )


def revise(
    docs: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a ``transform`` that references only ``input_cols``, keeping the original columns."""
    renamed_df = _with_positional_names(docs, input_cols)
    return transform(renamed_df).select(*renamed_df.columns).toDF(*docs.columns)


def to_column_dict(batch: pa.RecordBatch | pa.Table) -> dict:
    return dict(zip(batch.column_names, batch.columns, strict=True))


def with_row_key(docs: DataFrame, *key_cols: str) -> DataFrame:
    """Add ``ROW_KEY``, a deterministic unique key built from the ID, text and ``key_cols``.

    Duplicates on these fields are distinguished by row number. Key comparison is null-safe.
    """
    return (
        _number_duplicates(docs, key_cols)
        .withColumn(ROW_KEY, F.struct(*_ROW_KEY_COLUMNS))
        .drop(*_ROW_KEY_COLUMNS)
    )


def first_row_key() -> Column:
    """Build the key of the first row with a given ``doc_id`` and ``content`` (text ``xxhash64``)."""
    identity_col, occurrence_col = _ROW_KEY_COLUMNS
    fields = F.struct("doc_id", "content").alias(identity_col), F.lit(1).alias(
        occurrence_col
    )
    return F.struct(*fields).alias(ROW_KEY)


def join_on_row_key(
    docs: DataFrame, results_df: DataFrame, *key_cols: str
) -> DataFrame:
    """Inner-join ``results_df``, keyed by ``with_row_key``, back to the original rows."""
    passthrough = PassthroughRows(
        docs, ["doc_id", "text", *key_cols], results_df.drop(ROW_KEY).schema.toDDL()
    )
    flattened_df = results_df.select(f"{ROW_KEY}.*", "*").drop(ROW_KEY)
    joined_df = _number_duplicates(passthrough.rows, key_cols).join(
        flattened_df, _ROW_KEY_COLUMNS
    )
    return passthrough.restore(joined_df.drop(*_ROW_KEY_COLUMNS))


def _number_duplicates(docs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    identity_col, occurrence_col = _ROW_KEY_COLUMNS
    identity = F.struct("doc_id", *key_cols, F.xxhash64("text").alias("content"))
    occurrence = F.row_number().over(
        Window.partitionBy(identity_col).orderBy(identity_col)
    )
    return docs.withColumn(identity_col, identity).withColumn(
        occurrence_col, occurrence
    )


def _with_positional_names(docs: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    return docs.toDF(
        *[
            name if name in input_cols else f"_{idx}"
            for idx, name in enumerate(docs.columns)
        ]
    )
