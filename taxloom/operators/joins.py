"""Join helpers that handle data skew and avoid unnecessary shuffles."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxloom.sources.scratch import save

BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_KEYS = 1_000_000
MIN_HOT_KEY_ROWS = 1_000

_MIN_TOP_K_KEYS = 500
_MAX_TRACKED_KEYS = 1_000_000
_TRACKED_PER_TOP_K_KEY = 5
_SALT_BUCKETS_PER_PARTITION = 16
_SALT_COLUMN = "_lane"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if its size is within ``BROADCAST_BYTES``."""
    return F.broadcast(df) if _size_in_bytes(df) <= BROADCAST_BYTES else df


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a narrow table with few rows per key, to avoid sorting wide rows.

    Unless Spark broadcasts the table, each task holds one of its shuffle partitions in memory.
    """
    return df if _is_auto_broadcast(df) else df.hint("shuffle_hash")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup_df`` with few rows per key, salting the hot keys of ``rows``.

    Unless ``lookup_df`` is small enough to broadcast, an extra scan detects the keys that would
    fill half a shuffle partition; null counts as a key. Their rows are salted by a hash of the
    ``spread_by`` column, and only the matching rows of ``lookup_df`` are replicated to each salt
    bucket. The result equals that of a plain join of the same type. If ``rows`` is expensive to
    compute, pass ``keys_of``, a materialized table with the same keys, to scan instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies made for hot keys")
    key_source_df = rows if keys_of is None else keys_of
    salt_counts = (
        {}
        if _is_auto_broadcast(lookup_df)
        else _compute_hot_key_salt_counts(key_source_df, keys)
    )
    if not salt_counts:
        return rows.join(lookup_df, list(keys), how)

    dtypes = dict(rows.dtypes)
    num_salts = _map_lookup(
        salt_counts,
        F.xxhash64(*[F.col(key).try_cast(dtypes[key]) for key in keys]),
        default=1,
    )
    salted_df = rows.withColumn(_SALT_COLUMN, F.pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def anti_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the rows whose key is not in ``lookup_df``.

    ``rows`` must have distinct keys and at most ``max_rows`` rows.

    An anti-join can only broadcast its right side. When ``rows`` is small and ``lookup_df`` is
    large, a broadcast semi-join on the keys of ``rows`` prefilters ``lookup_df`` to avoid shuffling
    the full table.
    """
    if max_rows <= MAX_BROADCAST_KEYS and not _is_auto_broadcast(
        lookup_df.select(*keys)
    ):
        lookup_df = lookup_df.join(
            F.broadcast(rows.select(*keys)), list(keys), "left_semi"
        )
    return rows.join(lookup_df, list(keys), "left_anti")


def filter_by_ids(
    rows: DataFrame, ids: DataFrame, id_column: str, *, keep: bool
) -> DataFrame:
    """Keep or drop the rows whose unique integer ``id_column`` appears in ``ids``.

    Large id sets are first packed into a bitmap of 64-bit words. The bitmap stays small enough to
    broadcast for far more ids than a plain list, so wide rows are filtered without a shuffle.
    """
    ids = ids.select(id_column)
    how = "left_semi" if keep else "left_anti"
    if _is_auto_broadcast(ids):
        return rows.join(ids, id_column, how)
    return rows.join(
        _build_bitmap(ids, id_column, _bits="true"), _is_in_bitmap(id_column), how
    )


def filter_by_ids_with_flag(
    rows: DataFrame, ids: DataFrame, id_column: str, flag_column: str
) -> DataFrame:
    """Keep rows like ``filter_by_ids`` and attach the boolean ``flag_column`` from ``ids``."""
    ids = ids.select(id_column, flag_column)
    if _is_auto_broadcast(ids):
        return rows.join(ids, id_column)
    matched_df = rows.join(
        _build_bitmap(ids, id_column, _bits="true", _flags=flag_column),
        _is_in_bitmap(id_column),
    )
    return matched_df.select(
        *rows.columns, _has_bit("_flags", id_column).alias(flag_column)
    )


def flag_by_ids(
    rows: DataFrame, ids: DataFrame, id_column: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's id appears in ``ids``."""
    joined_df = rows.join(
        _build_bitmap(ids, id_column, _bits="true"), _is_in_bitmap(id_column), "left"
    )
    return joined_df.select(
        *rows.columns, F.col("_word").isNotNull().alias(flag_column)
    )


def left_join_by_ids(
    rows: DataFrame, lookup_df: DataFrame, id_column: str
) -> DataFrame:
    """Left-join wide rows to a narrow table that contains a subset of their integer ids.

    Both inputs should be materialized. A bitmap identifies the rows with a match, and only those
    are shuffled. If even the bitmap is too large to broadcast, all rows are shuffled once.
    """
    if not _is_auto_broadcast(lookup_df):
        bitmap = _build_bitmap(lookup_df, id_column, _bits="true")
        has_match = _is_in_bitmap(id_column)
        if _size_in_bytes(bitmap) <= BROADCAST_BYTES:
            matched_df = rows.join(bitmap, has_match, "left_semi").join(
                hint_shuffle_hash(lookup_df), id_column
            )
            unmatched_df = rows.join(bitmap, has_match, "left_anti")
            return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return rows.join(hint_shuffle_hash(lookup_df), id_column, "left")


def _build_bitmap(ids: DataFrame, id_column: str, **conditions: str) -> DataFrame:
    word_aggs = [
        F.expr(
            f"bit_or(shiftleft(bigint({condition}), int({id_column} & 63))) as {name}"
        )
        for name, condition in conditions.items()
    ]
    return broadcast_if_small(
        save(ids.groupBy(F.shiftright(id_column, 6).alias("_word")).agg(*word_aggs))
    )


def _is_in_bitmap(id_column: str) -> Column:
    return (F.shiftright(id_column, 6) == F.col("_word")) & _has_bit("_bits", id_column)


def _has_bit(bits_column: str, id_column: str) -> Column:
    return F.expr(f"bit_get({bits_column}, int({id_column} & 63)) = 1")


def _size_in_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_auto_broadcast(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _size_in_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def _compute_hot_key_salt_counts(
    rows: DataFrame, keys: Sequence[str]
) -> dict[int, int]:
    """Map the hash of each hot key to a number of salt buckets proportional to its row count."""
    num_partitions = _shuffle_partitions(rows.sparkSession)
    target_k = max(_MIN_TOP_K_KEYS, 2 * num_partitions)
    k = min(target_k, _MAX_TRACKED_KEYS // _TRACKED_PER_TOP_K_KEY)
    top_k_agg = F.call_function(
        "approx_top_k", F.xxhash64(*keys), F.lit(k), F.lit(k * _TRACKED_PER_TOP_K_KEY)
    )
    total_rows, top_keys = rows.agg(F.count("*"), top_k_agg).first()
    return {
        key_hash: math.ceil(
            _SALT_BUCKETS_PER_PARTITION * num_partitions * count / total_rows
        )
        for key_hash, count in top_keys
        if count >= max(MIN_HOT_KEY_ROWS, total_rows / k)
    }


def _shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _map_lookup(mapping: Mapping[int, int], key: Column, default: int) -> Column:
    entries = ", ".join(f"{map_key}L, {value}" for map_key, value in mapping.items())
    return F.coalesce(F.try_element_at(F.expr(f"map({entries})"), key), F.lit(default))
