"""Partition a corpus into blocks of a few megabytes and detect duplicate keys across them.

Each block shuffles its distinct keys once, packed by hash bucket, and receives one flag byte per
key. Even a hot key found in a third of all documents therefore costs only one entry per block, and
positions are never shuffled. Documents are assigned to blocks by content hash, so a retried task
sees the same block.
"""

from __future__ import annotations

from collections.abc import Callable, Generator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.llm.arrays import counts_to_offsets, is_run_start
from taxloom.llm.frames import (
    PassthroughRows,
    to_column_dict,
    configure_workers,
    materialize,
)
from taxloom.llm.texts import TextBuffer

BLOCK_BYTES = 2 << 20
DISTINCT_MARK = 0

_ROW_OVERHEAD = 64
_BLOCKS_PER_BUCKET = 8
_REQUEST_SCHEMA = (
    "block int, bucket int, keys binary, checks binary, marks binary, repeated binary"
)
_RESPONSE_SCHEMA = "block int, bucket int, flags binary"


class LookupRequest(NamedTuple):
    """A batch of 64-bit keys to check for duplicates in the corpus, and for differing marks.

    With ``checks``, a second fingerprint, keys are equal only if all 128 bits match. Without it,
    only 32 bits of each key are shuffled, which allows a few false positives but no false
    negatives. ``DISTINCT_MARK`` is treated as different from every mark, including itself.
    """

    keys: np.ndarray
    checks: np.ndarray | None = None
    marks: np.ndarray | None = None
    repeated: np.ndarray | None = None


class LookupResponse(NamedTuple):
    repeated: np.ndarray
    diverse: np.ndarray


# Takes a block's id and rows, yields requests, receives responses and returns the result columns.
LookupCoroutine = Callable[
    [int, pa.Table], Generator[LookupRequest, LookupResponse, dict]
]
BlockFunction = Callable[[int, pa.Table, pa.Table], dict]


class DocumentBlocks:
    """Documents hash-partitioned into blocks of about ``block_bytes``, each sorted by id."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        configure_workers(docs.sparkSession)
        self._docs = docs.withColumn("text", F.col("text").cast("string"))
        row_bytes = F.zeroifnull(F.octet_length("text")) + _ROW_OVERHEAD
        min_blocks = (
            self._docs.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] // block_bytes + 1
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(min_blocks, parallelism)
        self._buckets = max(min_blocks // _BLOCKS_PER_BUCKET, parallelism)

    def apply(
        self, func: BlockFunction, schema: str, side_input_df: DataFrame | None = None
    ):
        """Call ``func`` with each block's id, rows (``doc_id``, ``text``) and side input.

        Rows of ``side_input_df`` are cogrouped with the blocks on their ``block`` column.
        """
        return self._apply(
            self._docs.select("doc_id", "text"), func, schema, side_input_df
        )

    def extend(
        self, func: BlockFunction, added_schema: str, side_input_df: DataFrame
    ) -> DataFrame:
        """Like ``apply``, but add the columns from ``func`` (one value per document) to the input."""
        passthrough = PassthroughRows(self._docs, ["doc_id", "text"], added_schema)

        def append_columns(block_id: int, rows: pa.Table, side_input: pa.Table) -> dict:
            return to_column_dict(rows) | func(block_id, rows, side_input)

        return passthrough.restore(
            self._apply(
                passthrough.rows, append_columns, passthrough.schema, side_input_df
            )
        )

    def answer(
        self, coroutine: LookupCoroutine, questions: int
    ) -> tuple[BlockFunction, DataFrame]:
        """Resolve a coroutine's ``questions`` lookup requests, each with one shuffle over all blocks.

        Returns a function for ``apply`` or ``extend`` that produces the coroutine's result, and the
        side input it needs. Blocks are stateless, so each pass replays the coroutine from the start.
        """
        num_buckets = self._buckets

        def make_block_func(num_rounds: int) -> BlockFunction:
            return lambda block_id, rows, responses: _advance_coroutine(
                coroutine, block_id, rows, responses, num_rounds, num_buckets
            )

        side_input_df = None
        for round_idx in range(questions):
            requests_df = self.apply(
                make_block_func(round_idx), _REQUEST_SCHEMA, side_input_df
            )
            responses_df = materialize(
                requests_df.groupBy("bucket").applyInArrow(
                    _resolve_bucket_lookups, _RESPONSE_SCHEMA
                )
            )
            responses_df = responses_df.withColumn("turn", F.lit(round_idx))
            side_input_df = (
                responses_df
                if side_input_df is None
                else side_input_df.union(responses_df)
            )
        return make_block_func(questions), side_input_df

    def _apply(
        self,
        df: DataFrame,
        func: BlockFunction,
        schema,
        side_input_df: DataFrame | None,
    ):
        def process_block(key, block_rows, side_input):
            sorted_rows = block_rows.drop_columns("block").sort_by(
                [("doc_id", "ascending"), ("text", "ascending")]
            )
            return pa.table(func(key[0].as_py(), sorted_rows, side_input))

        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int")
        blocks = df.withColumn("block", block_id).groupBy("block")
        if side_input_df is None:
            return blocks.applyInArrow(
                lambda key, rows: process_block(key, rows, None), schema
            )
        return blocks.cogroup(side_input_df.groupBy("block")).applyInArrow(
            process_block, schema
        )


def _advance_coroutine(
    coroutine: LookupCoroutine,
    block_id: int,
    rows: pa.Table,
    responses: pa.Table,
    num_rounds: int,
    num_buckets: int,
) -> dict:
    """Send a coroutine its first ``num_rounds`` responses; return its next request or its result."""
    generator = coroutine(block_id, rows)
    deduplicated, inverse = _deduplicate_keys(next(generator))
    for round_idx in range(num_rounds):
        round_responses = responses.filter(pc.field("turn") == round_idx).sort_by(
            "bucket"
        )
        flags = _unpack_bytes(round_responses["flags"])[inverse]
        try:
            deduplicated, inverse = _deduplicate_keys(
                generator.send(LookupResponse(flags > 0, flags > 1))
            )
        except StopIteration as stop:
            return stop.value
    return _partition_by_bucket(deduplicated, block_id, num_buckets)


def _deduplicate_keys(request: LookupRequest) -> tuple[LookupRequest, np.ndarray]:
    """Return a request with the distinct keys in ascending order, and the inverse indices."""
    keys, checks, marks, repeated = request
    order = np.argsort(keys)
    is_group_start = is_run_start(keys[order])
    if checks is not None and (is_run_start(checks[order]) & ~is_group_start).any():
        order = np.lexsort((checks, keys))
        is_group_start = is_run_start(keys[order], checks[order])
    first_idx = order[is_group_start]
    group_ids = np.cumsum(is_group_start) - 1
    inverse = np.empty_like(order)
    inverse[order] = group_ids

    is_repeated = (
        np.zeros(len(first_idx), np.uint8) if repeated is None else repeated[first_idx]
    )
    is_repeated[group_ids[~is_group_start]] = 1
    merged_marks = None
    if marks is not None:
        merged_marks = marks[first_idx]
        merged_marks[inverse[marks != merged_marks[inverse]]] = DISTINCT_MARK
    return (
        LookupRequest(
            keys[first_idx],
            None if checks is None else checks[first_idx],
            merged_marks,
            is_repeated,
        ),
        inverse,
    )


def _partition_by_bucket(
    request: LookupRequest, block_id: int, num_buckets: int
) -> dict:
    bucket_ids = ((request.keys >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids))
    offsets = np.append(bucket_starts, len(bucket_ids))
    if request.checks is None:
        request = request._replace(keys=request.keys.astype(np.uint32))
    packed = {
        name: _pack_bytes(values, offsets) for name, values in request._asdict().items()
    }
    return {
        "block": np.full(len(bucket_starts), block_id, np.int32),
        "bucket": bucket_ids[bucket_starts],
    } | packed


def _resolve_bucket_lookups(asked: pa.Table) -> pa.Table:
    offsets = counts_to_offsets(pc.binary_length(asked["repeated"]).to_numpy())
    columns = (_unpack_bytes(asked[name]) for name in LookupRequest._fields)
    values = (
        data.view(f"<u{len(data) // offsets[-1]}") if len(data) else None
        for data in columns
    )
    deduplicated, inverse = _deduplicate_keys(LookupRequest(*values))
    flags = deduplicated.repeated
    if deduplicated.marks is not None:
        flags = flags + (flags & (deduplicated.marks == DISTINCT_MARK))
    return asked.select(["block", "bucket"]).append_column(
        "flags", _pack_bytes(flags[inverse], offsets)
    )


def _pack_bytes(values: np.ndarray | None, offsets: np.ndarray) -> pa.Array:
    """Pack the values into a binary array, with one element per pair of consecutive offsets."""
    if values is None:
        return pa.nulls(len(offsets) - 1, pa.binary())
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_bytes(packed: pa.ChunkedArray) -> np.ndarray:
    return TextBuffer(packed).data
