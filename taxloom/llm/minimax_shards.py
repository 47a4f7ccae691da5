"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Documents are sorted by text digest, which randomizes their order and makes each group of identical
texts contiguous. A binary search finds the smallest capacity at which greedy packing fits in the
requested number of shards. To avoid collecting every group's size to the driver, the search works
on coarse cells (ranges of groups) and assumes that a cell can be split at any offset. Spark then
refines only the cells that were split, and the search repeats until every cut falls on a group
boundary. The resulting capacity is both feasible and a lower bound, so it is optimal.
"""

from bisect import bisect_left, bisect_right
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxloom.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    long_array,
    materialize,
    with_row_key,
)
from taxloom.operators.ordering import running_totals


def assign_shards(docs: DataFrame, shards: int = 8, cells: int = 1024) -> DataFrame:
    """Assign each row to a shard and to a position within that shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus a separator), ``text_crc32``, ``shard`` and
    ``slot``; the last two are zero-based. Each refinement collects at most ``cells`` rows per cut.

    Identical texts share a shard regardless of their size or count, and are ordered by id, nulls
    first. A null text is treated as empty. Duplicate rows each get their own slot. Shards are empty
    only if there are fewer distinct texts than shards. Other columns are ignored, and empty input
    gives an empty result.
    """
    return _compute_assignments(docs, shards, cells).drop(ROW_KEY, "offset")


def write_shards(
    docs: DataFrame,
    folder: str,
    shards: int = 8,
    cells: int = 1024,
    part_bytes: int = 256 << 20,
) -> None:
    """Write the rows to a new ``folder`` as Parquet, partitioned by shard.

    Each task writes about ``part_bytes`` of text, regardless of the size of a shard or duplicate
    group. Reading a shard's files in name order yields its rows in slot order. Adds the columns
    ``shard``, ``slot`` and ``part`` (the task's partition), replacing input columns of those names.
    """
    part_id = F.expr(f"int(offset div {part_bytes:d})").alias("part")
    assignments = _compute_assignments(docs, shards, cells).select(
        ROW_KEY, "shard", "slot", part_id
    )
    num_parts = assignments.agg(F.zeroifnull(F.max("part"))).first()[0] + 1
    partitioned = join_on_row_key(docs, assignments).repartitionById(num_parts, "part")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def _compute_assignments(docs: DataFrame, shards: int, cells: int) -> DataFrame:
    if shards < 1 or cells < 2:
        raise ValueError("there must be a shard, and two cells to a cut")
    text = F.coalesce("text", F.lit(""))
    doc_stats = docs.select(
        "doc_id",
        "text",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.lit(1).alias("count"),
    )
    doc_stats = materialize(with_row_key(doc_stats).drop("text"))
    with_offsets = running_totals(doc_stats, [], ["digest", ROW_KEY], ["size", "count"])
    with_offsets = materialize(
        with_offsets.withColumn("offset", F.expr("running_size - size"))
    )
    groups = with_offsets.groupBy("digest").agg(
        F.min("offset").alias("start"), F.max("running_size").alias("end")
    )
    cuts = _find_minimax_cuts(
        _GroupBoundaries(materialize(groups.drop("digest")), cells), shards
    )

    sharded = with_offsets.withColumn(
        "shard", _count_boundaries_up_to(cuts[1:-1], F.col("offset"))
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("running_count").alias("first"))
    return sharded.join(F.broadcast(shard_starts), "shard").selectExpr(
        ROW_KEY,
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "running_count - first as slot",
        "offset",
    )


class _GroupBoundaries:
    """Tracks the known byte offsets between groups and the cells that may contain more."""

    def __init__(self, groups: DataFrame, cells: int):
        self._groups, self._cells = groups, cells
        self.total = groups.agg(F.zeroifnull(F.max("end"))).first()[0]
        self._known = sorted({0, self.total})
        self._coarse = {0}

    def minimax_cuts(self, start: int, end: int, shards: int) -> list[int]:
        """Return the greedy shard boundaries from ``start`` to ``end`` at the minimum capacity."""
        while True:
            capacity = bisect_left(
                range(end - start),
                True,
                key=lambda size: self._fill(start, end, shards, size)[-1] == end,
            )
            cuts = self._fill(start, end, shards, capacity)
            unresolved_cells = {
                self._cell_of(cut) for cut in set(cuts).difference(self._known)
            }
            if not unresolved_cells:
                return sorted(set(cuts))
            self._resolve(sorted(unresolved_cells))

    def _fill(self, start: int, end: int, shards: int, capacity: int) -> list[int]:
        cuts = [start]
        for _ in range(shards):
            limit = min(cuts[-1] + capacity, end)
            boundary = self._known[self._cell_of(limit)]
            cuts.append(limit if boundary in self._coarse else boundary)
        return cuts

    def _cell_of(self, offset: int) -> int:
        return bisect_right(self._known, offset) - 1

    def _resolve(self, cells: list[int]) -> None:
        """Subdivide ``cells``, isolating the last group of each subcell because it may be huge."""
        starts, ends = ([self._known[cell + side] for cell in cells] for side in (0, 1))
        cell_index = _count_boundaries_up_to(starts, F.col("start")) - 1
        subcells = (
            self._groups.withColumn("cell", cell_index)
            .withColumn("low", F.get(long_array(starts), "cell"))
            .withColumn("high", F.get(long_array(ends), "cell"))
            .filter("start < high")
            .groupBy(
                "cell", F.expr(f"floor((start - low) / (high - low) * {self._cells})")
            )
            .agg(F.min("start"), F.max("start"), F.max("end"))
            .collect()
        )
        self._coarse.difference_update(starts)
        self._coarse.update(
            min_start
            for *_, min_start, max_start, _ in subcells
            if min_start < max_start
        )
        self._known = sorted(
            {*self._known, *(boundary for row in subcells for boundary in row[2:])}
        )


def _find_minimax_cuts(boundaries: _GroupBoundaries, shards: int) -> list[int]:
    """Return the cut offsets that minimize the largest shard.

    If an oversized group leaves shards unused, repeatedly split the largest splittable shard in two.
    """
    cuts = boundaries.minimax_cuts(0, boundaries.total, shards)
    attempted = set()
    while len(cuts) <= shards and (candidates := set(pairwise(cuts)) - attempted):
        largest = max(sorted(candidates), key=lambda shard: shard[1] - shard[0])
        attempted.add(largest)
        cuts = sorted({*cuts, *boundaries.minimax_cuts(*largest, 2)})
    return cuts


def _count_boundaries_up_to(boundaries: list[int], offset: Column) -> Column:
    """Count the sorted ``boundaries`` that are at most ``offset``, using binary search."""
    steps = [1 << power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        can_advance = F.get(long_array(boundaries), count + step - 1) <= offset
        return F.when(can_advance, count + step).otherwise(count)

    return F.aggregate(long_array(steps).cast("array<int>"), F.lit(0), advance)
