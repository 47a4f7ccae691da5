"""A blocked Bloom filter of stored keys, held in a DataFrame so it scales beyond one machine.

Each key hashes to one block of eight 64-bit words and sets one bit in each word. At 40 keys per
block, the filter uses under two bytes per key and has a false positive rate of about 0.3%.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxloom.operators.joins import salted_join

_KEYS_PER_BLOCK = 40
_WORDS = range(8)
_KEY_SQL = "bigint(rfc_anon), int(ejercicio)"


@dataclass(frozen=True)
class KeyScreen:
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, filings: DataFrame) -> KeyScreen:
        block_count = max(1, math.ceil(filings.count() / _KEYS_PER_BLOCK))
        word_aggs = [
            F.expr(f"bit_or({_bit_mask(word)}) as word_{word}") for word in _WORDS
        ]
        return cls(
            filings.groupBy(_block_index(block_count).alias("block")).agg(*word_aggs),
            block_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeyScreen:
        blocks_df = spark.read.parquet(path)
        block_count = blocks_df.agg(F.max("block_count")).first()[0]
        return cls(blocks_df.drop("block_count"), block_count or 1)

    def save(self, path: str) -> None:
        self.blocks.withColumn("block_count", F.lit(self.block_count)).write.parquet(
            path
        )

    def screen(self, df: DataFrame, row_id_col: str = "row_id") -> DataFrame:
        """Add ``maybe_stored`` to rows with typed keys. False means the key is definitely new."""
        with_block_df = df.withColumn("block", _block_index(self.block_count))
        all_bits_set = F.expr(
            " and ".join(f"(word_{word} & {_bit_mask(word)}) != 0" for word in _WORDS)
        )
        return salted_join(
            with_block_df, self.blocks, ["block"], "left", spread_by=row_id_col
        ).select(*df.columns, all_bits_set.eqNullSafe(True).alias("maybe_stored"))


def _block_index(block_count: int) -> Column:
    return F.expr(f"pmod(xxhash64({_KEY_SQL}), {block_count}L)")


def _bit_mask(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(xxhash64({_KEY_SQL}, 1), {6 * word_index}) & 63))"
