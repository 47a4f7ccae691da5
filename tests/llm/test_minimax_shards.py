import random
from collections import Counter
from functools import cache
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from taxloom.llm.minimax_shards import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    in_order,
    random_text,
    with_conflicting_columns,
)


def brute_force_min_capacity(sizes, num_shards):
    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in ends
        )

    return min_capacity(0, num_shards)


@pytest.mark.parametrize("copies, cells", [(2, 4), (2, 1024), (90, 32)])
def test_minimizes_largest_shard_size(spark, copies, cells):
    rng = random.Random(cells)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(60)) for _ in range(150)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(7, random_text(rng, 30))] * copies]
    assignments = assign_shards(create_documents_df(spark, rows), cells=cells).collect()

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert in_order(row[:3] for row in assignments) == in_order(
        (doc_id, len(data) + 1, crc32(data)) for doc_id, data in encoded_rows
    )
    group_sizes, shard_sizes = Counter(), Counter()
    for _, data in encoded_rows:
        group_sizes[sha256(data).digest()] += len(data) + 1
    for row in assignments:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) == brute_force_min_capacity(
        [group_sizes[key] for key in sorted(group_sizes)], 8
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(group_sizes)
    for shard in shard_sizes:
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_writes_complete_rows_in_slot_order(spark, tmp_path):
    rows = [(3, "same"), (1, "same"), (2, "same"), (4, "long " * 500_000)]
    write_shards(
        with_conflicting_columns(create_documents_df(spark, rows), "shard", "size"),
        f"{tmp_path}/out",
    )
    tables = [pq.read_table(file) for file in tmp_path.glob("out/shard=*/*.parquet")]
    assert sorted(table["doc_id"].to_pylist() for table in tables) == [[1, 2, 3], [4]]
    assert tables[0]["size"][0].as_py() == "own size"


def test_splits_large_duplicate_group_into_part_files_within_one_shard(spark, tmp_path):
    duplicates_df = create_documents_df(
        spark, [(doc_id, "nine byte") for doc_id in range(12)]
    )
    write_shards(duplicates_df, f"{tmp_path}/out", part_bytes=50)
    files = sorted(tmp_path.glob("out/shard=0/*.parquet"))
    ids_per_file = [pq.read_table(file)["doc_id"].to_pylist() for file in files]
    assert ids_per_file == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9], [10, 11]]


def test_empty_table(spark, tmp_path):
    assert assign_shards(create_documents_df(spark, [])).count() == 0
    write_shards(create_documents_df(spark, []), f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/shard=*"))
