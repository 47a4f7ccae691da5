"""Tests that a partitioned write is split into multiple tasks per core."""

import pyarrow.parquet as pq

from taxloom.schema import FILINGS
from tests.support import create_arrow_table, settings, to_sorted_tuples


def test_write_is_split_into_multiple_tasks_per_core(spark, database, tmp_path):
    filings = create_arrow_table(
        FILINGS, [{"ejercicio": 2014, "it_aa": n} for n in range(6_000)]
    )
    pq.write_table(
        filings.select(range(4)), tmp_path / "given.parquet", row_group_size=200
    )
    with settings(spark, {"spark.sql.files.openCostInBytes": 1}):
        database.append(FILINGS, spark.read.parquet(str(tmp_path / "given.parquet")))
    stored_df = database.read(FILINGS)
    assert len(stored_df.inputFiles()) > 2 * spark.sparkContext.defaultParallelism
    assert to_sorted_tuples(stored_df, "id_declaracion", "it_aa") == list(
        enumerate(range(6_000), start=1)
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
