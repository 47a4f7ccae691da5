"""Tests for the run log layout, which uses a bounded number of partitions regardless of ID gaps."""

from dataclasses import replace

import pytest
from taxloom.schema import RUNS
from taxloom.sources.catalog import Database
from tests.support import create_df, to_sorted_tuples


@pytest.mark.parametrize("opened_as", ["older", "unlisted"])
def test_legacy_run_log_partitioned_by_id_range_preserves_rows(
    spark, database, opened_as
):
    legacy_spec = replace(RUNS, partition="logid div 10000", partition_count=None)
    run_ids = [-20_000, 1, 170_000, 2**40]
    location = f"{database.location}_older"
    legacy_db = Database(spark, f"{database.name}_older", location).create(
        [legacy_spec]
    )
    legacy_db.append(
        legacy_spec, create_df(spark, RUNS, [{"logid": run_id} for run_id in run_ids])
    )
    reopened_db = Database(spark, f"{database.name}_{opened_as}", location).create(
        [RUNS]
    )
    assert to_sorted_tuples(reopened_db.read(RUNS), "logid") == [
        (run_id,) for run_id in run_ids
    ]
    assert reopened_db.folder_of(RUNS) == reopened_db.create([RUNS]).folder_of(RUNS)
