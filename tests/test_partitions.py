"""Tests that jobs read and write only the relevant partitions and that stale files can be cleaned up."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from taxloom.plans.corrections import merge_corrections
from taxloom.reports.staging import error_frequency
from taxloom.reports.star import top_losses
from taxloom.schema import (
    DELIVERIES,
    DIM_TAXPAYER,
    DIM_YEAR,
    ERRORS,
    FACTS,
    FILINGS,
    KEY_COLUMNS,
    RAW_FILINGS,
    RUNS,
    ErrorCode,
)
from taxloom.sources import files
from taxloom.sources.catalog import Database
from tests.support import create_df, to_sorted_tuples

FIRST_RUN_PARTITION_GLOB = "validation_errors/**/part=1"


@pytest.fixture
def staging(spark, database):
    """Return a database with an invalid filing in each of two years, each with an error from a separate run."""
    filing = {"rfc_anon": 7, "pfe_c_aa": 5, "estadovalidacion": "Invalido"}
    filings = [{**filing, "ejercicio": year} for year in (2015, 2014)]
    error = {"codigoerror": ErrorCode.PROFIT_GAP}
    errors = [{**error, "id_declaracion_fk": id_, "logid_fk": id_} for id_ in (1, 2)]
    database.append(FILINGS, create_df(spark, FILINGS, filings))
    database.append(RUNS, create_df(spark, RUNS, [{}, {}]))
    database.append(ERRORS, create_df(spark, ERRORS, errors))
    return database


def list_data_files(database, pattern="**") -> set[Path]:
    return set(
        Path(database.location.removeprefix("file:")).glob(f"{pattern}/*.parquet")
    )


def create_load_inputs(spark, years, *rows):
    deliveries = [{"file_path": "a.csv", "expected_year": year} for year in years]
    raw_rows = [
        dict(zip(("delivery_id", *KEY_COLUMNS, "it_aa"), row, strict=True))
        for row in rows
    ]
    return create_df(spark, DELIVERIES, deliveries), create_df(
        spark, RAW_FILINGS, raw_rows
    )


def add_runs(spark, database, filing_id, status=None):
    """Append 40 runs, each with one error linked to the given filing and one unlinked error."""
    run_ids = range(100, 140)
    runs = [{"logid": run_id, "estadogeneral": status} for run_id in run_ids]
    linked_errors = [
        {"errorid": run_id, "logid_fk": run_id, "id_declaracion_fk": filing_id}
        for run_id in run_ids
    ]
    unlinked_errors = [
        {"errorid": run_id + 100, "logid_fk": run_id} for run_id in run_ids
    ]
    database.append(RUNS, create_df(spark, RUNS, runs))
    database.append(
        ERRORS, create_df(spark, ERRORS, linked_errors + unlinked_errors).coalesce(1)
    )


def list_error_partitions(database) -> set[str]:
    return {
        file.parent.name for file in list_data_files(database, "validation_errors/**")
    }


@pytest.mark.parametrize("opened_as", ["older", "unlisted"])
def test_legacy_error_table_partitioned_by_run_preserves_rows(
    spark, database, opened_as
):
    legacy_spec = replace(ERRORS, partition="logid_fk")
    location = f"{database.location}_older"
    legacy_db = Database(spark, f"{database.name}_older", location).create(
        [legacy_spec]
    )
    legacy_db.append(
        legacy_spec,
        create_df(
            spark, ERRORS, [{"logid_fk": run_id} for run_id in (1, 17, -1, None)]
        ),
    )
    reopened_db = Database(spark, f"{database.name}_{opened_as}", location).create(
        [ERRORS]
    )
    reopened_db.append(
        ERRORS, create_df(spark, ERRORS, [{"errorid": 5, "logid_fk": 17}])
    )
    errors_df = reopened_db.read(ERRORS)
    assert to_sorted_tuples(errors_df, "errorid", "logid_fk") == [
        (1, 1),
        (2, 17),
        (3, -1),
        (4, None),
        (5, 17),
    ]
    assert to_sorted_tuples(errors_df.filter("logid_fk = 17"), "errorid") == [
        (2,),
        (5,),
    ]


def test_interrupted_partition_rewrite_is_completed_on_reopen(
    spark, staging, monkeypatch
):
    original_move = files.move

    def move_then_crash(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_then_crash)
        staging.revise(FILINGS, staging.read(FILINGS), lambda df: df.drop("pfe_c_aa"))
    assert staging.unused_folders() == []
    reopened_db = Database(spark, f"{staging.name}_again", staging.location).create()
    assert to_sorted_tuples(reopened_db.read(FILINGS), "ejercicio", "pfe_c_aa") == [
        (2014, None),
        (2015, None),
    ]


def test_repeated_create_does_not_rewrite_error_partitions(spark, staging):
    add_runs(spark, staging, filing_id=2)
    files_before = list_data_files(staging)
    assert staging.create().read(ERRORS).count() == 82
    assert list_data_files(staging) == files_before
    assert len(list_error_partitions(staging)) == 16


def test_correction_deletes_errors_across_runs_with_bounded_partition_count(
    spark, staging
):
    add_runs(spark, staging, filing_id=2)
    merge_corrections(
        staging, *create_load_inputs(spark, [2014], (1, "7", "2014", "1"))
    )
    assert to_sorted_tuples(staging.read(ERRORS), "errorid") == [
        (n,) for n in (1, *range(200, 240))
    ]
    assert len(list_error_partitions(staging)) == 16
