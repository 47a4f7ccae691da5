"""Tests that jobs that update tables preserve invariants and are idempotent."""

import pytest

from taxloom.operators.constraints import check_constraints
from taxloom.plans import corrections, run_log
from taxloom.reports.reconciliation import count_unresolved_keys_by_year
from taxloom.schema import (
    CELL_COLUMNS,
    DELIVERIES,
    DIM_QUALITY,
    DIM_TAXPAYER,
    ERRORS,
    FILINGS,
    KEY_COLUMNS,
    RAW_FILINGS,
    RUNS,
    STAGING_TABLES,
    TABLES,
)
from taxloom.sources.snapshot import read_tables, create_working_copy
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(
        write_tables(
            tmp_path_factory.mktemp("updates"), generate_edge_case_tables(seed=1)
        )
    )


@pytest.fixture
def filled(spark, folder):
    return create_working_copy(spark, folder, *TABLES)


def snapshot_tables(database, specs):
    return {spec: set(to_sorted_tuples(database.read(spec))) for spec in specs}


def get_failed_checks(database, specs):
    checks_df = check_constraints({spec: database.read(spec) for spec in specs})
    return to_sorted_tuples(
        checks_df.filter("violations > 0"), "table_name", "check_name"
    )


def test_merge_corrections_preserves_ids_and_clears_stale_errors(spark, filled, folder):
    input_dfs = read_tables(spark, folder, DELIVERIES, RAW_FILINGS)
    ids_before = to_sorted_tuples(filled.read(FILINGS), "id_declaracion", *KEY_COLUMNS)
    errors_before = to_sorted_tuples(filled.read(ERRORS))
    changes = to_sorted_tuples(
        corrections.merge_corrections(filled, *input_dfs), "id_declaracion", "action"
    )
    updated_ids = {filing_id for filing_id, action in changes if action == "updated"}

    ids_after = to_sorted_tuples(filled.read(FILINGS), "id_declaracion", *KEY_COLUMNS)
    assert ids_after[: len(ids_before)] == ids_before
    assert len({row[0] for row in ids_after}) == len(ids_before) + len(changes) - len(
        updated_ids
    )
    errors_after = to_sorted_tuples(filled.read(ERRORS))
    assert (
        errors_after
        == [error for error in errors_before if error[1] not in updated_ids]
        != errors_before
    )

    merged_snapshot = snapshot_tables(filled, STAGING_TABLES)
    assert corrections.merge_corrections(filled, *input_dfs).isEmpty()
    assert snapshot_tables(filled, STAGING_TABLES) == merged_snapshot


def test_revalidation_updates_only_statuses(filled):
    preserved_columns = ["id_declaracion", *CELL_COLUMNS, "fechacarga"]
    rows_before = to_sorted_tuples(filled.read(FILINGS), *preserved_columns)
    changes = to_sorted_tuples(
        corrections.revalidate_filings(filled), "id_declaracion", "new_status"
    )
    assert set(changes) < set(
        to_sorted_tuples(filled.read(FILINGS), "id_declaracion", "estadovalidacion")
    )
    assert to_sorted_tuples(filled.read(FILINGS), *preserved_columns) == rows_before
    assert corrections.revalidate_filings(filled).isEmpty()


def test_close_stuck_runs_updates_only_completion_columns(filled):
    def read_preserved_columns():
        return to_sorted_tuples(
            filled.read(RUNS).drop("estadogeneral", "fechahorafin", "mensaje")
        )

    rows_before = read_preserved_columns()
    stuck_runs_df = (
        filled.read(RUNS).filter("estadogeneral = 'Iniciado'").select("logid")
    )
    assert (
        to_sorted_tuples(run_log.close_stuck_runs(filled))
        == to_sorted_tuples(stuck_runs_df)
        != []
    )
    for run in filled.read(RUNS).join(stuck_runs_df, "logid").collect():
        assert "stopped" in run.mensaje
    assert read_preserved_columns() == rows_before
    assert run_log.close_stuck_runs(filled).isEmpty()
