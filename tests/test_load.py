from random import Random

import pytest

from taxloom.operators import rules
from taxloom.operators.constraints import check_constraints
from taxloom.plans import csv_load
from taxloom.plans.csv_load import load_csv_files
from taxloom.schema import (
    DELIVERIES,
    ERRORS,
    FILINGS,
    RAW_FILINGS,
    RUNS,
)
from taxloom.sources.csv_files import CsvFile
from tests.awkward_tables import random_raw_row
from tests.support import create_df, to_sorted_tuples

YEAR_BY_DELIVERY = {1: 2014, 2: 2015, 3: 2014}


def random_rows(seed: int) -> list[dict]:
    """Generate random raw rows interleaved across three deliveries."""
    rng = Random(seed)
    delivery_ids = rng.choices(list(YEAR_BY_DELIVERY), k=300)
    return [
        {"delivery_id": id_, **random_raw_row(rng, YEAR_BY_DELIVERY[id_])}
        for id_ in delivery_ids
    ]


def create_load_inputs(spark, rows):
    deliveries = [
        {"file_path": f"in/{year}.csv", "expected_year": year}
        for year in YEAR_BY_DELIVERY.values()
    ]
    return create_df(spark, DELIVERIES, deliveries), create_df(
        spark, RAW_FILINGS, rows
    ).repartition(4)


def test_failed_file_is_logged_and_does_not_block_other_files(database, tmp_path):
    single_row_csv = "rfc_anon,ejercicio\n1,2014"
    # Synthetic test files; some are intentionally malformed.
    file_contents = {
        "empty": "",
        "bare": "rfc_anon\n",
        "long": f"{single_row_csv}\n2,2014,",
        "one line": single_row_csv.replace("\n", "\r"),
        "ok": single_row_csv,
    }
    for name, content in file_contents.items():
        (tmp_path / name).write_text(content)
    paths = [str(tmp_path / name) for name in ("absent", *file_contents, "ok")]
    load_csv_files(
        database, [CsvFile(index, path, 2014) for index, path in enumerate(paths)]
    )
    runs_df = database.read(RUNS)
    assert to_sorted_tuples(
        runs_df, "logid", "nombrearchivo", "estadogeneral", "totalregistrosarchivo"
    ) == [
        (1, "absent", "Fallido", 0),
        (2, "empty", "Fallido", 0),
        (3, "bare", "Completado", 0),
        (4, "long", "Fallido", 0),
        (5, "one line", "Fallido", 0),
        (6, "ok", "Completado", 1),
        (7, "ok", "CompletadoConErrores", 1),
    ]
    assert runs_df.filter("logid = 4").first().mensaje == "Line 3 has too many fields."


def test_crash_during_file_read_leaves_run_in_started_status(database, monkeypatch):
    def crash(*_):
        raise InterruptedError

    monkeypatch.setattr(csv_load, "read_csv_files", crash)
    with pytest.raises(InterruptedError):
        csv_load.load_csv(database, "in/a.csv", 2014)
    assert to_sorted_tuples(database.read(RUNS), "nombrearchivo", "estadogeneral") == [
        ("a.csv", "Iniciado")
    ]
