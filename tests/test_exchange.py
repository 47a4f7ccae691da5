import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from taxloom.plans.csv_load import load_csv
from taxloom.plans.quarantine import quarantine_rows
from taxloom.schema import CELL_COLUMNS, DIM_YEAR, FACTS, FILINGS, RAW_FILINGS, TABLES
from taxloom.sources import exports, jdbc
from tests.awkward_tables import generate_edge_case_tables
from tests.support import create_df, to_sorted_tuples


@pytest.fixture
def years(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "id as tiempo_key", "int(id) as ejercicio"
    )


def test_jdbc_config_is_read_from_session_conf(spark):
    session = spark.newSession()
    assert jdbc.Connection.from_session(session) is None
    # These are dummy credentials for the test.
    for name, value in {
        "url": "jdbc:x",
        "password": "made-up",
        "parallelism": "2",
    }.items():
        session.conf.set(jdbc.CONF_PREFIX + name, value)
    config = jdbc.Connection.from_session(session)
    assert config == jdbc.Connection("jdbc:x", {"password": "made-up"}, 2)
    assert "made-up" not in repr(config)


def test_csv_export_round_trips_and_overwrites_on_rerun(spark, database, tmp_path):
    amounts = [0, None, "0.0001", "-9999999999999999.9999"]
    rows = [
        {
            "rfc_anon": 2**60 + i,
            "ejercicio": year,
            "rfis_c_aa": value,
            "estadovalidacion": "Valido",
        }
        for year in (2014, 2015)
        for i, value in enumerate(amounts)
    ]
    filings_df = create_df(spark, FILINGS, rows)
    destination = str(tmp_path / "export")
    with pytest.raises(FileNotFoundError):
        exports.read_yearly_csv(spark, destination)
    exports.export_yearly_csv(filings_df, destination)
    recent_df = filings_df.filter("ejercicio = 2015")
    export_dir = exports.export_yearly_csv(recent_df, destination)

    assert to_sorted_tuples(
        exports.read_yearly_csv(spark, destination)
    ) == to_sorted_tuples(recent_df, *CELL_COLUMNS)
    headers = {
        path.read_text().splitlines()[0]
        for path in Path(export_dir).glob("year=2015/*.csv")
    }
    assert headers == {",".join(CELL_COLUMNS)}
    load_csv(database, f"{export_dir}/year=2015", 2015)
    assert to_sorted_tuples(database.read(FILINGS), *CELL_COLUMNS) == to_sorted_tuples(
        recent_df, *CELL_COLUMNS
    )


def test_flat_facts_export_partitions_by_year_and_overwrites_on_rerun(spark, tmp_path):
    exports.export_flat_facts(
        create_df(spark, exports.FLAT_FACTS, [{"ejercicio": 1}]), str(tmp_path)
    )
    facts_df = create_df(
        spark, exports.FLAT_FACTS, [{"ejercicio": 2014}, {"ejercicio": 2015}]
    )
    export_dir = Path(exports.export_flat_facts(facts_df, str(tmp_path)))
    assert sorted(path.name for path in export_dir.glob("ejercicio=*")) == [
        "ejercicio=2014",
        "ejercicio=2015",
    ]
    assert to_sorted_tuples(
        exports.read_flat_facts(spark, str(tmp_path))
    ) == to_sorted_tuples(facts_df)
    for path in (tmp_path, tmp_path / "current"):
        assert (
            spark.read.parquet(str(path)).count() == pq.read_table(path).num_rows == 2
        )


def test_quarantine_preserves_all_rows_and_values(spark, tmp_path):
    raw_df = create_df(spark, RAW_FILINGS, generate_edge_case_tables()[RAW_FILINGS])
    rejected_rows = quarantine_rows(raw_df, str(tmp_path / "rows")).collect()
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rows")), *raw_df.columns
    ) == to_sorted_tuples(raw_df)
    assert 0 < len(rejected_rows) < raw_df.count()
    for row in rejected_rows:
        assert json.loads(row.snapshot) == {
            c: row[c] for c in CELL_COLUMNS if row[c] is not None
        }
