from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from taxloom.schema import DIM_TAXPAYER, DIM_YEAR
from taxloom.sources import scratch
from taxloom.sources.catalog import Database
from taxloom.sources.snapshot import ScratchDatabase
from tests.support import create_df, to_sorted_tuples


def years(spark, *fiscal_years):
    return create_df(
        spark,
        DIM_YEAR,
        [{"tiempo_key": year, "ejercicio": year} for year in fiscal_years],
    )


def read_stored_years(database):
    return [year for (year,) in to_sorted_tuples(database.read(DIM_YEAR), "ejercicio")]


def test_replace_accepts_dataframe_derived_from_same_table(spark, database):
    database.append(DIM_YEAR, years(spark, 1, 2))
    original_df = database.read(DIM_YEAR)
    database.replace(DIM_YEAR, original_df.filter("ejercicio > 1"))
    database.append(DIM_YEAR, years(spark, 3))
    assert read_stored_years(database) == [2, 3]
    assert original_df.count() == 2


def test_failed_replace_leaves_all_tables_unchanged(spark, database):
    database.append(DIM_YEAR, years(spark, 1))
    with pytest.raises(PySparkException), database.replacing() as replacement:
        replacement.write(DIM_YEAR, years(spark, 2))
        replacement.write(
            DIM_TAXPAYER, spark.sql("SELECT raise_error('no') AS rfc_anon")
        )
    assert read_stored_years(database) == [1]
    assert len(database.unused_folders()) == 2


def test_tables_persist_when_database_is_reopened(spark, database):
    database.replace(DIM_YEAR, years(spark, 1))
    database.append(DIM_YEAR, years(spark, 2))
    with pytest.raises(InterruptedError), database.replacing() as replacement:
        replacement.write(DIM_YEAR, years(spark, 9))
        raise InterruptedError
    reopened = Database(spark, f"{database.name}_again", database.location).create()
    assert read_stored_years(reopened) == [1, 2]
    reopened.empty(DIM_YEAR)
    assert (
        read_stored_years(
            Database(spark, f"{database.name}_later", database.location).create()
        )
        == []
    )


def test_location_supports_special_characters(spark, tmp_path):
    database = Database(spark, "odd_location", str(tmp_path / "año d'or 1%")).create(
        [DIM_YEAR]
    )
    database.append(DIM_YEAR, years(spark, 1))
    assert database.unused_folders([DIM_YEAR]) == []
    database.replace(DIM_YEAR, years(spark, 2))
    database.append(DIM_YEAR, years(spark, 3))
    assert read_stored_years(database) == [2, 3]


def test_scratch_database_does_not_modify_seed_data(spark, tmp_path):
    years(spark, 1).write.parquet(str(tmp_path / "given"))
    original_paths = sorted(tmp_path.rglob("*"))
    database = ScratchDatabase(spark).create(
        start_from={DIM_YEAR: str(tmp_path / "given")}
    )
    database.append(DIM_YEAR, years(spark, 2))
    assert read_stored_years(database) == [1, 2]
    database.empty(DIM_YEAR)
    assert sorted(tmp_path.rglob("*")) == original_paths


def test_scratch_database_rejects_seed_data_with_missing_columns(spark, tmp_path):
    years(spark, 1).drop("ejercicio").write.parquet(str(tmp_path / "given"))
    with pytest.raises(ValueError, match="lacks the columns ejercicio"):
        ScratchDatabase(spark).create(start_from={DIM_YEAR: str(tmp_path / "given")})


def test_views_reflect_appends_and_replacements(spark, database):
    view = f"{database.create_views().name}.dim_tiempo"
    assert spark.table(view).count() == 0
    database.append(DIM_YEAR, years(spark, 1))
    assert spark.table(view).count() == 1
    database.replace(DIM_YEAR, years(spark, 2, 3))
    assert spark.table(view).count() == 2


def test_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="name"):
        Database(spark, "a`b", str(tmp_path))


def test_scratch_dir_cleans_up_only_its_own_directory(spark):
    other_dir = scratch.Scratch(spark, "test")
    with scratch.Scratch(spark, "test") as active_dir:
        saved_df = scratch.save(spark.range(3))
        assert saved_df.count() == 3 and active_dir.path in saved_df.inputFiles()[0]
    assert not Path(active_dir.path.removeprefix("file:")).exists()
    assert Path(other_dir.path.removeprefix("file:")).exists()


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.some.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_checkpoint_root(spark)
