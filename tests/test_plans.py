"""Tests for physical plan properties whose effects are only noticeable at scale."""

import re
from functools import partialmethod

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from taxloom.operators import joins
from taxloom.queries import reporting, warehouse
from taxloom.schema import DIM_YEAR
from taxloom.sources.scratch import save
from tests.support import (
    create_df,
    settings,
    to_sorted_tuples,
    without_automatic_broadcasts,
)

MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def plans_of(spark, data_folder, monkeypatch, capsys):
    """Return a function that runs a query and captures the plans of its writes and result.

    Automatic broadcasts are disabled to simulate large tables.
    """

    def capture_plans(query, mode="formatted") -> str:
        def explain_and_write(writer, original_write, *args, **kwargs):
            writer._df.explain(mode)
            original_write(writer, *args, **kwargs)

        for method_name in ("parquet", "saveAsTable"):
            patched_write = partialmethod(
                explain_and_write, getattr(DataFrameWriter, method_name)
            )
            monkeypatch.setattr(DataFrameWriter, method_name, patched_write)
        aqe_disabled = settings(spark, {"spark.sql.adaptive.enabled": False})
        with without_automatic_broadcasts(spark), aqe_disabled:
            query(spark, str(data_folder / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return capture_plans


def get_shuffled_columns(plans: str) -> list[set[str]]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+]: (.*)", plans)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_refresh_shuffles_amount_columns_once(plans_of):
    shuffles = get_shuffled_columns(plans_of(warehouse.refresh_keeping_invalid_filings))
    assert sum("it_aa" in columns for columns in shuffles) == 1


def test_report_uses_column_pruning_and_predicate_pushdown(plans_of):
    plan = plans_of(reporting.report_top_losses)
    assert (
        "struct<contribuyente_key:bigint,tiempo_key:bigint,pfe_c_aa:decimal(20,4)>"
        in plan
    )
    assert "GreaterThan(pfe_c_aa,0.0000)" in plan


@pytest.mark.parametrize("max_rows", [2, joins.MAX_BROADCAST_KEYS + 1])
def test_anti_join_broadcasts_only_small_key_sets(spark, capsys, max_rows):
    def create_years_df(years) -> DataFrame:
        return save(create_df(spark, DIM_YEAR, [{"ejercicio": year} for year in years]))

    with without_automatic_broadcasts(spark):
        unmatched_df = joins.anti_join(
            create_years_df([5, 500]),
            create_years_df(range(100)),
            ["ejercicio"],
            max_rows,
        )
        unmatched_df.explain()
        assert to_sorted_tuples(unmatched_df, "ejercicio") == [(500,)]
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == (max_rows == 2)
