"""Tests that a purge counts the rows of all tables in a single Spark action."""

import pyarrow.parquet as pq

from taxloom.queries.maintenance import purge_tables
from taxloom.schema import TABLES
from tests.support import create_arrow_table, to_sorted_tuples


def test_all_tables_are_counted_in_one_action(spark, tmp_path, monkeypatch):
    for row_count, spec in enumerate(TABLES):
        pq.write_table(
            create_arrow_table(spec, [{}] * row_count),
            tmp_path / f"{spec.name}.parquet",
        )
    df_class = type(spark.range(0))
    recorded_actions = []

    def spy_on(action):
        def record_and_run(df):
            if df.inputFiles():
                recorded_actions.append(action)
            return action(df)

        return record_and_run

    for method_name in ("count", "collect"):
        monkeypatch.setattr(
            df_class, method_name, spy_on(getattr(df_class, method_name))
        )
    summary_df = purge_tables(spark, str(tmp_path))
    assert len(recorded_actions) == 1
    assert to_sorted_tuples(summary_df) == sorted(
        (spec.name, row_count, 0, len(spec.columns))
        for row_count, spec in enumerate(TABLES)
    )
