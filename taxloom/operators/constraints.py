"""Check the key constraints that a relational database would enforce but Parquet does not."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from taxloom.functions.sql_text import quoted
from taxloom.schema import TableSpec


def check_constraints(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return one row per primary, natural and foreign key constraint, with its violation count."""
    checks = []
    for spec, df in tables.items():
        checks.append(check_unique(df, [spec.primary_key], spec.name, "primary_key"))
        if spec.natural_key:
            checks.append(check_unique(df, spec.natural_key, spec.name, "natural_key"))
        for column, parent_spec in spec.foreign_keys.items():
            parent_keys = tables[parent_spec].select(parent_spec.primary_key)
            checks.append(check_foreign_key(df, column, parent_keys, spec.name))
    return reduce(DataFrame.unionByName, checks)


def check_unique(
    df: DataFrame, key_columns: Sequence[str], table_name: str, check_name: str
) -> DataFrame:
    """Count the rows whose key is duplicated or contains a null."""
    violation_condition = " or ".join(
        ["count > 1", *(f"{column} is null" for column in key_columns)]
    )
    return _summarize_violations(
        df.groupBy(*key_columns).count(), violation_condition, table_name, check_name
    )


def check_foreign_key(
    df: DataFrame, column: str, parent_keys: DataFrame, table_name: str
) -> DataFrame:
    """Count the orphan rows, whose non-null ``column`` has no match in ``parent_keys``."""
    distinct_keys = (
        parent_keys.toDF(column).distinct().selectExpr(column, "true as found")
    )
    key_counts = df.groupBy(column).count().join(distinct_keys, column, "left")
    return _summarize_violations(
        key_counts, f"{column} is not null and found is null", table_name, column
    )


def _summarize_violations(
    key_counts: DataFrame, violation_condition: str, table_name: str, check_name: str
) -> DataFrame:
    return key_counts.selectExpr(
        f"{quoted(table_name)} as table_name",
        f"{quoted(check_name)} as check_name",
        "zeroifnull(sum(count)) as rows_checked",
        f"zeroifnull(sum(count) filter (where {violation_condition})) as violations",
    )
