"""Read-only data quality checks on files and raw rows before they are loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.functions.amounts import amounts_digest
from taxloom.functions.csv_fields import count_fields, parse_header_names
from taxloom.functions.sql_text import string_array_column
from taxloom.operators.cleaning import pack_cells, parse_cells, unpack_amounts
from taxloom.operators.rules import LOAD_RULES, Rule
from taxloom.operators.validation import (
    validate_cells,
    is_valid,
    join_cells_to_deliveries,
    derive_status,
)
from taxloom.schema import CELL_COLUMNS, KEY_COLUMNS
from taxloom.sources.csv_files import CsvText


def audit_files(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Report schema drift in ``header_line`` and malformed line counts for each ``file_id``.

    A null header means that the file was unreadable. It is marked as not loadable and its other
    metrics are null.
    """
    expected_columns = string_array_column(CELL_COLUMNS)
    header_columns = F.expr(parse_header_names("header_line"))
    schema_drift = headers.filter("header_line is not null").select(
        "file_id",
        F.size(header_columns).alias("header_fields"),
        F.filter(
            expected_columns, lambda name: ~F.array_contains(header_columns, name)
        ).alias("absent_columns"),
        F.filter(
            header_columns, lambda name: ~F.array_contains(expected_columns, name)
        ).alias("unknown_columns"),
    )
    field_count = F.expr(
        f"if(line_text = '', null, {count_fields('line_text')}) as width"
    )
    line_conditions = {
        "line_count": "true",
        "empty_lines": "width is null",
        "short_lines": "width < header_fields",
        "overlong_lines": "width > header_fields",
    }
    file_metrics = (
        schema_drift.join(
            lines.groupBy("file_id", field_count).count(), "file_id", "left"
        )
        .groupBy(schema_drift.columns)
        .agg(
            *[
                F.expr(f"sum(if({condition}, count, 0)) as {name}")
                for name, condition in line_conditions.items()
            ]
        )
        .fillna(0)
    )
    return (
        headers.select("file_id")
        .join(file_metrics, "file_id", "left")
        .withColumn("loadable", F.col("overlong_lines").eqNullSafe(0))
    )


def dry_run(
    raw_filings: DataFrame, deliveries: DataFrame, rules: Sequence[Rule] = LOAD_RULES
) -> DataFrame:
    """Validate the raw rows as received and return each row's status and error codes."""
    error_codes = string_array_column(rule.code for rule in rules)
    return validate_cells(
        join_cells_to_deliveries(raw_filings, deliveries), rules
    ).select(
        "row_id",
        "delivery_id",
        derive_status(is_valid()).alias("estadovalidacion"),
        F.transform(
            "violations", lambda violation: F.get(error_codes, violation["rule"])
        ).alias("codes"),
    )


def count_violations_in_files(
    manifest: DataFrame, csv_text: CsvText, rules: Sequence[Rule] = LOAD_RULES
) -> DataFrame:
    """Count rule violations by file, field and error code, as feedback for senders.

    ``first_row`` is the first violating row in each group.
    """
    deliveries = manifest.withColumnRenamed("file_id", "delivery_id")
    return (
        validate_cells(
            join_cells_to_deliveries(csv_text.cells(), deliveries, "row_seq"), rules
        )
        .select("delivery_id", "row_seq", F.inline("violations"))
        .groupBy(
            F.col("delivery_id").alias("file_id"),
            F.get(string_array_column(rule.field for rule in rules), "rule").alias(
                "nombrecampo"
            ),
            F.get(string_array_column(rule.code for rule in rules), "rule").alias(
                "codigoerror"
            ),
        )
        .agg(F.count("*").alias("violations"), F.min("row_seq").alias("first_row"))
    )


def find_conflicting_duplicates(
    raw_filings: DataFrame, filings: DataFrame
) -> DataFrame:
    """Find keys with conflicting amounts across the storable raw rows and the stored filings.

    A load silently keeps the first version of each key, so the other versions' amounts are lost.
    """

    def select_versions(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select(
            *KEY_COLUMNS,
            "it_aa",
            amounts_digest().alias("version"),
            F.lit(is_stored).alias("stored"),
        )

    storable_rows = unpack_amounts(
        parse_cells(pack_cells(raw_filings)).filter("storable"), *KEY_COLUMNS
    )
    return (
        select_versions(storable_rows, is_stored=False)
        .unionByName(select_versions(filings, is_stored=True))
        .groupBy(*KEY_COLUMNS, "version", "it_aa")
        .agg(
            F.count_if(~F.col("stored")).alias("rows"),
            F.bool_or("stored").alias("stored"),
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("versions"),
            F.sum("rows").alias("raw_rows"),
            F.bool_or("stored").alias("already_stored"),
            F.min("it_aa").alias("min_income"),
            F.max("it_aa").alias("max_income"),
        )
        .filter("versions > 1")
    )
