"""Read, parse and validate raw files and rows before loading."""

from pyspark.sql import DataFrame, SparkSession

from taxloom.operators import admission, chunks, cleaning
from taxloom.operators.rules import LOAD_RULES
from taxloom.operators.validation import join_cells_to_deliveries
from taxloom.plans.quarantine import quarantine_rows
from taxloom.reports import intake
from taxloom.schema import (
    CELL_COLUMNS,
    CSV_FILES,
    CSV_LINES,
    DELIVERIES,
    FILINGS,
    RAW_FILINGS,
)
from taxloom.sources.csv_archive import restore_csv_files
from taxloom.sources.csv_files import CsvText, read_csv_files
from taxloom.sources.scratch import Scratch
from taxloom.sources.snapshot import read_table, read_tables


def read_csv_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Restore and parse the archived CSV files, quarantining lines with too many fields.

    Source files may reorder, respell or omit columns; the result is normalized to a single schema.
    """
    csv_text = _restore_and_read_csv(spark, folder)
    csv_text.overlong_lines().write.parquet(
        f"{Scratch(spark, 'csv').path}/overlong_lines"
    )
    return csv_text.cells().selectExpr("delivery_id as file_id", *CELL_COLUMNS)


def csv_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations by CSV file and rule, and report the first offending row of each.

    Rows are validated as submitted and nothing is loaded, so a file can be fixed before any of its
    keys are stored.
    """
    csv_text = _restore_and_read_csv(spark, folder)
    return intake.count_violations_in_files(
        read_table(spark, folder, CSV_FILES), csv_text
    )


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each archived CSV file for header drift and malformed lines.

    A misspelled column would silently load as null, and a single line with too many fields fails
    the whole file.
    """
    return intake.audit_files(*read_tables(spark, folder, CSV_FILES, CSV_LINES))


def number_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each raw row a per-delivery sequence number, a chunk ID and a load sequence number.

    Tables are unordered, but deduplication and column nullification both depend on row order.
    """
    return chunks.number_source_rows(read_table(spark, folder, RAW_FILINGS))


def find_empty_or_zero_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns that are empty or all-zero in each chunk.

    The load nullifies these amount columns, which explains why submitted zeros are stored as null.
    """
    return chunks.find_unused_columns(
        read_table(spark, folder, RAW_FILINGS), [*CELL_COLUMNS, "nota"]
    )


def blanking_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Count the zeros and violations removed by nullifying all-zero columns, per delivery.

    A nullified total disables its cross-check, so some rows are valid only for that reason.
    """
    cells = join_cells_to_deliveries(
        *read_tables(spark, folder, RAW_FILINGS, DELIVERIES)
    )
    return chunks.measure_nullification_effects(cells, LOAD_RULES)


def conform_raw_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each raw row to a pending filing and count the values that fail conversion.

    Unparseable and overflowing amounts become null instead of failing the job; the counts make that
    data loss visible.
    """
    return cleaning.conform_cells(read_table(spark, folder, RAW_FILINGS))


def validate_without_loading(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every raw row as submitted, without loading it.

    This dry run lets senders fix an invalid row before it is stored and blocks its key.
    """
    return intake.dry_run(*read_tables(spark, folder, RAW_FILINGS, DELIVERIES))


def quarantine_unstorable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows that staging would reject, with their rejection reason and raw values.

    These rows have an invalid key or an overflowing amount. Raw values are preserved for later
    correction.
    """
    cells = read_table(spark, folder, RAW_FILINGS)
    rejected = quarantine_rows(cells, f"{Scratch(spark, 'quarantine').path}/rows")
    return rejected.select("row_id", "delivery_id", "column_name", "reason", "snapshot")


def admit_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row's load disposition and, for duplicates, the record that has its key.

    Useful for explaining to a sender why a row was not loaded.
    """
    return admission.admit_first_rows(*read_tables(spark, folder, RAW_FILINGS, FILINGS))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find the (taxpayer, year) keys submitted with more than one distinct set of amounts.

    The load silently keeps the first version, so the other versions' amounts are lost.
    """
    return intake.find_conflicting_duplicates(
        *read_tables(spark, folder, RAW_FILINGS, FILINGS)
    )


def _restore_and_read_csv(spark: SparkSession, folder: str) -> CsvText:
    archive = read_tables(spark, folder, CSV_FILES, CSV_LINES)
    return read_csv_files(
        spark, restore_csv_files(*archive, f"{Scratch(spark, 'csv').path}/files")
    )
