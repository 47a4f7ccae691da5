"""Ingest CSV files into staging, as new filings or as corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxloom.plans.corrections import merge_corrections
from taxloom.plans.load import DEFAULT_SETTINGS, LoadSettings, load_deliveries
from taxloom.plans.maintenance import reload_year
from taxloom.sources.catalog import Database
from taxloom.sources.csv_files import CsvFile, build_manifest, read_csv_files
from taxloom.sources.scratch import Scratch

_EMPTY_FILE_MESSAGE = "The file is empty."
_MISSING_YEAR_MESSAGE = "No fiscal year is declared for the file."


def load_csv(
    database: Database,
    path: str,
    expected_year: int,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load one CSV file, or a directory of part files, for a fiscal year and return its summary."""
    return load_csv_files(database, [CsvFile(1, path, expected_year)], settings)


def load_csv_files(
    database: Database,
    files: Sequence[CsvFile],
    settings: LoadSettings = DEFAULT_SETTINGS,
    key: str | None = None,
) -> DataFrame:
    """Load CSV files in id order, one run per file, and return one summary row per file.

    Runs are opened before any file is read. A failed file is logged and does not block the others.
    """
    spark = database.spark
    return load_deliveries(
        database,
        _build_deliveries(spark, files),
        lambda: _read_cells_and_failures(spark, files),
        settings,
        key,
    )


def correct_from_csv_files(database: Database, files: Sequence[CsvFile]) -> DataFrame:
    """Run ``merge_corrections`` on CSV files; if any file fails, nothing is changed."""
    with Scratch(database.spark, "csv"):
        return merge_corrections(database, *_read_files_strict(database.spark, files))


def reload_year_from_csv_files(
    database: Database, year: int, files: Sequence[CsvFile]
) -> DataFrame:
    """Run ``reload_year`` on CSV files; if any file fails, nothing is deleted."""
    with Scratch(database.spark, "csv"):
        return reload_year(
            database, year, *_read_files_strict(database.spark, files)
        ).summary


def _build_deliveries(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    return build_manifest(spark, files).withColumnRenamed("file_id", "delivery_id")


def _read_cells_and_failures(
    spark: SparkSession, files: Sequence[CsvFile]
) -> tuple[DataFrame, dict[int, str]]:
    """Return the cells and a mapping from file id to failure reason.

    A line with too many fields fails the whole file, because its columns may be misaligned.
    """
    missing_year_failures = {
        file.file_id: _MISSING_YEAR_MESSAGE
        for file in files
        if file.expected_year is None
    }
    csv_data = read_csv_files(
        spark, [file for file in files if file.file_id not in missing_year_failures]
    )
    header_line = F.col("header_line")
    overlong_line = F.col("overlong_line")
    failure_reason = (
        F.when(header_line.isNull(), _EMPTY_FILE_MESSAGE)
        .when(header_line.contains("\r"), "The lines end in neither LF nor CRLF.")
        .when(
            overlong_line.isNotNull(),
            F.format_string("Line %d has too many fields.", overlong_line),
        )
    )
    failures = (
        {file.file_id: _EMPTY_FILE_MESSAGE for file in files}
        | missing_year_failures
        | csv_data.unreadable
    )
    failures.update(csv_data.headers.select("file_id", failure_reason).collect())
    return csv_data.cells(), {
        file_id: reason for file_id, reason in failures.items() if reason
    }


def _read_files_strict(
    spark: SparkSession, files: Sequence[CsvFile]
) -> tuple[DataFrame, DataFrame]:
    cells, failures = _read_cells_and_failures(spark, files)
    for file in files:
        if file.file_id in failures:
            raise ValueError(f"{file.logged_path}: {failures[file.file_id]}")
    return _build_deliveries(spark, files), cells
