"""Replay tables through the streaming jobs, restarting the jobs between input batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from taxloom.schema import (
    AMOUNT_COLUMNS,
    CELL_COLUMNS,
    CSV_FILES,
    CSV_LINES,
    DELIVERIES,
    DIM_YEAR,
    ERRORS,
    FACTS,
    FILINGS,
    KEY_COLUMNS,
    RAW_FILINGS,
)
from taxloom.sources.snapshot import (
    ScratchDatabase,
    read_table,
    read_tables,
    create_working_copy,
)
from taxloom.streaming import loading, monitors
from taxloom.streaming.replay import Replay


def stream_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archived CSV files from a watched folder and return row counts per file.

    Loads start automatically as files arrive, and no file is loaded twice after a restart.
    """
    database = create_working_copy(spark, folder, FILINGS)
    replay = Replay(spark)
    inbox = replay.csv_inbox(*read_tables(spark, folder, CSV_FILES, CSV_LINES))
    replay.play(partial(loading.watch_csv_folder, inbox, database))
    return database.read(loading.FILE_ARRIVALS).selectExpr(
        "file_id",
        "failed",
        "stored_valid + stored_invalid as stored",
        "duplicates",
        "rejected",
    )


def stream_load_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw rows into staging and return the newly inserted filings.

    Rows are deduplicated against the staging table, so duplicates are dropped however late they
    arrive.
    """
    database = create_working_copy(spark, folder, FILINGS)
    replay = Replay(spark)
    raw_filings, deliveries = read_tables(spark, folder, RAW_FILINGS, DELIVERIES)
    stream = replay.in_order(
        "cells", raw_filings.select("row_id", "delivery_id", *CELL_COLUMNS), "row_id"
    )
    replay.play(partial(loading.load_arriving_rows, stream, deliveries, database))
    return (
        database.read(FILINGS)
        .join(database.read(loading.FILING_SOURCES), "id_declaracion")
        .select(*KEY_COLUMNS, "row_id", "estadovalidacion", *AMOUNT_COLUMNS)
    )


def stream_intake_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming rows by delivery and day.

    Rejected rows and unexpected years are visible while a delivery is still in progress.
    Late-arriving rows are counted by event time (the day they were sent).
    """
    database = ScratchDatabase(spark)
    replay = Replay(spark)
    raw_filings, deliveries = read_tables(spark, folder, RAW_FILINGS, DELIVERIES)
    stream = replay.scattered("cells", raw_filings.drop("nota"), "row_id")
    replay.play(partial(monitors.monitor_intake, stream, deliveries, database))
    return database.read(monitors.INTAKE_COUNTS)


def stream_error_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming errors by code over one-hour sliding windows.

    A load with many errors is visible within 15 minutes instead of only after it finishes.
    """
    database = ScratchDatabase(spark)
    replay = Replay(spark)
    errors = read_table(spark, folder, ERRORS).select(
        "errorid", "id_declaracion_fk", "codigoerror", "fechahoraerror"
    )
    stream = replay.scattered("errors", errors, "errorid")
    replay.play(partial(monitors.count_errors_by_window, stream, database))
    return database.read(monitors.ERROR_WINDOWS)


def stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count filings by quality category from out-of-order streams of filings and errors.

    The counts stay up to date between warehouse refreshes and include filings that are dropped
    from the fact table.
    """
    database = ScratchDatabase(spark)
    replay = Replay(spark)
    filings, errors = read_tables(spark, folder, FILINGS, ERRORS)
    filings = filings.select("id_declaracion", "ejercicio", "estadovalidacion")
    errors = errors.select("errorid", "id_declaracion_fk", "codigoerror")
    streams = (
        replay.scattered("filings", filings, "id_declaracion"),
        replay.scattered("errors", errors, "errorid"),
    )
    replay.play(partial(monitors.count_filings_by_quality, *streams, database))
    return database.read(monitors.QUALITY_COUNTS).drop("batch_id")


def stream_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update yearly totals from a stream of facts.

    Each micro-batch is added to the stored totals exactly once, so facts are never reprocessed.
    """
    database = ScratchDatabase(spark)
    replay = Replay(spark)
    facts, years = read_tables(spark, folder, FACTS, DIM_YEAR)
    facts = facts.select("declaracion_key", "tiempo_key", "it_aa", "rfis_c_aa")
    stream = replay.scattered("facts", facts, "declaracion_key")
    replay.play(partial(monitors.total_facts_by_year, stream, years, database))
    return database.read(monitors.YEARLY_TOTALS).drop("batch_id")
