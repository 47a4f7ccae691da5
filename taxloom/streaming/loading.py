"""Streaming ingestion into the staging tables.

Each micro-batch runs as a regular load with its own idempotency key, so filings, errors and runs
are stored exactly once across restarts. Deduplication keys in staging never expire.
"""

import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxloom.plans.csv_load import load_csv_files
from taxloom.plans.load import DEFAULT_SETTINGS, Load, LoadSettings
from taxloom.schema import JOURNAL_TABLES, STAGING_TABLES, TableSpec
from taxloom.sources.catalog import Database
from taxloom.sources.csv_files import CsvFile
from taxloom.sources.scratch import Scratch
from taxloom.streaming.batches import Progress

_FILE_FOLDER_PATTERN = re.compile(
    r".*/file_id=(-?\d{1,19})/expected_year=(-?\d{1,9})(?=/)"
)

FILE_ARRIVALS = TableSpec(
    "file_arrivals",
    {
        "logid": "bigint",
        "file_id": "bigint",
        "file_path": "string",
        "failed": "boolean",
        "stored_valid": "bigint",
        "stored_invalid": "bigint",
        "duplicates": "bigint",
        "rejected": "bigint",
        "batch_id": "bigint",
    },
)

FILING_SOURCES = TableSpec(
    "filing_sources",
    {
        "id_declaracion": "bigint",
        "delivery_id": "bigint",
        "row_id": "bigint",
        "batch_id": "bigint",
    },
)

QUARANTINE = TableSpec(
    "quarantine",
    {
        "row_id": "bigint",
        "delivery_id": "bigint",
        "snapshot": "string",
        "batch_id": "bigint",
    },
)

# A row stream never sees a complete delivery, so its all-zero amounts are not set to null.
ARRIVAL_ORDER_SETTINGS = LoadSettings(chunk_rows=None, by_arrival=True)


def watch_csv_folder(
    inbox: str,
    database: Database,
    progress: Progress,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Load each CSV file that arrives in ``inbox`` and record its row counts in ``file_arrivals``.

    A file, or all of its parts at once, must be moved into a directory whose path contains
    ``file_id=<n>/expected_year=<year>``. Every arrival is logged as a run. A corrupt, empty or
    misplaced file fails without affecting the others, and a valid copy sent later loads normally.
    """

    def load_batch(_: DataFrame, batch_id: int) -> None:
        csv_files = _group_into_files(progress.files_of(database.spark, batch_id))
        summary = load_csv_files(
            database, csv_files, settings, progress.load_key(batch_id)
        )
        file_id = F.regexp_extract(
            "file_path", _FILE_FOLDER_PATTERN.pattern, 1
        ).try_cast("bigint")
        arrivals = summary.withColumns(
            {"file_id": file_id, "failed": F.col("failure").isNotNull()}
        )
        _append_idempotently(database, FILE_ARRIVALS, arrivals, batch_id)

    database.create([*STAGING_TABLES, *JOURNAL_TABLES, FILE_ARRIVALS])
    # The stream only discovers new files. The load reads them, so a corrupt file cannot fail the query.
    new_files = database.spark.readStream.text(inbox, recursiveFileLookup=True)
    return progress.start(new_files, load_batch)


def load_arriving_rows(
    cells: DataFrame,
    deliveries: DataFrame,
    database: Database,
    progress: Progress,
    settings: LoadSettings = ARRIVAL_ORDER_SETTINGS,
) -> StreamingQuery:
    """Load a stream of raw rows that arrive in ``row_id`` order.

    ``filing_sources`` records each filing's source row. Rows that cannot be stored go to ``quarantine``.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_deliveries = deliveries.join(
            batch_df.select("delivery_id").distinct(), "delivery_id", "semi"
        )
        with Scratch(database.spark, "load"):
            load = Load(
                database,
                batch_deliveries,
                batch_df,
                settings,
                progress.load_key(batch_id),
            )
            load.run()
            _append_idempotently(database, FILING_SOURCES, load.admitted, batch_id)
            _append_idempotently(
                database, QUARANTINE, load.rows.filter("not storable"), batch_id
            )

    database.create([*STAGING_TABLES, *JOURNAL_TABLES, FILING_SOURCES, QUARANTINE])
    return progress.start(cells, load_batch)


def _append_idempotently(
    database: Database, spec: TableSpec, df: DataFrame, batch_id: int
) -> None:
    batch_df = df.withColumn("batch_id", F.lit(batch_id))
    database.append_absent(spec, batch_df, among=F.col("batch_id") == batch_id)


def _group_into_files(paths: list[str]) -> list[CsvFile]:
    """Group paths into one ``CsvFile`` per directory, in ``file_id`` order. Misplaced paths get one each."""
    parts_by_file = defaultdict(list)
    for path in paths:
        match = _FILE_FOLDER_PATTERN.match(path)
        parts_by_file[
            (int(match[1]), match[0], int(match[2])) if match else (0, path, None)
        ].append(path)
    return [
        CsvFile(index, folder, year, label=part_paths[0], parts=tuple(part_paths))
        for index, ((_, folder, year), part_paths) in enumerate(
            sorted(parts_by_file.items())
        )
    ]
