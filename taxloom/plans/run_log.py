"""The run log: one row per file load attempt, opened before the load and closed after it."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from taxloom.schema import ERRORS, FILINGS, RECEIPTS, RUNS, TICKETS, RunStatus
from taxloom.sources.catalog import Database
from taxloom.sources.scratch import checkpoint

DEFAULT_USER = "etl_script"

_LAST_ID_COLUMNS = ["last_run", "last_filing", "last_error"]


class LoadKeyConflictError(RuntimeError):
    """A load's idempotency key has already been used for different files or rows."""


@dataclass(frozen=True)
class LoadTicket:
    """The state needed to replay a load deterministically: its start time and id high-water marks.

    ``listing`` is a fingerprint of the load's file names.
    """

    key: str
    listing: str
    started: str
    last_run: int
    last_filing: int
    last_error: int
    run_count: int

    def time(self) -> Column:
        return F.lit(self.started).cast("timestamp_ntz")

    def has_run(self) -> Column:
        return F.col("logid").between(self.last_run + 1, self.last_run + self.run_count)

    def store(self, database: Database) -> None:
        arrow_table = pa.Table.from_pylist([asdict(self)])
        database.append(TICKETS, database.spark.createDataFrame(arrow_table))


@dataclass(frozen=True)
class LoadAttempt:
    """A load's ticket and the progress of any previous attempt with that ticket."""

    ticket: LoadTicket
    was_opened: bool = False
    was_closed: bool = False


def begin_attempt(
    database: Database, key: str | None, listing: str, run_count: int, started_at: str
) -> LoadAttempt:
    """Resume a matching load if it is the most recent and is unfinished; otherwise start a new one.

    Loads are matched by idempotency ``key``, falling back to ``listing``. With a key, a finished
    load is also recognised, unless it was abandoned.
    """
    journal = _read_journal(database, key or listing)
    if journal.earlier:
        ticket = LoadTicket(**journal.earlier.ticket.asDict())
        ticket_runs = database.read(RUNS).filter(ticket.has_run())
        state = _compute_max_values(
            ticket_runs.select(
                (F.col("estadogeneral") == RunStatus.OPEN).alias("is_open")
            ),
            database.read(RECEIPTS)
            .filter(ticket.has_run())
            .selectExpr("true as has_ended"),
        )
        is_latest = ticket.last_run + ticket.run_count == journal.last_run
        is_closed = (
            key is not None and state.has_ended is True and state.is_open is False
        )
        if is_closed or state.is_open and is_latest:
            if ticket.listing != listing:
                raise LoadKeyConflictError(
                    f"the key {key} belongs to a load of other files"
                )
            return LoadAttempt(ticket, True, is_closed)
    return LoadAttempt(
        LoadTicket(
            key or listing,
            listing,
            started_at,
            *_scan_max_ids(database, journal),
            run_count,
        )
    )


def record_max_ids(database: Database) -> None:
    """Record the id high-water marks before rows are deleted, so later loads never reuse ids."""
    LoadTicket("", "", "", *get_max_ids(database), run_count=0).store(database)


def get_max_ids(database: Database) -> tuple[int, int, int]:
    """Return the highest run, filing and error ids ever assigned."""
    return _scan_max_ids(database, _read_journal(database, None))


def build_started_runs(
    deliveries: DataFrame, ticket: LoadTicket, user: str | None
) -> DataFrame:
    """Build a load's open run log rows from deliveries that already have a ``logid``."""
    run_user = F.nullif(
        F.lit(user) if user is not None else F.current_user(), F.lit("")
    )
    return deliveries.select(
        "logid",
        F.substring_index("file_path", "/", -1).alias("nombrearchivo"),
        ticket.time().alias("fechahorainicio"),
        F.lit(RunStatus.OPEN).alias("estadogeneral"),
        F.coalesce(run_user, F.lit(DEFAULT_USER)).alias("usuarioejecucion"),
    )


def derive_run_status() -> Column:
    """Derive a run's status from its counts. Any row not stored as valid counts as an error."""
    return (
        F.when(F.col("failure").isNotNull(), RunStatus.FAILED)
        .when(F.col("rows_read") == F.col("stored_valid"), RunStatus.COMPLETED)
        .otherwise(RunStatus.COMPLETED_WITH_ERRORS)
    )


def close_runs(runs: DataFrame, summary: DataFrame, ended_at: str) -> DataFrame:
    """Return the run log with the runs in a load's ``summary`` closed."""
    summary_message = F.format_string(
        "Read %d rows: %d stored as valid, %d as invalid, %d duplicates, %d rejected.",
        "rows_read",
        "stored_valid",
        "stored_invalid",
        "duplicates",
        "rejected",
    )
    updates = {
        "fechahorafin": F.lit(ended_at).cast("timestamp_ntz"),
        "estadogeneral": F.col("estadogeneral"),
        "totalregistrosarchivo": F.col("rows_read"),
        "registrosprocesados": F.col("rows_read"),
        "registrosvalidoscargados": F.col("stored_valid"),
        "registrosinvalidos": F.col("rows_read") - F.col("stored_valid"),
        "mensaje": F.coalesce("failure", summary_message),
    }
    updates_struct = F.struct(
        *[value.alias(name) for name, value in updates.items()]
    ).alias("ending")
    return runs.join(
        summary.select("logid", updates_struct), "logid", "left"
    ).withColumns({name: F.coalesce(f"ending.{name}", name) for name in updates})


def close_stuck_runs(database: Database) -> DataFrame:
    """Mark runs left open by a crash as failed, and return their ids.

    The end time is the later of the run's start time and its last logged error. Must not be called
    while a load is running.
    """
    runs = database.read(RUNS)
    last_error_times = (
        database.read(ERRORS)
        .groupBy(F.col("logid_fk").alias("logid"))
        .agg(F.max("fechahoraerror").alias("last_error"))
    )
    is_stuck = F.col("estadogeneral").eqNullSafe(RunStatus.OPEN)
    closed_runs = checkpoint(
        runs.filter(is_stuck)
        .join(last_error_times, "logid", "left")
        .withColumns(
            {
                "estadogeneral": F.lit(RunStatus.FAILED),
                "fechahorafin": F.greatest("fechahorainicio", "last_error"),
                "mensaje": F.lit(
                    "The load stopped before its end; the run was closed later."
                ),
            }
        )
        .drop("last_error")
    )
    database.revise(
        RUNS, closed_runs, lambda df: df.filter(~is_stuck).unionByName(closed_runs)
    )
    return closed_runs.select("logid")


def _read_journal(database: Database, key: str | None) -> Row:
    """Return the recorded id high-water marks and, as ``earlier``, the latest ticket for ``key``."""
    sortable_ticket = F.struct(
        "last_run", "started", F.struct(*TICKETS.columns).alias("ticket")
    )
    matching_ticket = F.when(F.col("key") == key, sortable_ticket).alias("earlier")
    return _compute_max_values(
        database.read(TICKETS).select(
            F.expr("last_run + run_count as last_run"),
            "last_filing",
            "last_error",
            matching_ticket,
        ),
        database.read(RECEIPTS)
        .withColumnRenamed("logid", "last_run")
        .select(_LAST_ID_COLUMNS),
        database.read(RUNS).selectExpr("logid as last_run"),
    )


def _scan_max_ids(database: Database, journal: Row) -> tuple[int, int, int]:
    """Return the maximum run, filing and error ids, scanning above the recorded high-water marks.

    Parquet statistics let Spark skip files that contain no higher ids.
    """
    filings = database.read(FILINGS)
    errors = database.read(ERRORS)

    def select_ids_above(df: DataFrame, id_col: str, mark_col: str) -> DataFrame:
        return df.filter(F.col(id_col) > journal[mark_col]).selectExpr(
            f"{id_col} as {mark_col}"
        )

    scanned_max = _compute_max_values(
        select_ids_above(filings, "id_declaracion", "last_filing"),
        # Treat ids referenced by orphaned errors as used, or those errors would link to new filings.
        select_ids_above(errors, "id_declaracion_fk", "last_filing"),
        select_ids_above(errors, "errorid", "last_error"),
    )
    return journal.last_run, *(
        max(journal[name], scanned_max[name]) for name in _LAST_ID_COLUMNS[1:]
    )


def _compute_max_values(*dfs: DataFrame) -> Row:
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return (
        union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])
        .fillna(0)
        .first()
    )
