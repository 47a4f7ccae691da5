"""Run the jobs and reports from a shell, or through ``spark-submit taxloom/__main__.py``."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from taxloom.analytics import models
from taxloom.operators.constraints import check_constraints
from taxloom.operators.star import Star
from taxloom.plans import (
    corrections,
    csv_load,
    exchange,
    maintenance,
    run_log,
    warehouse,
)
from taxloom.reports import intake, staging, star
from taxloom.schema import (
    DIM_QUALITY,
    DIM_TAXPAYER,
    DIM_YEAR,
    ERRORS,
    FACTS,
    FILINGS,
    RUNS,
    TABLES,
    RunStatus,
)
from taxloom.session import session_builder
from taxloom.sources import exports, files
from taxloom.sources.catalog import Database
from taxloom.sources.csv_files import CsvFile, build_manifest, read_csv_files
from taxloom.sources.jdbc import CONF_PREFIX, Connection
from taxloom.sources.scratch import Scratch
from taxloom.streaming.batches import Progress
from taxloom.streaming.loading import watch_csv_folder

Command = Callable[[Database, Namespace], int | None]

# Each report, and the tables that it takes.
REPORTS = {
    "recent-runs": (staging.recent_runs, [RUNS]),
    "status-counts": (staging.status_counts, [FILINGS, ERRORS]),
    "error-frequency": (staging.error_frequency, [ERRORS, RUNS]),
    "error-samples": (staging.error_samples, [FILINGS, ERRORS, RUNS]),
    "duplicate-keys": (staging.duplicate_keys, [FILINGS]),
    "years": (star.list_years, [FACTS, DIM_YEAR]),
    "fact-count": (star.fact_count, [FACTS]),
    "fact-sample": (star.fact_sample, [FACTS, DIM_TAXPAYER, DIM_YEAR, DIM_QUALITY]),
    "yearly-totals": (star.yearly_totals, [FACTS, DIM_YEAR]),
    "quality-distribution": (star.quality_distribution, [FACTS, DIM_YEAR, DIM_QUALITY]),
    "tax-by-quality": (star.tax_by_quality, [FACTS, DIM_YEAR, DIM_QUALITY]),
    "top-losses": (star.top_losses, [FACTS, DIM_TAXPAYER, DIM_YEAR]),
    "profit-sharing": (star.profit_sharing, [FACTS, DIM_YEAR]),
}
REPORT_OPTIONS = {"run_id": int, "code": str, "year": int, "count": int}


def check(database: Database, options: Namespace) -> None:
    """Audit CSV files and count their violations, storing nothing."""
    spark = database.spark
    given = _get_csv_files(options)
    with Scratch(spark, "csv"):
        listed = build_manifest(spark, given)
        text = read_csv_files(spark, given)
        headers = listed.join(text.headers, "file_id", "left")
        _write_or_show(intake.audit_files(headers, text.lines), options, "files")
        violations = intake.count_violations_in_files(listed, text)
        _write_or_show(
            violations.orderBy("file_id", "first_row", "nombrecampo"),
            options,
            "violations",
        )


def load(database: Database, options: Namespace) -> int:
    """Load CSV files into staging; exits with 1 if any of them failed."""
    summary = csv_load.load_csv_files(database, _get_csv_files(options))
    _write_or_show(summary, options)
    return (
        0 if summary.filter(summary.estadogeneral == RunStatus.FAILED).isEmpty() else 1
    )


def correct(database: Database, options: Namespace) -> None:
    """Let the valid rows of CSV files replace faulty filings, or add new ones."""
    changes = csv_load.correct_from_csv_files(database, _get_csv_files(options))
    _write_or_show(changes.groupBy("action").count(), options)


def watch(database: Database, options: Namespace) -> None:
    """Load the CSV files that have reached a folder since the last call."""
    watch_csv_folder(
        options.inbox, database, Progress(options.progress)
    ).awaitTermination()


def refresh(database: Database, options: Namespace) -> None:
    """Rebuild the star schema from staging."""
    print(warehouse.refresh_warehouse(database, options.keep_unmapped))


def merge(database: Database, options: Namespace) -> None:
    """Bring the star schema up to date and keep its keys."""
    _write_or_show(
        warehouse.merge_into_warehouse(database).groupBy("action").count(), options
    )


def report(database: Database, options: Namespace) -> None:
    """Show one of the standard reports."""
    function, specs = REPORTS[options.name]
    given = {
        name: value for name, value in vars(options).items() if name in REPORT_OPTIONS
    }
    if unknown := given.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(
            f"the report {options.name} takes no {', '.join(sorted(unknown))}"
        )
    _write_or_show(function(*map(database.read, specs), **given), options)


def sql(database: Database, options: Namespace) -> None:
    """Run a Spark SQL query; the tables also go by their relational names."""
    database.create_views().spark.catalog.setCurrentDatabase(database.name)
    _write_or_show(database.spark.sql(options.query), options)


def risk(database: Database, options: Namespace) -> None:
    """Estimate from earlier years the risk that each filing of a year is invalid."""
    risks = models.predict_invalid_filings(database.read(FILINGS), options.year)
    _write_or_show(risks.scores.orderBy("risk", ascending=False), options)
    print(risks)


def forecast(database: Database, options: Namespace) -> None:
    """Predict each taxpayer's income in a year from the years before."""
    predicted = models.forecast_income(database.read(FILINGS), options.year)
    _write_or_show(predicted.forecasts, options)
    print(predicted)


def audit(database: Database, options: Namespace) -> None:
    """Count the violations of primary, unique and foreign keys."""
    _write_or_show(
        check_constraints({spec: database.read(spec) for spec in TABLES}), options
    )


def revalidate(database: Database, options: Namespace) -> None:
    """Set each stored filing's status from its amounts."""
    changes = corrections.revalidate_filings(database)
    _write_or_show(changes.groupBy("old_status", "new_status").count(), options)


def close_stuck_runs(database: Database, options: Namespace) -> None:
    """Mark the runs that a crash left open as failed."""
    _write_or_show(run_log.close_stuck_runs(database), options)


def abandon_loads(database: Database, options: Namespace) -> None:
    """Give up the loads that stopped, and unlink their errors from filings never written."""
    _write_or_show(maintenance.abandon_loads(database), options)


def undo_run(database: Database, options: Namespace) -> None:
    """Delete a finished run with its errors and the filings that it stored."""
    maintenance.undo_run(database, options.run_id)


def reload_year(database: Database, options: Namespace) -> None:
    """Withdraw a fiscal year and load CSV files in its place."""
    _write_or_show(
        csv_load.reload_year_from_csv_files(
            database, options.year, _get_csv_files(options)
        ),
        options,
    )


def delete_broken_runs(database: Database, _: Namespace) -> None:
    """Delete failed and unfinished runs, and their errors, from the log."""
    maintenance.delete_broken_runs(database)


def withdraw_year(database: Database, options: Namespace) -> None:
    """Delete a fiscal year's filings and their errors from staging."""
    maintenance.withdraw_year(database, options.year)


def purge(database: Database, _: Namespace) -> None:
    """Empty all seven tables."""
    maintenance.purge(database)


def unused_folders(database: Database, _: Namespace) -> None:
    """List the folders that no table uses any more."""
    for folder in database.unused_folders():
        print(folder)


def export_facts(database: Database, options: Namespace) -> None:
    """Write the star schema as one flat Parquet data set by year."""
    print(
        exports.export_flat_facts(Star.read(database.read).flat(), options.destination)
    )


def export_csv(database: Database, options: Namespace) -> None:
    """Write the valid filings as CSV files by year."""
    print(exports.export_yearly_csv(database.read(FILINGS), options.destination))


def import_staging(database: Database, _: Namespace) -> None:
    """Fill empty staging from a relational database."""
    exchange.import_staging(database, _get_connection(database))


def publish_star(database: Database, _: Namespace) -> None:
    """Replace the star schema in a relational database by this one."""
    exchange.publish_star(database, _get_connection(database))


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="taxloom", description=__doc__)
    root.add_argument(
        "--location", required=True, help="the folder that holds the tables"
    )
    root.add_argument(
        "--database", default="taxloom", help="its name in Spark's catalog"
    )
    root.add_argument("--show", type=int, default=50, help="the most rows to print")
    root.add_argument(
        "--output", help="a new folder for all rows of the result, as Parquet"
    )
    commands = root.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    for takes_files in (add(check), add(load), add(correct), add(reload_year)):
        takes_files.add_argument(
            "paths", nargs="+", help="CSV files, or folders of parts"
        )
        takes_files.add_argument(
            "--year", type=int, required=True, help="their fiscal year"
        )
    watching = add(watch)
    watching.add_argument("inbox")
    watching.add_argument(
        "--progress", required=True, help="a shared folder for its progress"
    )
    add(refresh).add_argument(
        "--keep-unmapped",
        action="store_true",
        help="keep invalid filings of any error code",
    )
    reporting = add(report)
    reporting.add_argument("name", choices=REPORTS)
    for name, kind in REPORT_OPTIONS.items():
        reporting.add_argument(
            f"--{name.replace('_', '-')}", type=kind, default=argparse.SUPPRESS
        )
    add(sql).add_argument("query")
    for takes_year in (add(risk), add(forecast), add(withdraw_year)):
        takes_year.add_argument("year", type=int)
    add(undo_run).add_argument("run_id", type=int)
    add(purge).add_argument(
        "--yes", action="store_true", required=True, help="confirm it"
    )
    add(export_facts).add_argument("destination")
    add(export_csv).add_argument("destination")
    for plain in (
        merge,
        audit,
        revalidate,
        close_stuck_runs,
        delete_broken_runs,
        unused_folders,
    ):
        add(plain)
    for plain in (abandon_loads, import_staging, publish_star):
        add(plain)
    return root


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Only those that bring in rows may start a new location."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("taxloom").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    database = Database(spark, options.database, options.location)
    if options.command is not check:
        is_known = files.exists(spark, database.location)
        if not is_known and options.command not in (load, watch, import_staging):
            raise SystemExit(f"{database.location} does not exist; load a file first")
        database.create()
    return options.command(database, options) or 0


def _get_csv_files(options: Namespace) -> list[CsvFile]:
    return [
        CsvFile(number, path, options.year)
        for number, path in enumerate(options.paths, 1)
    ]


def _get_connection(database: Database) -> Connection:
    connection = Connection.from_session(database.spark)
    if connection is None:
        raise SystemExit(f"set {CONF_PREFIX}url in Spark's configuration")
    return connection


def _write_or_show(rows: DataFrame, options: Namespace, subfolder: str = "") -> None:
    if options.output:
        rows.write.parquet(f"{options.output}/{subfolder}")
    else:
        rows.show(options.show, truncate=False)
