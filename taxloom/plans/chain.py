"""The end-to-end pipeline, from deliveries to the quality report."""

from pyspark.sql import DataFrame

from taxloom.plans.load import DEFAULT_SETTINGS, LoadSettings, load_deliveries
from taxloom.plans.warehouse import refresh_warehouse
from taxloom.reports.star import quality_distribution
from taxloom.schema import DIM_QUALITY, DIM_YEAR, FACTS
from taxloom.sources.catalog import Database


def load_refresh_and_report(
    database: Database,
    deliveries: DataFrame,
    cells: DataFrame,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the deliveries, rebuild the star schema, and return fact counts by year and quality."""
    load_deliveries(database, deliveries, cells, settings)
    refresh_warehouse(database)
    return quality_distribution(*map(database.read, (FACTS, DIM_YEAR, DIM_QUALITY)))
