"""Export datasets, partitioned by fiscal year, for consumers outside the catalog.

An export is always published at ``<destination>/current``. A rerun writes to a temporary directory
and then swaps it in; the previous export is kept under a name that Spark and Arrow ignore.
"""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from taxloom.schema import AMOUNT_TYPES, KEY_TYPES, ValidationStatus, TableSpec
from taxloom.sources import files

FLAT_FACTS = TableSpec(
    "flat_facts",
    {
        "declaracion_key": "bigint",
        **KEY_TYPES,
        "estado_validacion": "string",
        "codigo_error_principal": "string",
        **AMOUNT_TYPES,
    },
)
YEARLY_CSV = TableSpec("yearly_csv", {**KEY_TYPES, **AMOUNT_TYPES})


def export_flat_facts(flat_facts: DataFrame, destination: str) -> str:
    """Publish flattened facts as Parquet and return the output path."""
    writer = flat_facts.select(*FLAT_FACTS.columns).write.partitionBy("ejercicio")
    return _publish(flat_facts.sparkSession, writer.format("parquet"), destination)


def read_flat_facts(spark: SparkSession, destination: str) -> DataFrame:
    df = spark.read.schema(FLAT_FACTS.ddl).parquet(
        _get_current_path(spark, destination)
    )
    return df.select(*FLAT_FACTS.columns)


def export_yearly_csv(filings: DataFrame, destination: str) -> str:
    """Publish the valid filings as CSV files that can be reloaded, and return the output path."""
    valid_df = filings.filter(filings.estadovalidacion == ValidationStatus.VALID)
    # Spark omits partition columns from the data files, so partition by a copy of the year.
    writer = valid_df.selectExpr(
        *YEARLY_CSV.columns, "ejercicio as year"
    ).write.partitionBy("year")
    return _publish(
        filings.sparkSession, writer.format("csv").option("header", True), destination
    )


def read_yearly_csv(spark: SparkSession, destination: str) -> DataFrame:
    path = _get_current_path(spark, destination)
    return spark.read.csv(
        path,
        schema=YEARLY_CSV.ddl,
        header=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )


def _get_current_path(spark: SparkSession, destination: str) -> str:
    if not files.exists(spark, f"{destination}/current"):
        raise FileNotFoundError(f"{destination} holds no complete export")
    return f"{destination}/current"


def _publish(spark: SparkSession, writer: DataFrameWriter, destination: str) -> str:
    current_path = f"{destination}/current"
    run_id = secrets.token_hex(8)
    writer.save(f"{destination}/_incoming-{run_id}")
    if files.exists(spark, current_path):
        files.move(spark, current_path, f"{destination}/_superseded-{run_id}")
    files.move(spark, f"{destination}/_incoming-{run_id}", current_path)
    return current_path
