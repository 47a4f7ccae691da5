"""Jobs that update stored filings. Regular loads never modify existing filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.operators.chunks import LOAD_ORDER
from taxloom.operators.cleaning import conform_to_schema, unpack_amounts
from taxloom.operators.joins import broadcast_if_small, filter_by_ids
from taxloom.operators.ordering import number_rows
from taxloom.operators.rules import AMOUNT_RULES
from taxloom.operators.validation import (
    breaks,
    validate_cells,
    is_valid,
    join_cells_to_deliveries,
    derive_status,
)
from taxloom.plans.maintenance import delete_children
from taxloom.plans.run_log import get_max_ids
from taxloom.schema import ERRORS, FILINGS, KEY_COLUMNS, ErrorCode, ValidationStatus
from taxloom.sources.catalog import Database
from taxloom.sources.scratch import Scratch, checkpoint, save


def merge_corrections(
    database: Database, deliveries: DataFrame, cells: DataFrame
) -> DataFrame:
    """Upsert the latest valid row for each key, leaving filings that are already valid unchanged.

    An updated filing keeps its id and its errors are deleted. Returns ``id_declaracion``,
    ``action`` and ``source_row_id`` for each filing inserted or updated.
    """
    validated_df = validate_cells(join_cells_to_deliveries(cells, deliveries))
    with Scratch(database.spark, "corrections"):
        valid_df = save(
            validated_df.filter(is_valid()).select(
                *LOAD_ORDER, *KEY_COLUMNS, "storable", "amounts"
            )
        ).filter("storable")
        changes = _select_applicable_corrections(valid_df, database)
        updated_ids = changes.filter("action = 'updated'").select("id_declaracion")
        upserts_df = valid_df.join(changes.drop("ejercicio"), list(LOAD_ORDER))
        corrected_df = unpack_amounts(
            upserts_df, "id_declaracion", *KEY_COLUMNS
        ).withColumn("estadovalidacion", F.lit(ValidationStatus.VALID))

        def apply_corrections(filings: DataFrame) -> DataFrame:
            unchanged_df = filter_by_ids(
                filings, updated_ids, "id_declaracion", keep=False
            )
            return unchanged_df.unionByName(conform_to_schema(corrected_df, FILINGS))

        with database.replacing() as replacement:
            delete_children(database, replacement, FILINGS, updated_ids)
            replacement.revise(FILINGS, changes, apply_corrections)
        return checkpoint(
            changes.selectExpr("id_declaracion", "action", "row_id as source_row_id")
        )


def _select_applicable_corrections(
    valid_df: DataFrame, database: Database
) -> DataFrame:
    """Return the rows to upsert, each with its ``action`` and filing id."""
    applicable_df = save(
        valid_df.groupBy(*KEY_COLUMNS)
        .agg(F.max(F.struct(*LOAD_ORDER)).alias("last"))
        .join(database.read(FILINGS), list(KEY_COLUMNS), "left")
        .filter(~F.col("estadovalidacion").eqNullSafe(ValidationStatus.VALID))
        .select("last.*", "ejercicio", "id_declaracion")
    )
    _, max_filing_id, _ = get_max_ids(database)
    is_new = F.col("id_declaracion").isNull()
    inserts_df = number_rows(
        applicable_df.filter(is_new), LOAD_ORDER, "id_declaracion", max_filing_id
    )
    updates_df = applicable_df.filter(~is_new).withColumn("action", F.lit("updated"))
    return updates_df.unionByName(inserts_df.withColumn("action", F.lit("inserted")))


def revalidate_filings(database: Database) -> DataFrame:
    """Recompute each filing's status from its amounts; return the old and new status if changed.

    The year check depends on the filing's source file, so its logged result is reused.
    """
    filings = database.read(FILINGS)
    year_mismatches = (
        database.read(ERRORS)
        .filter(F.col("codigoerror") == ErrorCode.UNEXPECTED)
        .selectExpr("id_declaracion_fk as id_declaracion", "true as wrong_year")
        .distinct()
    )
    changes = save(
        filings.withColumn("faulty", breaks(*AMOUNT_RULES))
        .join(year_mismatches, "id_declaracion", "left")
        .select(
            "id_declaracion",
            "ejercicio",
            F.col("estadovalidacion").alias("old_status"),
            derive_status(~F.col("faulty") & F.col("wrong_year").isNull()).alias(
                "new_status"
            ),
        )
        .filter(~F.col("old_status").eqNullSafe(F.col("new_status")))
    )
    status_changes = changes.drop("ejercicio")

    def apply_status_changes(df: DataFrame) -> DataFrame:
        return df.join(
            broadcast_if_small(status_changes), "id_declaracion", "left"
        ).withColumn("estadovalidacion", F.coalesce("new_status", "estadovalidacion"))

    database.revise(FILINGS, changes, apply_status_changes)
    return status_changes
