"""Streaming aggregations that maintain counts and totals incrementally.

Rows can arrive weeks late and must still be counted, so these streams set no watermark. State
grows with the number of groups, such as days or 15-minute intervals, not with the row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxloom.operators.cleaning import parse_cells
from taxloom.operators.star import derive_principal_code, with_year
from taxloom.operators.validation import join_cells_to_deliveries
from taxloom.schema import TOTAL_TYPE, TableSpec
from taxloom.sources.catalog import Database
from taxloom.sources.scratch import Scratch, save
from taxloom.streaming.batches import Progress, make_additive_sink, make_upsert_sink

INTAKE_COUNTS = TableSpec(
    "intake_counts",
    {
        "delivery_id": "bigint",
        "sent_day": "date",
        "rows_read": "bigint",
        "unstorable": "bigint",
        "wrong_year": "bigint",
    },
    natural_key=("delivery_id", "sent_day"),
)

ERROR_WINDOWS = TableSpec(
    "error_windows",
    {
        "window_start": "timestamp_ntz",
        "codigoerror": "string",
        "error_count": "bigint",
        "unlinked_errors": "bigint",
    },
    natural_key=("window_start", "codigoerror"),
    partition="unix_date(date(window_start)) div 7",
)

YEARLY_TOTALS = TableSpec(
    "yearly_totals",
    {
        "ejercicio": "int",
        "fact_count": "bigint",
        "totalingresosacumulables": TOTAL_TYPE,
        "totalresultadofiscal": TOTAL_TYPE,
        "batch_id": "bigint",
    },
    natural_key=("ejercicio",),
)

QUALITY_COUNTS = TableSpec(
    "quality_counts",
    {
        "ejercicio": "int",
        "estadovalidacion": "string",
        "codigo_error_principal": "string",
        "filing_count": "bigint",
        "batch_id": "bigint",
    },
    natural_key=("ejercicio", "estadovalidacion", "codigo_error_principal"),
)

# Per-batch change log for each filing: the filing record, its first error so far, or both.
FILING_UPDATES = TableSpec(
    "filing_news",
    {
        "id_declaracion": "bigint",
        "filing": "struct<ejercicio: int, estadovalidacion: string>",
        "error": "struct<errorid: bigint, codigoerror: string>",
        "batch_id": "bigint",
    },
)


def monitor_intake(
    cells: DataFrame, deliveries: DataFrame, database: Database, progress: Progress
) -> StreamingQuery:
    """Count total, unstorable and wrong-year rows by delivery and send date."""
    counts_df = (
        parse_cells(join_cells_to_deliveries(cells, deliveries, "sent_at"))
        .groupBy("delivery_id", F.col("sent_at").cast("date").alias("sent_day"))
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(~F.col("storable")).alias("unstorable"),
            F.count_if(F.col("ejercicio") != F.col("expected_year")).alias(
                "wrong_year"
            ),
        )
    )
    database.create([INTAKE_COUNTS])
    return progress.start(
        counts_df, make_upsert_sink(database, INTAKE_COUNTS), "update"
    )


def count_errors_by_window(
    errors: DataFrame,
    database: Database,
    progress: Progress,
    length: str = "1 hour",
    every: str = "15 minutes",
) -> StreamingQuery:
    """Count logged errors by code in sliding windows to detect a bad load while it runs."""
    counts_df = (
        errors.groupBy(F.window("fechahoraerror", length, every), "codigoerror")
        .agg(
            F.count("*").alias("error_count"),
            F.count_if(F.col("id_declaracion_fk").isNull()).alias("unlinked_errors"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )
    database.create([ERROR_WINDOWS])
    return progress.start(
        counts_df, make_upsert_sink(database, ERROR_WINDOWS), "update"
    )


def total_facts_by_year(
    facts: DataFrame, years: DataFrame, database: Database, progress: Progress
) -> StreamingQuery:
    """Maintain yearly running totals of fact count, income and fiscal result."""
    increments_df = with_year(facts, years).selectExpr(
        "ejercicio",
        "1 as fact_count",
        "it_aa as totalingresosacumulables",
        "rfis_c_aa as totalresultadofiscal",
    )
    database.create([YEARLY_TOTALS])
    return progress.start(increments_df, make_additive_sink(database, YEARLY_TOTALS))


def count_filings_by_quality(
    filings: DataFrame,
    errors: DataFrame,
    database: Database,
    progress: Progress,
    compact_every: int = 32,
) -> StreamingQuery:
    """Count filings by year, status and principal code, from streams of filings and errors.

    An error may arrive before its filing, or arrive late and change the filing's code. For each
    filing in a micro-batch, the count of its previous group is decremented and that of its new
    group incremented. Filing state never expires, so it is stored in a table instead of Spark's
    state store. Every ``compact_every`` batches, that table is compacted to one row per filing,
    sorted by id.
    """
    updates_df = filings.selectExpr(
        "id_declaracion", "struct(ejercicio, estadovalidacion) as filing"
    ).unionByName(
        errors.filter("id_declaracion_fk is not null").selectExpr(
            "id_declaracion_fk as id_declaracion",
            "struct(errorid, codigoerror) as error",
        ),
        allowMissingColumns=True,
    )
    apply_deltas = make_additive_sink(database, QUALITY_COUNTS)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(database.spark, "news"):
            new_df = save(
                _merge_filing_updates(batch_df).withColumn("batch_id", F.lit(batch_id))
            )
            state_df = database.read(FILING_UPDATES).filter(
                F.col("batch_id") < batch_id
            )
            if batch_id and batch_id % compact_every == 0:
                compacted_df = _merge_filing_updates(state_df).withColumn(
                    "batch_id", F.lit(batch_id - 1)
                )
                database.replace(FILING_UPDATES, compacted_df.orderBy("id_declaracion"))
            id_col = F.col("id_declaracion")
            in_id_range = id_col.between(
                *new_df.agg(F.min(id_col), F.max(id_col)).first()
            )
            before_df = state_df.filter(in_id_range).join(
                new_df, "id_declaracion", "left_semi"
            )
            after_df = before_df.unionByName(new_df)
            apply_deltas(
                _classify_filings(before_df, -1).unionByName(
                    _classify_filings(after_df, 1)
                ),
                batch_id,
            )
            # A replayed batch appends duplicate updates, which is safe as merging is idempotent.
            database.append(FILING_UPDATES, new_df)

    database.create([FILING_UPDATES, QUALITY_COUNTS])
    return progress.start(updates_df, update_counts)


def _merge_filing_updates(updates_df: DataFrame) -> DataFrame:
    return updates_df.groupBy("id_declaracion").agg(
        F.max("filing").alias("filing"), F.min("error").alias("error")
    )


def _classify_filings(updates_df: DataFrame, delta: int) -> DataFrame:
    code = derive_principal_code(
        F.col("filing.estadovalidacion"), F.col("error.codigoerror")
    )
    return (
        _merge_filing_updates(updates_df)
        .filter("filing is not null")
        .select(
            "filing.*",
            code.alias("codigo_error_principal"),
            F.lit(delta).alias("filing_count"),
        )
    )
