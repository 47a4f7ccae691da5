"""Reports on the staging tables: load runs, validation errors and filings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxloom.functions.amounts import safe_divide
from taxloom.functions.sql_text import string_array_column
from taxloom.operators.rules import CROSS_CHECKS, CrossCheck, Rule
from taxloom.operators.validation import breaks
from taxloom.schema import (
    KEY_COLUMNS,
    TOTAL_TYPE,
    ErrorCode,
    RunStatus,
    ValidationStatus,
)
from taxloom.sources.scratch import checkpoint


def recent_runs(runs: DataFrame, count: int = 2) -> DataFrame:
    """Return the most recent runs, ordered by descending run id."""
    return runs.orderBy(F.desc("logid")).limit(count)


def status_counts(filings: DataFrame, errors: DataFrame, run_id: int = 2) -> DataFrame:
    """Count filings by status: those with an error in ``run_id``, plus valid ones from any run."""
    is_valid = F.col("estadovalidacion").eqNullSafe(ValidationStatus.VALID)
    flagged_df = _filter_filings_with_errors(
        filings.filter(~is_valid), errors.filter(F.col("logid_fk") == run_id)
    )
    return (
        flagged_df.unionByName(filings.filter(is_valid))
        .groupBy("estadovalidacion")
        .agg(F.count("*").alias("total_declaraciones"))
    )


def error_frequency(errors: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the latest run's errors by code, most frequent first."""
    return (
        _filter_to_latest_run(errors, runs)
        .groupBy("codigoerror")
        .agg(F.count("*").alias("frecuencia"))
        .orderBy(F.desc("frecuencia"), "codigoerror")
    )


def error_samples(
    filings: DataFrame,
    errors: DataFrame,
    runs: DataFrame,
    code: str = ErrorCode.PROFIT_GAP,
    count: int = 10,
) -> DataFrame:
    """Return the first ``count`` filings, by id, that had error ``code`` in the latest run."""
    matching_errors_df = _filter_to_latest_run(errors, runs).filter(
        F.col("codigoerror") == code
    )
    filing_ids_df = _filter_filings_with_errors(
        filings.select("id_declaracion"), matching_errors_df
    )
    # Shuffle only the ids, then broadcast the sampled ones to look up their wide rows.
    sample_ids_df = F.broadcast(filing_ids_df.orderBy("id_declaracion").limit(count))
    return (
        filings.join(sample_ids_df, "id_declaracion")
        .orderBy("id_declaracion")
        .limit(count)
    )


def duplicate_keys(rows: DataFrame) -> DataFrame:
    """Return duplicated non-null (taxpayer, year) keys. The filings table should have none."""
    return (
        rows.groupBy(*KEY_COLUMNS)
        .agg(F.expr(f"count({', '.join(KEY_COLUMNS)}) as numero_de_registros"))
        .filter("numero_de_registros > 1")
    )


def reconcile_runs(runs: DataFrame, errors: DataFrame) -> DataFrame:
    """Return each run's error counts, its duration and whether its row counters reconcile.

    The counters are checked against each other and against the errors table.
    """
    error_counts_df = errors.groupBy(F.col("logid_fk").alias("logid")).agg(
        F.count("*").alias("error_count"),
        F.count_if(F.col("id_declaracion_fk").isNull()).alias("unlinked_errors"),
        F.count_distinct("id_declaracion_fk").alias("linked_filings"),
    )
    count_columns = ["error_count", "unlinked_errors", "linked_filings"]
    is_consistent = F.expr("""
        totalregistrosarchivo = registrosprocesados
        and registrosprocesados = try_add(registrosvalidoscargados, registrosinvalidos)
        and registrosinvalidos >= linked_filings
    """)
    # Unlike timestampdiff, subtracting timestamp_ntz values ignores the session time zone.
    duration = F.col("fechahorafin") - F.col("fechahorainicio")
    return (
        runs.join(error_counts_df, "logid", "left")
        .fillna(0, count_columns)
        .select(
            "logid",
            *count_columns,
            duration.cast("decimal(24,6)").cast("double").alias("seconds"),
            is_consistent.eqNullSafe(True).alias("consistent"),
        )
    )


def error_rate_trend(runs: DataFrame) -> DataFrame:
    """Return monthly volume, failed or unfinished runs, and the invalid-row rate.

    ``share_change`` is the month-over-month change in that rate.
    """
    monthly_df = (
        runs.filter("fechahorainicio is not null")
        .groupBy(
            F.trunc(F.col("fechahorainicio").cast("date"), "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("estadogeneral").isin(*RunStatus.BROKEN)).alias(
                "broken_runs"
            ),
            F.zeroifnull(F.sum("registrosprocesados")).alias("rows_processed"),
            F.zeroifnull(F.sum("registrosinvalidos")).alias("rows_invalid"),
        )
        .withColumn("invalid_share", safe_divide("rows_invalid", "rows_processed"))
    )
    previous_month_df = monthly_df.selectExpr(
        "add_months(month_start, 1) as month_start", "invalid_share as was"
    )
    return (
        monthly_df.join(previous_month_df, "month_start", "left")
        .selectExpr(*monthly_df.columns, "invalid_share - was as share_change")
        .orderBy("month_start")
    )


def error_cooccurrence(errors: DataFrame) -> DataFrame:
    """Count how often each pair of fields fails in the same filing, and compute the pair's lift.

    Filings are first aggregated into distinct sets of failing fields, which stay small and few
    because the form has few fields. Only those sets are exploded into pairs, which avoids a
    self-join of the errors table.
    """
    field_sets_df = checkpoint(
        errors.dropna(subset=["id_declaracion_fk", "nombrecampo"])
        .groupBy("id_declaracion_fk")
        .agg(F.sort_array(F.collect_set("nombrecampo")).alias("fields"))
        .groupBy("fields")
        .count()
    )
    exploded_df = field_sets_df.select(
        "*", F.posexplode("fields").alias("place", "field_a")
    )
    field_counts_df = exploded_df.groupBy("field_a").agg(
        F.sum("count").alias("filings_a")
    )
    pair_counts_df = (
        exploded_df.withColumn(
            "field_b", F.expr("explode(slice(fields, place + 2, size(fields)))")
        )
        .groupBy("field_a", "field_b")
        .agg(F.sum("count").alias("filings_both"))
    )
    total_filings = field_sets_df.agg(F.sum("count")).scalar()
    lift = safe_divide("filings_both", "filings_a") * safe_divide(
        total_filings, "filings_b"
    )
    return (
        pair_counts_df.join(field_counts_df, "field_a")
        .join(field_counts_df.toDF("field_b", "filings_b"), "field_b")
        .select(
            "field_a",
            "field_b",
            "filings_both",
            "filings_a",
            "filings_b",
            lift.alias("lift"),
        )
    )


def cross_check_gaps(
    filings: DataFrame, checks: Sequence[CrossCheck] = CROSS_CHECKS
) -> DataFrame:
    """Return one row per filing and failed accounting cross-check, with the absolute difference."""

    def build_violation(check: CrossCheck) -> Column:
        computed = F.expr(check.computed)
        reported = F.col(check.reported)
        return F.struct(
            F.lit(check.code).alias("codigoerror"),
            computed.cast(TOTAL_TYPE).alias("computed"),
            reported.cast(TOTAL_TYPE).alias("reported"),
            F.abs(computed - reported).cast(TOTAL_TYPE).alias("gap"),
            F.expr(check.operands).alias("operands"),
        )

    violations = F.array(
        *[F.when(breaks(check), build_violation(check)) for check in checks]
    )
    return filings.select("id_declaracion", F.inline(F.array_compact(violations)))


def evaluate_proposed_rules(filings: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Count the filings that would fail each proposed rule, by year.

    Also counts how many of those are currently valid, and how many fail no other proposed rule.
    """
    outcomes_df = (
        filings.select(
            "ejercicio",
            F.col("estadovalidacion")
            .eqNullSafe(ValidationStatus.VALID)
            .alias("valid_today"),
            F.array(*map(breaks, rules.values())).alias("failed"),
        )
        .groupBy("ejercicio", "valid_today", "failed")
        .count()
    )
    rule_results = F.explode(
        F.map_from_arrays(string_array_column(rules), "failed")
    ).alias("rule_name", "fails")

    def count_failures(condition: Column) -> Column:
        return F.sum(F.when(F.col("fails") & condition, F.col("count")).otherwise(0))

    return (
        outcomes_df.select("*", rule_results)
        .groupBy("ejercicio", "rule_name")
        .agg(
            count_failures(F.lit(True)).alias("failures"),
            count_failures(F.col("valid_today")).alias("newly_failing"),
            count_failures(F.size(F.array_remove("failed", False)) == 1).alias(
                "only_this_rule"
            ),
        )
    )


def _filter_to_latest_run(errors: DataFrame, runs: DataFrame) -> DataFrame:
    # Collect the id first: partition pruning on the errors table requires a literal.
    (latest_run_id,) = runs.agg(F.max("logid")).first()
    return errors.filter(F.col("logid_fk") == latest_run_id)


def _filter_filings_with_errors(filings: DataFrame, errors: DataFrame) -> DataFrame:
    filing_ids_df = errors.selectExpr("id_declaracion_fk as id_declaracion").distinct()
    return filings.join(filing_ids_df, "id_declaracion", "left_semi")
