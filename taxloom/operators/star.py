"""Star schema operators: classify filings, assign surrogate keys and resolve dimension keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxloom.functions.sql_text import quoted
from taxloom.operators.joins import broadcast_if_small, salted_join
from taxloom.operators.ordering import number_rows
from taxloom.schema import (
    DIM_QUALITY,
    DIM_TAXPAYER,
    DIM_YEAR,
    FACTS,
    QUALITY_MEMBERS,
    ErrorCode,
    ValidationStatus,
    TableSpec,
)

DIMENSION_KEYS = tuple(FACTS.foreign_keys)


@dataclass(frozen=True)
class Star:
    facts: DataFrame
    taxpayers: DataFrame
    years: DataFrame
    qualities: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[TableSpec], DataFrame]) -> Star:
        return cls(
            read_table(FACTS),
            read_table(DIM_TAXPAYER),
            read_table(DIM_YEAR),
            read_table(DIM_QUALITY),
        )

    def flat(self) -> DataFrame:
        """Denormalize the facts by inner-joining them to all three dimensions."""
        with_taxpayer_df = with_taxpayer(self.facts, self.taxpayers)
        return with_quality(with_year(with_taxpayer_df, self.years), self.qualities)


def with_taxpayer(facts: DataFrame, taxpayers: DataFrame) -> DataFrame:
    """Add ``rfc_anon`` to facts. The join is salted because facts per taxpayer are unbounded."""
    join_keys = [DIM_TAXPAYER.primary_key]
    return salted_join(
        facts, taxpayers, join_keys, "inner", spread_by="declaracion_key"
    )


def with_year(facts: DataFrame, years: DataFrame) -> DataFrame:
    """Add ``ejercicio`` to facts."""
    return facts.join(broadcast_if_small(years), "tiempo_key")


def with_quality(facts: DataFrame, qualities: DataFrame) -> DataFrame:
    """Add the validation status and the principal error code to facts."""
    return facts.join(broadcast_if_small(qualities), "calidad_key")


def with_first_error(filings: DataFrame, errors: DataFrame) -> DataFrame:
    """Add the ``linked_errors`` count and the first error's ``first_errorid`` and ``codigo_error``."""
    first_errors = (
        errors.filter("id_declaracion_fk is not null")
        .groupBy(F.col("id_declaracion_fk").alias("id_declaracion"))
        .agg(
            F.min_by("codigoerror", "errorid").alias("codigo_error"),
            F.min("errorid").alias("first_errorid"),
            F.count("*").alias("linked_errors"),
        )
    )
    return filings.join(first_errors, "id_declaracion", "left").fillna(
        {"linked_errors": 0}
    )


def derive_principal_code(status: Column, first_code: Column) -> Column:
    """Return the first error code, defaulting to ``NONE`` for valid filings, else ``OTHER``."""
    return F.coalesce(
        first_code,
        F.when(status == ValidationStatus.VALID, ErrorCode.NONE).otherwise(
            ErrorCode.OTHER
        ),
    )


def classify_filings(
    filings: DataFrame, errors: DataFrame, keep_unmapped: bool = False
) -> DataFrame:
    """Add the quality dimension's natural key columns to filings.

    With ``keep_unmapped``, an invalid filing whose code is not in the dimension maps to ``OTHER``.
    """
    status = F.col("estadovalidacion")
    code = derive_principal_code(status, F.col("codigo_error"))
    if keep_unmapped:
        is_unmapped = (status == ValidationStatus.INVALID) & ~is_quality_member(
            status, code
        )
        code = F.when(is_unmapped, ErrorCode.OTHER).otherwise(code)
    return with_first_error(filings, errors).withColumns(
        {"estado_validacion": status, "codigo_error_principal": code}
    )


def is_quality_member(status: Column, code: Column) -> Column:
    members = [
        F.array(F.lit(member[0]), F.lit(member[1])) for member in QUALITY_MEMBERS
    ]
    return F.array(status, code).isin(members)


def build_quality_dimension(spark: SparkSession) -> DataFrame:
    values_sql = ", ".join(
        f"({key}L, {quoted(status)}, {quoted(code)})"
        for key, (status, code) in enumerate(QUALITY_MEMBERS, start=1)
    )
    return spark.sql(f"VALUES {values_sql}").toDF(*DIM_QUALITY.columns)


def build_year_dimension(filings: DataFrame) -> DataFrame:
    """Assign surrogate keys to the distinct years in ascending order.

    There are few enough years for a single-partition window.
    """
    years = filings.select("ejercicio").distinct()
    return years.selectExpr(
        "row_number() over (order by ejercicio) as tiempo_key", "ejercicio"
    )


def assign_surrogate_keys(spec: TableSpec, df: DataFrame, after: int = 0) -> DataFrame:
    """Assign surrogate keys from ``after`` + 1 to the distinct natural keys, in ascending order."""
    members = df.select(*spec.natural_key).distinct()
    return number_rows(members, spec.natural_key, spec.primary_key, after)


def build_new_members(
    spec: TableSpec, dimension: DataFrame, df: DataFrame, after: int
) -> DataFrame:
    """Like ``assign_surrogate_keys``, but only for natural keys missing from ``dimension``."""
    natural_key = list(spec.natural_key)
    new_keys = (
        df.select(natural_key).distinct().join(dimension, natural_key, "left_anti")
    )
    return assign_surrogate_keys(spec, new_keys, after)


def first_members(spec: TableSpec, dimension: DataFrame) -> DataFrame:
    """Keep the lowest surrogate key per natural key, so duplicate members don't fan out joins."""
    return dimension.groupBy(*spec.natural_key).agg(
        F.min(spec.primary_key).alias(spec.primary_key)
    )


def resolve_dimension_keys(
    classified_df: DataFrame,
    taxpayers: DataFrame,
    years: DataFrame,
    qualities: DataFrame,
) -> DataFrame:
    """Look up the three dimension keys for classified filings; unmatched keys are null."""
    return (
        salted_join(
            classified_df, taxpayers, ["rfc_anon"], "left", spread_by="id_declaracion"
        )
        .join(broadcast_if_small(years), "ejercicio", "left")
        .join(broadcast_if_small(qualities), list(DIM_QUALITY.natural_key), "left")
    )


def count_unresolved_keys() -> list[Column]:
    """Return aggregates that count filings and failed lookups after ``resolve_dimension_keys``."""
    taxpayer_missing, year_missing, quality_missing = (
        F.col(key).isNull() for key in DIMENSION_KEYS
    )
    return [
        F.count("*").alias("filing_count"),
        F.count_if(taxpayer_missing).alias("taxpayer_misses"),
        F.count_if(year_missing).alias("year_misses"),
        F.count_if(quality_missing).alias("quality_misses"),
        F.count_if(taxpayer_missing | year_missing | quality_missing).alias(
            "discarded"
        ),
    ]
