"""DuckDB reference SQL for the expected results of the maintenance jobs."""

from taxloom.queries.shared_sql import (
    QUALITY_JOIN_CLAUSE,
    CLASSIFIED_FILINGS_CTE,
    INCENTIVE_GAP,
    PROFIT_GAP,
    TYPED_ROWS_CTE,
    render_per_column,
)
from taxloom.schema import AMOUNT_COLUMNS, SIGNED_AMOUNT_COLUMNS, TABLES

_UNION_ALL = "\nUNION ALL\n"


def _uniqueness_check_sql(
    table: str, check_name: str, key_columns: tuple[str, ...], rows: str | None = None
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS rows_checked,
        count(*) FILTER (copies > 1 OR {render_per_column("# IS NULL", key_columns, " OR ")}) AS violations
    FROM (SELECT *, count(*) OVER (PARTITION BY {render_per_column("#", key_columns)}) AS copies FROM {rows or table})"""


def _build_constraint_checks() -> list[str]:
    checks = [
        _uniqueness_check_sql(
            "raw_filings", "natural_key", ("taxpayer", "yr"), rows="typed"
        )
    ]
    for spec in TABLES:
        checks.append(
            _uniqueness_check_sql(spec.name, "primary_key", (spec.primary_key,))
        )
        if spec.natural_key:
            checks.append(
                _uniqueness_check_sql(spec.name, "natural_key", spec.natural_key)
            )
        checks += [f"""SELECT '{spec.name}', '{column}', count(*), count({column})
                FILTER ({column} NOT IN (SELECT {parent.primary_key} FROM {parent.name}))
            FROM {spec.name}""" for column, parent in spec.foreign_keys.items()]
    return checks


TABLE_COLUMNS_SQL = _UNION_ALL.join(
    f"""SELECT '{spec.name}' AS table_name, unnest({list(spec.columns)}) AS column_name,
        generate_subscripts({list(spec.columns)}, 1)::INTEGER AS column_no,
        unnest({list(spec.columns.values())}) AS data_type,
        unnest([{render_per_column("count(#)", spec.columns)}]) AS filled
    FROM {spec.name}""" for spec in TABLES
)

PURGED_TABLE_SIZES_SQL = _UNION_ALL.join(
    f"""SELECT '{spec.name}' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after,
        (SELECT count(*)::INTEGER FROM (DESCRIBE {spec.name})) AS columns_after
    FROM {spec.name}"""
    for spec in TABLES
)

IDS_AFTER_RUN_DELETE_SQL = """
WITH broken AS (SELECT logid FROM load_runs WHERE estadogeneral IN ('Iniciado', 'Fallido'))
SELECT 'filings' AS table_name, id_declaracion AS id FROM filings
UNION ALL
SELECT 'load_runs', logid FROM load_runs ANTI JOIN broken USING (logid)
UNION ALL
SELECT 'validation_errors', errorid FROM validation_errors ANTI JOIN broken ON logid_fk = logid
"""

IDS_AFTER_2014_DELETE_SQL = """
SELECT 'filings' AS table_name, id_declaracion AS id FROM filings WHERE ejercicio <> 2014
UNION ALL
SELECT 'validation_errors', errorid FROM validation_errors
ANTI JOIN (FROM filings WHERE ejercicio = 2014) ON id_declaracion_fk = id_declaracion
"""

RECLAIMED_TABLE_SIZES_SQL = f"""
WITH {CLASSIFIED_FILINGS_CTE},
staying AS (FROM classified WHERE ejercicio <> 2014),
withdrawn (table_name, size) AS (
    SELECT table_name, count(*) FROM ({IDS_AFTER_2014_DELETE_SQL}) GROUP BY ALL
    UNION ALL SELECT 'load_runs', count(*) FROM load_runs
    UNION ALL SELECT 'dim_taxpayer', count(DISTINCT rfc_anon) FROM staying
    UNION ALL SELECT 'dim_year', count(DISTINCT ejercicio) FROM staying
    UNION ALL SELECT 'dim_quality', count(*) FROM members
    UNION ALL SELECT 'fact_filings', count(*) FROM staying JOIN members {QUALITY_JOIN_CLAUSE}
),
sizes AS (
    SELECT table_name, rows_before, coalesce(size, 0) AS size
    FROM ({PURGED_TABLE_SIZES_SQL}) LEFT JOIN withdrawn USING (table_name)
)
SELECT 1 AS stage, table_name, rows_before, size AS rows_after, size AS rows_on_disk FROM sizes
UNION ALL SELECT 2, table_name, size, 0, 0 FROM sizes
"""

RUNS_AFTER_CLOSING_STUCK_SQL = """
SELECT logid, if(was_stuck, 'Fallido', estadogeneral) AS estadogeneral,
    if(was_stuck, greatest(fechahorainicio, last_error), fechahorafin) AS fechahorafin, was_stuck
FROM (
    SELECT *, estadogeneral IS NOT DISTINCT FROM 'Iniciado' AS was_stuck,
        (SELECT max(fechahoraerror) FROM validation_errors WHERE logid_fk = logid) AS last_error
    FROM load_runs
)
"""

STATUS_CHANGES_SQL = f"""
FROM (
    SELECT id_declaracion, estadovalidacion AS old_status, if(
        {render_per_column("# < 0", [name for name in AMOUNT_COLUMNS if name not in SIGNED_AMOUNT_COLUMNS], " OR ")}
        OR {PROFIT_GAP} > 0.01 OR {INCENTIVE_GAP} > 0.01
        OR EXISTS (
            FROM validation_errors
            WHERE id_declaracion_fk = id_declaracion AND codigoerror = 'VALOR_INESPERADO'
        ),
        'Invalido', 'Valido'
    ) AS new_status
    FROM filings
) WHERE old_status IS DISTINCT FROM new_status
"""

CONSTRAINT_VIOLATIONS_SQL = (
    f"WITH {TYPED_ROWS_CTE} {_UNION_ALL.join(_build_constraint_checks())}"
)
