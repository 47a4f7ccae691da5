"""DuckDB reference queries that define the expected output of the warehouse jobs and audits."""

from taxloom.queries.shared_sql import (
    AMOUNT_SELECT_LIST,
    QUALITY_JOIN_CLAUSE,
    CLASSIFIED_FILINGS_CTE,
    FACTS_WITH_YEAR_AND_TAXPAYER,
    render_per_column,
)
from taxloom.schema import AMOUNT_COLUMNS

_FACT_VALUE_COLUMNS = ["calidad_key", *AMOUNT_COLUMNS]

REBUILT_FACTS_SQL = f"""
WITH {CLASSIFIED_FILINGS_CTE},
keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY rfc_anon) AS contribuyente_key,
        dense_rank() OVER (ORDER BY ejercicio) AS tiempo_key
    FROM classified
)
SELECT rfc_anon, ejercicio, row_number() OVER (ORDER BY id_declaracion) AS declaracion_key,
    contribuyente_key, tiempo_key, calidad_key, {AMOUNT_SELECT_LIST}
FROM keyed JOIN members {QUALITY_JOIN_CLAUSE}
"""

QUALITY_WITH_ALL_INVALID_FILINGS_SQL = f"""
WITH {CLASSIFIED_FILINGS_CTE}
SELECT ejercicio, estado_validacion,
    if(calidad_key IS NULL, 'OTRO', codigo_error_principal) AS codigo_error_principal,
    count(*) AS numerodedeclaraciones
FROM classified LEFT JOIN members {QUALITY_JOIN_CLAUSE}
WHERE calidad_key IS NOT NULL OR estado_validacion = 'Invalido' GROUP BY 1, 2, 3
"""

REBUILT_TABLE_SIZES_SQL = f"""
WITH sizes (table_name, row_count, income) AS (
    SELECT 'fact_filings', count(*), sum(it_aa) FROM ({REBUILT_FACTS_SQL})
    UNION ALL SELECT 'dim_taxpayer', count(DISTINCT rfc_anon), NULL FROM filings
    UNION ALL SELECT 'dim_year', count(DISTINCT ejercicio), NULL FROM filings
    UNION ALL SELECT 'dim_quality', 4, NULL
)
SELECT table_name, row_count, if(row_count > 0, 1::BIGINT, NULL) AS min_key,
    nullif(row_count, 0) AS max_key, income::DECIMAL(30, 4) AS income
FROM sizes
"""

MERGED_FACTS_SQL = f"""
WITH {CLASSIFIED_FILINGS_CTE},
incoming AS (FROM classified JOIN dim_quality {QUALITY_JOIN_CLAUSE}),
published AS (FROM {FACTS_WITH_YEAR_AND_TAXPAYER})
SELECT rfc_anon, ejercicio, declaracion_key AS old_key,
    CASE WHEN declaracion_key IS NULL THEN 'inserted'
        WHEN id_declaracion IS NOT NULL
            AND ({render_per_column("i.# IS DISTINCT FROM p.#", _FACT_VALUE_COLUMNS, " OR ")}) THEN 'updated'
        ELSE 'kept'
    END AS action,
    {render_per_column("if(id_declaracion IS NULL, p.#, i.#) AS #", _FACT_VALUE_COLUMNS)}
FROM published p FULL JOIN incoming i USING (rfc_anon, ejercicio)
"""

EXTENDED_TAXPAYERS_SQL = """
SELECT rfc_anon, contribuyente_key, false AS is_new FROM dim_taxpayer
UNION ALL
SELECT rfc_anon,
    (SELECT coalesce(max(contribuyente_key), 0) FROM dim_taxpayer)
        + row_number() OVER (ORDER BY rfc_anon),
    true
FROM (SELECT rfc_anon FROM filings EXCEPT SELECT rfc_anon FROM dim_taxpayer)
"""

DROPPED_FILINGS_SQL = f"""
WITH {CLASSIFIED_FILINGS_CTE}
SELECT id_declaracion, rfc_anon, ejercicio, estadovalidacion, it_aa, codigo_error_principal,
    first_errorid, coalesce(linked_errors, 0) AS linked_errors,
    if(estadovalidacion = 'Invalido', 'OTRO', NULL) AS fallback_code
FROM classified ANTI JOIN members {QUALITY_JOIN_CLAUSE}
"""

LOOKUP_MISSES_SQL = f"""
WITH {CLASSIFIED_FILINGS_CTE},
misses AS (
    SELECT ejercicio, rfc_anon NOT IN (SELECT rfc_anon FROM dim_taxpayer) AS no_taxpayer,
        ejercicio NOT IN (SELECT ejercicio FROM dim_year) AS no_year,
        id_declaracion NOT IN (SELECT id_declaracion FROM classified JOIN dim_quality {QUALITY_JOIN_CLAUSE})
            AS no_quality
    FROM classified
)
SELECT ejercicio, count(*) AS filing_count, count(*) FILTER (no_taxpayer) AS taxpayer_misses,
    count(*) FILTER (no_year) AS year_misses, count(*) FILTER (no_quality) AS quality_misses,
    count(*) FILTER (no_taxpayer OR no_year OR no_quality) AS discarded
FROM misses GROUP BY ALL
"""

STAGING_DIFF_SQL = f"""
WITH published AS (
    FROM {FACTS_WITH_YEAR_AND_TAXPAYER}
    QUALIFY declaracion_key = max(declaracion_key) OVER (PARTITION BY rfc_anon, ejercicio)
),
compared AS (
    SELECT ejercicio, coalesce(f.it_aa, 0) - coalesce(p.it_aa, 0) AS change,
        CASE WHEN declaracion_key IS NULL THEN 'staging' WHEN id_declaracion IS NULL THEN 'star'
            WHEN {render_per_column("f.# IS DISTINCT FROM p.#", separator=" OR ")} THEN 'changed' ELSE 'same'
        END AS outcome
    FROM filings f FULL JOIN published p USING (rfc_anon, ejercicio)
)
SELECT ejercicio, count(*) FILTER (outcome = 'staging') AS only_staging,
    count(*) FILTER (outcome = 'star') AS only_warehouse,
    count(*) FILTER (outcome = 'same') AS same,
    count(*) FILTER (outcome = 'changed') AS changed, sum(change)::DECIMAL(30, 4) AS income_change
FROM compared GROUP BY ALL
"""
