"""DuckDB reference SQL for the expected results of database and export round trips."""

from taxloom.queries.shared_sql import (
    AMOUNT_SELECT_LIST,
    CLASSIFIED_FILINGS_CTE,
    FACTS_WITH_YEAR_AND_TAXPAYER,
)

FILINGS_WITH_FIRST_CODE_SQL = f"""
WITH {CLASSIFIED_FILINGS_CTE}
SELECT filings.*, codigo_error FROM filings LEFT JOIN first_errors USING (id_declaracion)
"""

CONTROL_TOTALS_SQL = f"""
SELECT tiempo_key, column_name, count(*) AS fact_count, count(amount) AS filled,
    sum(amount)::DECIMAL(30, 4) AS total
FROM fact_filings UNPIVOT INCLUDE NULLS (amount FOR column_name IN ({AMOUNT_SELECT_LIST})) GROUP BY ALL
"""

FLAT_FACTS_SQL = f"""
SELECT declaracion_key, rfc_anon, ejercicio, estado_validacion, codigo_error_principal,
    {AMOUNT_SELECT_LIST}
FROM {FACTS_WITH_YEAR_AND_TAXPAYER} JOIN dim_quality USING (calidad_key)
"""

VALID_FILINGS_SQL = f"""
SELECT rfc_anon, ejercicio, {AMOUNT_SELECT_LIST} FROM filings WHERE estadovalidacion = 'Valido'
"""
