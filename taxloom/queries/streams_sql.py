"""DuckDB reference queries for the streaming jobs' expected output after processing all input."""

from taxloom.queries.loading_sql import LOADED_CSV_ROWS_CTE
from taxloom.queries.shared_sql import (
    CLASSIFIED_FILINGS_CTE,
    FACTS_WITH_YEAR,
    STORED_AMOUNT_CASTS,
    TYPED_ROWS_CTE,
    validated_rows_cte,
    disposition_cte,
)

FILE_ARRIVALS_SQL = f"""
WITH {LOADED_CSV_ROWS_CTE}
SELECT file_id, file_id NOT IN (SELECT delivery_id FROM loadable) AS failed,
    count(*) FILTER (disposition = 'stored') AS stored,
    count(*) FILTER (disposition = 'duplicate') AS duplicates,
    count(*) FILTER (disposition = 'rejected') AS rejected
FROM headers LEFT JOIN decided ON file_id = delivery_id GROUP BY file_id
"""

FILINGS_BY_ARRIVAL_SQL = f"""
WITH {TYPED_ROWS_CTE}, {validated_rows_cte("typed")}, {disposition_cte(order="row_id")}
SELECT taxpayer AS rfc_anon, yr AS ejercicio, row_id, estadovalidacion, {STORED_AMOUNT_CASTS}
FROM decided WHERE disposition = 'stored'
"""

INTAKE_COUNTS_SQL = f"""
WITH {TYPED_ROWS_CTE}
SELECT delivery_id, sent_at::DATE AS sent_day, count(*) AS rows_read,
    count(*) FILTER (NOT storable) AS unstorable,
    count(*) FILTER (yr <> expected_year) AS wrong_year
FROM typed JOIN deliveries USING (delivery_id) GROUP BY ALL
"""

ERROR_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, fechahoraerror) - to_minutes(15 * step) AS window_start,
    codigoerror, count(*) AS error_count, count(*) - count(id_declaracion_fk) AS unlinked_errors
FROM validation_errors, range(4) t (step) WHERE fechahoraerror IS NOT NULL GROUP BY ALL
"""

QUALITY_COUNTS_SQL = f"""
WITH {CLASSIFIED_FILINGS_CTE}
SELECT ejercicio, estadovalidacion, codigo_error_principal, count(*) AS filing_count
FROM classified GROUP BY ALL
"""

YEARLY_TOTALS_SQL = f"""
SELECT ejercicio, count(*) AS fact_count, sum(it_aa)::DECIMAL(30, 4) AS totalingresosacumulables,
    sum(rfis_c_aa)::DECIMAL(30, 4) AS totalresultadofiscal
FROM {FACTS_WITH_YEAR} GROUP BY ALL
"""
