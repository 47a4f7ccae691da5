"""DuckDB reference SQL for the expected results of the load jobs."""

from taxloom.queries.shared_sql import (
    AMOUNT_SELECT_LIST,
    NULLIFIED_ROWS_CTE,
    QUALITY_JOIN_CLAUSE,
    CLASSIFIED_FILINGS_CTE,
    CSV_ROWS_CTE,
    CROSS_CHECK_OPERANDS,
    INCENTIVE_SUM_EXPR,
    LOADED_ROWS_CTE,
    STORED_AMOUNT_CASTS,
    TYPED_ROWS_CTE,
    any_oversized_sql,
    validated_rows_cte,
    disposition_cte,
    render_per_column,
    typed_rows_cte,
)
from taxloom.schema import CELL_COLUMNS

LOADED_CSV_ROWS_CTE = f"""{CSV_ROWS_CTE}, {typed_rows_cte("csv_cells")}, {NULLIFIED_ROWS_CTE},
{validated_rows_cte("blanked", "loadable")}, {disposition_cte()}"""

FILE_RUNS_SQL = f"""
WITH {LOADED_CSV_ROWS_CTE},
counts AS (
    SELECT delivery_id AS file_id, count(row_id) AS rows_read,
        count(*) FILTER (disposition = 'stored' AND estadovalidacion = 'Valido') AS stored_valid
    FROM loadable LEFT JOIN decided USING (delivery_id) GROUP BY ALL
)
SELECT file_id,
    (SELECT coalesce(max(logid), 0) FROM load_runs) + row_number() OVER (ORDER BY file_id) AS logid,
    string_split(file_path, '/')[-1] AS nombrearchivo,
    CASE WHEN rows_read IS NULL THEN 'Fallido' WHEN rows_read = stored_valid THEN 'Completado'
        ELSE 'CompletadoConErrores' END AS estadogeneral,
    coalesce(rows_read, 0) AS totalregistrosarchivo,
    coalesce(stored_valid, 0) AS registrosvalidoscargados,
    coalesce(rows_read - stored_valid, 0) AS registrosinvalidos
FROM csv_files LEFT JOIN counts USING (file_id)
"""

# Excludes filing IDs, which only need to be monotonically increasing.
NEW_FILINGS_SQL = f"""
WITH {LOADED_ROWS_CTE}
SELECT row_id, taxpayer AS rfc_anon, yr AS ejercicio, {STORED_AMOUNT_CASTS}, estadovalidacion
FROM decided WHERE disposition = 'stored'
"""

_ERROR_LOG_CTE = """
faulty AS (
    SELECT *, CASE
        WHEN storable THEN faults
        WHEN len(faults) = 0 THEN [{'field': 'GENERAL_INSERT', 'code': 'ERROR_INSERCION_BD'}]
        ELSE faults || [{'field': 'GENERAL_INSERT_INVALID', 'code': 'ERROR_INSERCION_BD_INVALIDO'}]
    END AS errors
    FROM decided WHERE NOT storable OR len(faults) > 0
),
linked AS (
    SELECT e.*, s.row_id AS linked_row_id
    FROM faulty e LEFT JOIN (FROM faulty WHERE disposition = 'stored') s
        ON e.delivery_id = s.delivery_id AND e.taxpayer = s.taxpayer AND e.yr = s.yr
        AND e.row_id <= s.row_id
)"""

# Excludes the string representation of the offending value.
ROW_ERRORS_SQL = f"""
WITH {LOADED_ROWS_CTE}, {_ERROR_LOG_CTE}
SELECT row_id, generate_subscripts(errors, 1)::INTEGER AS error_no, delivery_id,
    taxpayer AS rfc_anon_ref, yr AS ejercicio_ref,
    unnest(errors).field AS nombrecampo, unnest(errors).code AS codigoerror
FROM faulty
"""

INVALID_ROW_LINKS_SQL = f"""
WITH {LOADED_ROWS_CTE}, {_ERROR_LOG_CTE}
SELECT row_id, delivery_id, disposition, linked_row_id FROM linked
"""

TOTALS_AFTER_LOAD_SQL = f"""
SELECT ejercicio, estadovalidacion, count(*) AS filing_count, sum(it_aa)::DECIMAL(30, 4) AS income
FROM (FROM filings UNION ALL BY NAME FROM ({NEW_FILINGS_SQL})) GROUP BY ALL
"""

REPEATED_LOAD_COUNTS_SQL = f"""
WITH {LOADED_ROWS_CTE},
attempts AS (
    SELECT delivery_id, attempt, estadovalidacion,
        if(attempt = 2 AND disposition = 'stored', 'duplicate', disposition) AS outcome
    FROM deliveries LEFT JOIN decided USING (delivery_id), (VALUES (1), (2)) t (attempt)
)
SELECT delivery_id, attempt, count(outcome) AS rows_read,
    count(*) FILTER (outcome = 'stored' AND estadovalidacion = 'Valido') AS stored_valid,
    count(*) FILTER (outcome = 'stored' AND estadovalidacion = 'Invalido') AS stored_invalid,
    count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    if(rows_read = stored_valid, 'Completado', 'CompletadoConErrores') AS estadogeneral
FROM attempts GROUP BY delivery_id, attempt
"""

QUALITY_AFTER_LOAD_SQL = f"""
WITH {LOADED_ROWS_CTE}, {_ERROR_LOG_CTE}, {CLASSIFIED_FILINGS_CTE},
new_codes AS (
    SELECT linked_row_id, arg_min(errors[1].code, row_id) AS code FROM linked GROUP BY ALL
)
SELECT ejercicio, estado_validacion, codigo_error_principal, count(*) AS numerodedeclaraciones
FROM (
    SELECT ejercicio, estado_validacion, codigo_error_principal FROM classified
    UNION ALL
    SELECT yr, estadovalidacion, coalesce(code, 'NINGUNO')
    FROM decided LEFT JOIN new_codes ON row_id = linked_row_id WHERE disposition = 'stored'
) JOIN members {QUALITY_JOIN_CLAUSE} GROUP BY ALL
"""

CORRECTED_FILINGS_SQL = f"""
WITH {TYPED_ROWS_CTE}, {validated_rows_cte("typed")},
candidates AS (
    SELECT taxpayer AS rfc_anon, yr AS ejercicio, row_id AS source_row_id, {STORED_AMOUNT_CASTS}
    FROM checked WHERE storable AND estadovalidacion = 'Valido'
    QUALIFY row_number() OVER (PARTITION BY taxpayer, yr ORDER BY delivery_id DESC, row_id DESC) = 1
),
changed AS (
    SELECT c.*, if(id_declaracion IS NULL, 'inserted', 'updated') AS action
    FROM candidates c LEFT JOIN filings USING (rfc_anon, ejercicio)
    WHERE estadovalidacion IS DISTINCT FROM 'Valido'
)
SELECT rfc_anon, ejercicio, action, source_row_id, 'Valido' AS estadovalidacion, {AMOUNT_SELECT_LIST}
FROM changed
UNION ALL
SELECT rfc_anon, ejercicio, 'kept', NULL, estadovalidacion, {AMOUNT_SELECT_LIST}
FROM filings ANTI JOIN changed USING (rfc_anon, ejercicio)
"""

# Excludes error descriptions.
ERROR_OPERANDS_SQL = f"""
WITH {LOADED_ROWS_CTE},
described AS (
    SELECT row_id, delivery_id, fault.code AS codigoerror,
        lower(replace(fault.field, '_CROSSCHECK', '')) AS column_name,
        CASE column_name {render_per_column("WHEN '#' THEN written.#", CELL_COLUMNS, " ")} END AS sent,
        CASE column_name {render_per_column("WHEN '#' THEN #", CELL_COLUMNS, " ")} END AS value,
        CASE codigoerror
            WHEN 'VALOR_INESPERADO' THEN expected_year
            WHEN 'INCONSISTENCIA_UPAPTU' THEN it_aa - td_aa
            WHEN 'INCONSISTENCIA_TOTES' THEN {INCENTIVE_SUM_EXPR}
        END AS due,
        CASE codigoerror
            WHEN 'INCONSISTENCIA_UPAPTU' THEN {any_oversized_sql(CROSS_CHECK_OPERANDS["upaptu_c_aa"])}
            WHEN 'INCONSISTENCIA_TOTES' THEN {any_oversized_sql(CROSS_CHECK_OPERANDS["totes_c_aa"])}
            ELSE {any_oversized_sql(["value"])}
        END AS oversized
    FROM (SELECT *, unnest(faults) AS fault FROM checked) JOIN deliveries USING (delivery_id)
    WHERE codigoerror NOT IN ('OBLIGATORIO_FALTANTE', 'TIPO_DATO_INESPERADO')
)
SELECT row_id, column_name, codigoerror, delivery_id, sent,
    if(oversized, NULL, value)::DECIMAL(32, 10) AS reported,
    if(oversized, NULL, due)::DECIMAL(32, 10) AS expected,
    if(column_name = 'ejercicio', NULL, abs(reported - expected))::DECIMAL(32, 10) AS gap
FROM described
"""

# Excludes filing IDs.
FILINGS_AFTER_2014_RELOAD_SQL = f"""
WITH staying AS (FROM filings WHERE ejercicio <> 2014), {TYPED_ROWS_CTE}, {NULLIFIED_ROWS_CTE},
{validated_rows_cte("blanked", "(FROM deliveries WHERE expected_year = 2014)")},
{disposition_cte(stored="staying")}, {_ERROR_LOG_CTE}
SELECT rfc_anon, ejercicio, NULL::BIGINT AS row_id, estadovalidacion,
    (SELECT count(*) FROM validation_errors WHERE id_declaracion_fk = id_declaracion)
        AS linked_errors,
    {AMOUNT_SELECT_LIST}
FROM staying
UNION ALL
SELECT taxpayer, yr, row_id, estadovalidacion,
    (SELECT coalesce(sum(len(errors)), 0)::BIGINT FROM linked WHERE linked_row_id = d.row_id),
    {STORED_AMOUNT_CASTS}
FROM decided d WHERE disposition = 'stored'
"""

ROLLBACK_COUNTS_SQL = f"""
WITH {LOADED_ROWS_CTE},
loaded AS (
    SELECT delivery_id, count(*) FILTER (disposition = 'stored') AS filings_before,
        coalesce(sum(len(faults) + (NOT storable)::INTEGER), 0)::BIGINT AS errors_before,
        (delivery_id IS DISTINCT FROM (
            SELECT min(delivery_id) FROM deliveries WHERE expected_year = 2015
        ))::BIGINT AS runs_after
    FROM deliveries LEFT JOIN decided USING (delivery_id) GROUP BY delivery_id
),
given AS (
    SELECT (SELECT count(*) FROM load_runs) AS runs, (SELECT count(*) FROM filings) AS stored,
        (SELECT count(*) FROM validation_errors) AS logged
)
SELECT *, runs_after * filings_before AS filings_after, runs_after * errors_before AS errors_after
FROM loaded
UNION ALL SELECT NULL, stored, logged, runs, stored, logged FROM given
"""
