"""DuckDB reference SQL for the expected results of the checks on raw files and rows."""

from taxloom.queries.shared_sql import (
    AMOUNT_SELECT_LIST,
    NULLIFIED_ROWS_CTE,
    CSV_ROWS_CTE,
    PARSE_NUMBER_TEMPLATE,
    STORED_AMOUNT_CASTS,
    TYPED_ROWS_CTE,
    validated_rows_cte,
    render_per_column,
    typed_rows_cte,
)
from taxloom.schema import CELL_COLUMNS

_OVERFLOW_CONDITION = "abs(round(t.#, 4)) >= 10000000000000000"

CSV_CELLS_SQL = f"""
WITH {CSV_ROWS_CTE}
SELECT delivery_id AS file_id, {render_per_column("#", CELL_COLUMNS)} FROM csv_cells
"""

FILE_AUDIT_SQL = f"""
WITH {CSV_ROWS_CTE},
audited AS (
    SELECT file_id, len(h.names)::INTEGER AS header_fields,
        list_filter({list(CELL_COLUMNS)}, lambda cell: NOT list_contains(h.names, cell)) AS absent_columns,
        list_filter(h.names, lambda name: NOT list_contains({list(CELL_COLUMNS)}, name)) AS unknown_columns
    FROM headers h
),
counts AS (
    SELECT file_id, count(line_id) AS line_count, count(*) FILTER (line_text = '') AS empty_lines,
        count(*) FILTER (line_text <> '' AND excess < 0) AS short_lines,
        count(*) FILTER (excess > 0) AS overlong_lines
    FROM headers LEFT JOIN lines USING (file_id) GROUP BY ALL
)
SELECT *, coalesce(overlong_lines = 0, false) AS loadable
FROM (SELECT file_id FROM csv_files)
LEFT JOIN audited USING (file_id) LEFT JOIN counts USING (file_id)
"""

FILE_VIOLATIONS_SQL = f"""
WITH {CSV_ROWS_CTE}, {typed_rows_cte("csv_cells")},
{validated_rows_cte("typed", "(SELECT file_id AS delivery_id, expected_year FROM csv_files)")}
SELECT delivery_id AS file_id, fault.field AS nombrecampo, fault.code AS codigoerror,
    count(*) AS violations, min(row_seq) AS first_row
FROM (SELECT delivery_id, row_id, unnest(faults) AS fault FROM checked) JOIN (
    SELECT line_id AS row_id, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS row_seq
    FROM lines WHERE line_text <> ''
) USING (row_id) GROUP BY ALL
"""

ROW_POSITIONS_SQL = """
SELECT row_id, delivery_id, row_number() OVER (PARTITION BY delivery_id ORDER BY row_id) AS row_seq,
    (row_seq - 1) // 100000 AS chunk_id,
    row_number() OVER (ORDER BY delivery_id, row_id) AS load_seq
FROM raw_filings
"""

EMPTY_OR_ZERO_COLUMNS_SQL = f"""
WITH cells AS (
    FROM (FROM raw_filings JOIN ({ROW_POSITIONS_SQL}) USING (row_id, delivery_id))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({render_per_column("#", CELL_COLUMNS)}, nota))
)
SELECT delivery_id, chunk_id, column_name,
    CASE WHEN count(*) FILTER (cell <> '') = 0 THEN 'empty'
        WHEN column_name NOT IN ('rfc_anon', 'ejercicio')
            AND count(*) FILTER ({render_per_column(PARSE_NUMBER_TEMPLATE, ["cell"])} <> 0) = 0 THEN 'zero'
    END AS reason,
    count(*) AS chunk_rows
FROM cells GROUP BY delivery_id, chunk_id, column_name HAVING reason IS NOT NULL
"""

NULLIFICATION_EFFECTS_SQL = f"""
WITH {TYPED_ROWS_CTE}, {NULLIFIED_ROWS_CTE},
as_written AS (WITH {validated_rows_cte("typed")} FROM checked),
as_loaded AS (WITH {validated_rows_cte("blanked")} FROM checked)
SELECT delivery_id, count(*) AS rows_read,
    {render_per_column("count(w.#) - count(l.#)", separator=" + ")} AS zeros_blanked,
    sum(len(w.faults) - len(l.faults))::BIGINT AS violations_withdrawn,
    count(*) FILTER (w.estadovalidacion <> l.estadovalidacion) AS rows_turned_valid
FROM as_written w JOIN as_loaded l USING (delivery_id, row_id) GROUP BY ALL
"""

PENDING_FILINGS_SQL = f"""
WITH {TYPED_ROWS_CTE},
losses AS (
    SELECT row_id,
        {render_per_column("if(t.# IS NULL AND replace(r.#, ' ', '') <> '', 1, 0)", separator=" + ")}
            AS junk_cells,
        {render_per_column(f"if({_OVERFLOW_CONDITION}, 1, 0)", separator=" + ")} AS overflow_cells
    FROM typed t JOIN raw_filings r USING (row_id)
)
SELECT row_id, taxpayer AS rfc_anon, yr AS ejercicio, {STORED_AMOUNT_CASTS},
    junk_cells, overflow_cells, 'Pendiente' AS estadovalidacion
FROM typed JOIN losses USING (row_id)
"""

ROW_ERROR_CODES_SQL = f"""
WITH {TYPED_ROWS_CTE}, {validated_rows_cte("typed")}
SELECT row_id, delivery_id, estadovalidacion,
    list_transform(faults, lambda fault: fault.code) AS codes
FROM checked
"""

# Excludes the snapshot column, since the same JSON can be serialized in many ways.
REJECTED_ROWS_SQL = f"""
WITH {TYPED_ROWS_CTE},
refused AS (
    SELECT *, if(taxpayer IS NULL, rfc_anon, ejercicio) AS key_number FROM typed WHERE NOT storable
)
SELECT row_id, delivery_id,
    CASE WHEN taxpayer IS NULL THEN 'rfc_anon' WHEN yr IS NULL THEN 'ejercicio'
        {render_per_column(f"WHEN {_OVERFLOW_CONDITION} THEN '#'", separator=" ")}
    END AS column_name,
    CASE WHEN taxpayer IS NOT NULL AND yr IS NOT NULL THEN 'amount_overflow'
        WHEN key_number IS NULL THEN 'missing_key'
        WHEN key_number % 1 <> 0 THEN 'fractional_key'
        ELSE 'key_out_of_range'
    END AS reason
FROM refused t
"""

DISPOSITIONS_SQL = f"""
WITH {TYPED_ROWS_CTE},
claims AS (
    SELECT row_id,
        (SELECT min(id_declaracion) FROM filings f WHERE f.rfc_anon = taxpayer AND f.ejercicio = yr)
            AS held_by_filing,
        first_value(row_id) OVER (PARTITION BY taxpayer, yr ORDER BY delivery_id, row_id) AS winner
    FROM typed WHERE storable
)
SELECT row_id, if(held_by_filing IS NULL AND winner = row_id, 'stored', 'duplicate') AS disposition,
    held_by_filing, if(held_by_filing IS NULL, nullif(winner, row_id), NULL) AS held_by_row
FROM claims
UNION ALL
SELECT row_id, 'rejected', NULL, NULL FROM typed WHERE NOT storable
"""

CONFLICTING_KEYS_SQL = f"""
WITH {TYPED_ROWS_CTE},
sent AS (
    SELECT taxpayer AS rfc_anon, yr AS ejercicio, {STORED_AMOUNT_CASTS}, false AS in_staging
    FROM typed WHERE storable
    UNION ALL
    SELECT rfc_anon, ejercicio, {AMOUNT_SELECT_LIST}, true FROM filings
)
SELECT rfc_anon, ejercicio, count(DISTINCT [{AMOUNT_SELECT_LIST}]) AS versions,
    count(*) FILTER (NOT in_staging) AS raw_rows, bool_or(in_staging) AS already_stored,
    min(it_aa) AS min_income, max(it_aa) AS max_income
FROM sent GROUP BY ALL HAVING versions > 1
"""
