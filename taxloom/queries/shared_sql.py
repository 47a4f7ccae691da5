"""SQL expressions and CTEs shared by the DuckDB reference queries."""

from collections.abc import Iterable

from taxloom.schema import AMOUNT_COLUMNS, CELL_COLUMNS, SIGNED_AMOUNT_COLUMNS


def render_per_column(
    template: str, columns: Iterable[str] = AMOUNT_COLUMNS, separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``#`` with its name, and join the results."""
    return separator.join(template.replace("#", column) for column in columns)


AMOUNT_SELECT_LIST = render_per_column("#")
STORED_AMOUNT_CASTS = render_per_column("try_cast(round(#, 4) AS DECIMAL(20, 4)) AS #")

# Oversized numbers are clamped to +/-1e20, which preserves only the sign and marks the overflow.
PARSE_NUMBER_TEMPLATE = r"""CASE
    WHEN NOT regexp_full_match(#, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN NULL
    WHEN abs(try_cast(# AS DOUBLE)) < 1e20 THEN try_cast(trim(#) AS DECIMAL(34, 10))
    ELSE (sign(try_cast(# AS DOUBLE)) * 100000000000000000000)::DECIMAL(24, 0)
END"""

# Operands of the two accounting cross-checks. If any is oversized, they are compared as doubles.
CROSS_CHECK_OPERANDS = {
    "upaptu_c_aa": ("it_aa", "td_aa", "upaptu_c_aa"),
    "totes_c_aa": ("estec_aa", "escine_aa", "estea_aa", "otroes_aa", "totes_c_aa"),
}


def typed_rows_cte(source_table: str) -> str:
    """Build the ``typed`` CTE, which parses the raw cells as numbers.

    Adds the integer keys ``taxpayer`` and ``yr`` (null if invalid) and the ``storable`` flag.
    """
    return f"""
numbers AS MATERIALIZED (
    SELECT * REPLACE ({render_per_column(f"{PARSE_NUMBER_TEMPLATE} AS #", CELL_COLUMNS)}), struct_pack({render_per_column("#", CELL_COLUMNS)}) AS written
    FROM {source_table}
),
typed AS (
    SELECT *,
        if(rfc_anon % 1 = 0, try_cast(rfc_anon AS BIGINT), NULL) AS taxpayer,
        if(ejercicio % 1 = 0, try_cast(ejercicio AS INTEGER), NULL) AS yr,
        taxpayer IS NOT NULL AND yr IS NOT NULL
            AND {render_per_column("coalesce(abs(round(#, 4)) < 10000000000000000, true)", separator=" AND ")}
            AS storable
    FROM numbers
)"""


def any_oversized_sql(columns: Iterable[str]) -> str:
    return f"coalesce(greatest({render_per_column('abs(#)', columns)}) >= 100000000000000000000, false)"


def _exceeds_tolerance_sql(column: str, gap_expr: str) -> str:
    approx_condition = f"{gap_expr} > greatest(0.01, 1e-12 * abs({column}))"
    for operand in CROSS_CHECK_OPERANDS[column]:
        approx_condition = approx_condition.replace(
            operand,
            f"if({operand} IS NULL, NULL, try_cast(written.{operand} AS DOUBLE))",
        )
    return f"if({any_oversized_sql(CROSS_CHECK_OPERANDS[column])}, {approx_condition}, {gap_expr} > 0.01)"


def _violation_sql(condition: str, field: str, code: str) -> str:
    return f"if({condition}, {{'field': '{field}', 'code': '{code}'}}, NULL)"


def _column_violations_sql(column: str) -> Iterable[str]:
    if parsed_key := {"rfc_anon": "taxpayer", "ejercicio": "yr"}.get(column):
        yield _violation_sql(f"{column} IS NULL", column, "OBLIGATORIO_FALTANTE")
        yield _violation_sql(
            f"{column} IS NOT NULL AND {parsed_key} IS NULL",
            column,
            "TIPO_DATO_INESPERADO",
        )
    elif column not in SIGNED_AMOUNT_COLUMNS:
        yield _violation_sql(f"{column} < 0", column, "NEGATIVO_NO_PERMITIDO")
    if column == "ejercicio":
        yield _violation_sql("yr <> expected_year", column, "VALOR_INESPERADO")
    if column == "upaptu_c_aa":
        exceeds_tolerance = _exceeds_tolerance_sql(column, PROFIT_GAP)
        yield _violation_sql(
            exceeds_tolerance, "UPAPTU_C_AA_CROSSCHECK", "INCONSISTENCIA_UPAPTU"
        )
    if column == "totes_c_aa":
        exceeds_tolerance = _exceeds_tolerance_sql(column, INCENTIVE_GAP)
        yield _violation_sql(
            exceeds_tolerance, "TOTES_C_AA_CROSSCHECK", "INCONSISTENCIA_TOTES"
        )


INCENTIVE_SUM_EXPR = render_per_column(
    "coalesce(#, 0)", ["estec_aa", "escine_aa", "estea_aa", "otroes_aa"], " + "
)
PROFIT_GAP = "abs(it_aa - td_aa - upaptu_c_aa)"
INCENTIVE_GAP = f"abs({INCENTIVE_SUM_EXPR} - totes_c_aa)"

TYPED_ROWS_CTE = typed_rows_cte("raw_filings")

NULLIFIED_ROWS_CTE = f"""
chunked AS (
    SELECT *, (row_number() OVER (PARTITION BY delivery_id ORDER BY row_id) - 1) // 100000 AS chunk
    FROM typed
),
blanked AS (
    SELECT * REPLACE ({render_per_column("if(bool_or(# <> 0) OVER its_chunk, #, NULL) AS #")})
    FROM chunked WINDOW its_chunk AS (PARTITION BY delivery_id, chunk)
)"""


def validated_rows_cte(source_table: str, deliveries_table: str = "deliveries") -> str:
    """Build the ``checked`` CTE, which validates the typed rows that have a matching delivery.

    Adds each row's rule violations (``faults``) and validation status.
    """
    violation_exprs = ", ".join(
        expr for column in CELL_COLUMNS for expr in _column_violations_sql(column)
    )
    return f"""
checked AS (
    SELECT *, if(len(faults) = 0, 'Valido', 'Invalido') AS estadovalidacion
    FROM (
        SELECT r.*, list_filter([{violation_exprs}], lambda fault: fault IS NOT NULL) AS faults
        FROM {source_table} r JOIN {deliveries_table} USING (delivery_id)
    )
)"""


def disposition_cte(order: str = "delivery_id, row_id", stored: str = "filings") -> str:
    """Build the ``decided`` CTE, which assigns a ``disposition`` to each validated row.

    Deduplication keeps the first storable row per key by ``order``, unless the key already exists
    in the ``stored`` table.
    """
    return f"""
decided AS (
    SELECT *, CASE
        WHEN NOT storable THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY taxpayer, yr, storable ORDER BY {order}) = 1
            AND NOT EXISTS (FROM {stored} f WHERE f.rfc_anon = taxpayer AND f.ejercicio = yr)
        THEN 'stored'
        ELSE 'duplicate'
    END AS disposition
    FROM checked
)"""


LOADED_ROWS_CTE = f"{TYPED_ROWS_CTE}, {NULLIFIED_ROWS_CTE}, {validated_rows_cte('blanked')}, {disposition_cte()}"

_SPLIT_FIELDS_TEMPLATE = r"""list_transform(
    regexp_extract_all(',' || #, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
    lambda field: if(
        starts_with(field, '"'),
        replace(regexp_extract(field, '^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
            || regexp_extract(field, '^"((?:[^"]|"")*)"?(.*)', 2),
        field
    )
)"""

CSV_ROWS_CTE = f"""
headers AS (
    SELECT *, {render_per_column(_SPLIT_FIELDS_TEMPLATE, ["lower(header_line)"])} AS names
    FROM csv_files WHERE header_line IS NOT NULL
),
lines AS (
    SELECT file_id, line_id, line_text, names, {render_per_column(_SPLIT_FIELDS_TEMPLATE, ["line_text"])} AS fields,
        len(fields) - len(names) AS excess
    FROM csv_lines JOIN headers USING (file_id)
),
csv_cells AS (
    SELECT file_id AS delivery_id, line_id AS row_id,
        {render_per_column("nullif(fields[list_position(names, '#')], '') AS #", CELL_COLUMNS)}
    FROM lines WHERE line_text <> '' AND excess <= 0
),
loadable AS (
    SELECT file_id AS delivery_id, expected_year FROM headers
    WHERE file_id NOT IN (SELECT file_id FROM lines WHERE excess > 0)
)"""

CLASSIFIED_FILINGS_CTE = """
first_errors AS (
    SELECT id_declaracion_fk AS id_declaracion, errorid AS first_errorid,
        codigoerror AS codigo_error, count(*) OVER (PARTITION BY id_declaracion_fk) AS linked_errors
    FROM validation_errors
    QUALIFY row_number() OVER (PARTITION BY id_declaracion_fk ORDER BY errorid) = 1
),
classified AS (
    SELECT *, estadovalidacion AS estado_validacion,
        coalesce(codigo_error, if(estadovalidacion = 'Valido', 'NINGUNO', 'OTRO'))
            AS codigo_error_principal
    FROM filings LEFT JOIN first_errors USING (id_declaracion)
),
members (calidad_key, estado_validacion, codigo_error_principal) AS (
    VALUES (1::BIGINT, 'Valido', 'NINGUNO'), (2, 'Invalido', 'INCONSISTENCIA_UPAPTU'),
        (3, 'Invalido', 'INCONSISTENCIA_TOTES'), (4, 'Invalido', 'OTRO')
)"""

QUALITY_JOIN_CLAUSE = "USING (estado_validacion, codigo_error_principal)"
FACTS_WITH_YEAR = "fact_filings JOIN dim_year USING (tiempo_key)"
FACTS_WITH_YEAR_AND_TAXPAYER = (
    f"{FACTS_WITH_YEAR} JOIN dim_taxpayer USING (contribuyente_key)"
)
