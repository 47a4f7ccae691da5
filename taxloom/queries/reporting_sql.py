"""DuckDB reference queries that define the expected output of the reports."""

from taxloom.queries.shared_sql import (
    FACTS_WITH_YEAR,
    INCENTIVE_SUM_EXPR,
    FACTS_WITH_YEAR_AND_TAXPAYER,
    PROFIT_GAP,
    TYPED_ROWS_CTE,
)

_LATEST_RUN_FILTER = "logid_fk = (SELECT max(logid) FROM load_runs)"
_FACTS_WITH_YEAR_AND_QUALITY = f"{FACTS_WITH_YEAR} JOIN dim_quality USING (calidad_key)"


def _exact_mean_sql(column: str) -> str:
    """Build a SQL expression for the column's mean, rounded to eight decimal places.

    Uses integer arithmetic because DuckDB's ``avg`` returns a double.
    """
    scaled_sum = f"(sum({column}) * 100000000)::HUGEINT"
    count = f"nullif(count({column}), 0)"
    scaled_mean = (
        f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {count}) // (2 * {count}))"
    )
    return f"(({scaled_mean})::DECIMAL(28, 0) * 0.00000001)::DECIMAL(24, 8)"


RECENT_RUNS_SQL = "SELECT * FROM load_runs ORDER BY logid DESC LIMIT 2"

STATUS_COUNTS_SQL = """
SELECT estadovalidacion, count(*) AS total_declaraciones FROM filings
WHERE estadovalidacion = 'Valido'
    OR id_declaracion IN (SELECT id_declaracion_fk FROM validation_errors WHERE logid_fk = 2)
GROUP BY ALL
"""

ERROR_FREQUENCY_SQL = f"""
SELECT codigoerror, count(*) AS frecuencia FROM validation_errors WHERE {_LATEST_RUN_FILTER}
GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST
"""

ERROR_SAMPLES_SQL = f"""
FROM filings SEMI JOIN (
    FROM validation_errors WHERE {_LATEST_RUN_FILTER} AND codigoerror = 'INCONSISTENCIA_UPAPTU'
) ON id_declaracion = id_declaracion_fk
ORDER BY id_declaracion LIMIT 10
"""

DUPLICATE_KEYS_SQL = f"""
WITH {TYPED_ROWS_CTE}
SELECT *, count(*) AS numero_de_registros FROM (
    SELECT 'filings' AS table_name, rfc_anon, ejercicio FROM filings
    UNION ALL
    SELECT 'raw_filings', taxpayer, yr FROM typed WHERE taxpayer IS NOT NULL AND yr IS NOT NULL
) GROUP BY ALL HAVING numero_de_registros > 1
"""

RECONCILED_RUNS_SQL = """
WITH ledger AS (
    SELECT logid, count(errorid) AS error_count,
        count(errorid) - count(id_declaracion_fk) AS unlinked_errors,
        count(DISTINCT id_declaracion_fk) AS linked_filings
    FROM load_runs LEFT JOIN validation_errors ON logid = logid_fk GROUP BY ALL
)
SELECT ledger.*, date_diff('microsecond', fechahorainicio, fechahorafin) / 1e6 AS seconds,
    coalesce(
        totalregistrosarchivo = registrosprocesados
            AND registrosprocesados = registrosvalidoscargados + registrosinvalidos
            AND registrosinvalidos >= linked_filings,
        false
    ) AS consistent
FROM load_runs JOIN ledger USING (logid)
"""

ERROR_RATE_TREND_SQL = """
WITH months AS (
    SELECT date_trunc('month', fechahorainicio)::DATE AS month_start, count(*) AS runs,
        count(*) FILTER (estadogeneral IN ('Fallido', 'Iniciado')) AS broken_runs,
        coalesce(sum(registrosprocesados), 0)::BIGINT AS rows_processed,
        coalesce(sum(registrosinvalidos), 0)::BIGINT AS rows_invalid,
        rows_invalid / nullif(rows_processed, 0) AS invalid_share
    FROM load_runs WHERE fechahorainicio IS NOT NULL GROUP BY month_start
)
SELECT m.*, m.invalid_share - earlier.invalid_share AS share_change
FROM months m LEFT JOIN months earlier ON earlier.month_start + INTERVAL 1 MONTH = m.month_start
"""

ERROR_COOCCURRENCE_SQL = """
WITH failed AS (
    SELECT *, count(*) OVER (PARTITION BY field) AS filings FROM (
        SELECT DISTINCT id_declaracion_fk AS filing, nombrecampo AS field FROM validation_errors
        WHERE id_declaracion_fk IS NOT NULL AND nombrecampo IS NOT NULL
    )
)
SELECT a.field AS field_a, b.field AS field_b, count(*) AS filings_both,
    a.filings AS filings_a, b.filings AS filings_b,
    count(*) * (SELECT count(DISTINCT filing) FROM failed) / (a.filings * b.filings) AS lift
FROM failed a JOIN failed b ON a.filing = b.filing AND a.field < b.field
GROUP BY a.field, b.field, a.filings, b.filings
"""

CROSS_CHECK_GAPS_SQL = f"""
SELECT id_declaracion, codigoerror, computed::DECIMAL(30, 4) AS computed,
    reported::DECIMAL(30, 4) AS reported, abs(computed - reported)::DECIMAL(30, 4) AS gap, operands
FROM (
    SELECT id_declaracion, 'INCONSISTENCIA_UPAPTU' AS codigoerror,
        it_aa - td_aa AS computed, upaptu_c_aa AS reported,
        concat('IT_AA:', it_aa, ',TD_AA:', td_aa, ',UPAPTU_C_AA:', upaptu_c_aa) AS operands
    FROM filings
    UNION ALL
    SELECT id_declaracion, 'INCONSISTENCIA_TOTES', {INCENTIVE_SUM_EXPR}, totes_c_aa,
        concat('SumaInd:', {INCENTIVE_SUM_EXPR}, ',TOTES_C_AA:', totes_c_aa)
    FROM filings
) WHERE abs(computed - reported) > 0.01
"""

PROPOSED_RULE_FAILURES_SQL = f"""
WITH tried AS (
    SELECT id_declaracion, ejercicio, estadovalidacion,
        it_aa IS NULL AS income_required,
        rfis_c_aa < 0 AS result_non_negative,
        impsun_aa <> 0 AS luxury_credit_expected,
        {PROFIT_GAP} > 1 AS profit_difference,
        abs(isreje_c_aa - list_sum([0, cfdim_aa, rpm_aa, orisr_aa, impceje_c_aa])) > 1 AS tax_sum
    FROM filings
),
outcomes AS (
    SELECT *, count(*) FILTER (fails) OVER (PARTITION BY id_declaracion) AS rules_failed
    FROM tried UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (
        income_required, result_non_negative, luxury_credit_expected, profit_difference, tax_sum
    ))
)
SELECT ejercicio, rule_name, count(*) FILTER (fails) AS failures,
    count(*) FILTER (fails AND estadovalidacion = 'Valido') AS newly_failing,
    count(*) FILTER (fails AND rules_failed = 1) AS only_this_rule
FROM outcomes GROUP BY ALL
"""

YEARS_SQL = """
SELECT tiempo_key, ejercicio, count(declaracion_key) AS total_hechos
FROM dim_year LEFT JOIN fact_filings USING (tiempo_key) GROUP BY ALL ORDER BY ejercicio
"""

FACT_COUNT_SQL = "SELECT count(*) AS total_hechos FROM fact_filings"

FACT_SAMPLE_SQL = f"""
SELECT declaracion_key, rfc_anon, ejercicio, estado_validacion, codigo_error_principal,
    it_aa, td_aa, upaptu_c_aa
FROM {FACTS_WITH_YEAR_AND_TAXPAYER} JOIN dim_quality USING (calidad_key) ORDER BY 3, 1 LIMIT 20
"""

YEARLY_TOTALS_SQL = f"""
SELECT ejercicio, sum(it_aa)::DECIMAL(30, 4) AS totalingresosacumulables,
    sum(rfis_c_aa)::DECIMAL(30, 4) AS totalresultadofiscal
FROM {FACTS_WITH_YEAR} GROUP BY ALL ORDER BY 1
"""

QUALITY_DISTRIBUTION_SQL = f"""
SELECT ejercicio, estado_validacion, codigo_error_principal, count(*) AS numerodedeclaraciones
FROM {_FACTS_WITH_YEAR_AND_QUALITY} GROUP BY ALL ORDER BY 1, 4 DESC, 3
"""

TAX_BY_QUALITY_SQL = f"""
SELECT ejercicio, codigo_error_principal, {_exact_mean_sql("isreje_c_aa")} AS promedio_isr_ejercicio,
    count(*) AS numerodedeclaraciones
FROM {_FACTS_WITH_YEAR_AND_QUALITY} WHERE codigo_error_principal IN ('NINGUNO', 'INCONSISTENCIA_UPAPTU')
GROUP BY ALL ORDER BY 1, 2
"""

TOP_LOSSES_SQL = f"""
SELECT rfc_anon, sum(pfe_c_aa)::DECIMAL(30, 4) AS totalperdidafiscal_2015
FROM {FACTS_WITH_YEAR_AND_TAXPAYER} WHERE ejercicio = 2015 AND pfe_c_aa > 0 GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 5
"""

PROFIT_SHARING_SQL = f"""
SELECT ejercicio, {_exact_mean_sql("ptu_aa")} AS promedio_ptu_pagada,
    count(DISTINCT contribuyente_key) AS numerodeempresasquepagaronptu
FROM {FACTS_WITH_YEAR} WHERE ptu_aa > 0 GROUP BY ALL ORDER BY 1
"""

DASHBOARD_CUBE_SQL = f"""
SELECT ['year_code', 'year', 'code', 'total'][grouping(ejercicio, codigo_error_principal) + 1]
        AS grain,
    ejercicio, codigo_error_principal, count(*) AS fact_count,
    count(DISTINCT contribuyente_key) AS taxpayers, sum(it_aa)::DECIMAL(30, 4) AS income,
    sum(isreje_c_aa)::DECIMAL(30, 4) AS tax, sum(isrcareje_c_aa)::DECIMAL(30, 4) AS tax_due,
    sum(isrfaveje_c_aa)::DECIMAL(30, 4) AS tax_in_favour
FROM {_FACTS_WITH_YEAR_AND_QUALITY} GROUP BY CUBE (ejercicio, codigo_error_principal) HAVING fact_count > 0
"""

INCENTIVE_USAGE_SQL = f"""
SELECT ejercicio, incentive, count(DISTINCT contribuyente_key) AS claimants,
    sum(claim)::DECIMAL(30, 4) AS total, max(claim) AS largest,
    sum(claim)::DOUBLE / sum(sum(claim)) OVER (PARTITION BY ejercicio) AS year_share
FROM (FROM {FACTS_WITH_YEAR})
UNPIVOT (claim FOR incentive IN (estec_aa, escine_aa, estea_aa, otroes_aa))
WHERE claim > 0 GROUP BY ejercicio, incentive
"""
