"""DuckDB reference SQL for the expected results of the analytical queries."""

from taxloom.queries.shared_sql import (
    AMOUNT_SELECT_LIST,
    FACTS_WITH_YEAR,
    FACTS_WITH_YEAR_AND_TAXPAYER,
    PARSE_NUMBER_TEMPLATE,
    TYPED_ROWS_CTE,
    render_per_column,
)

AMOUNT_PROFILE_SQL = f"""
SELECT ejercicio, column_name, count(*) - count(amount) AS null_count,
    count(*) FILTER (amount = 0) AS zero_count, count(*) FILTER (amount < 0) AS negative_count,
    count(*) FILTER (amount > 0) AS positive_count,
    min(amount) AS min_value, max(amount) AS max_value, sum(amount)::DECIMAL(30, 4) AS total
FROM filings UNPIVOT INCLUDE NULLS (amount FOR column_name IN ({AMOUNT_SELECT_LIST})) GROUP BY ALL
"""

FIRST_DIGITS_SQL = """
SELECT ejercicio, column_name, digit::INTEGER AS digit,
    count(*) FILTER (regexp_extract(amount::VARCHAR, '[1-9]') = digit::VARCHAR) AS observed,
    observed / count(*) AS observed_share, log10(1 + 1 / digit) AS expected_share
FROM filings UNPIVOT (amount FOR column_name IN (it_aa, td_aa)), range(1, 10) t (digit)
WHERE amount <> 0 GROUP BY ejercicio, column_name, digit
"""

CLIPPED_MARGINS_SQL = """
WITH RECURSIVE passes AS (
    SELECT ejercicio, (it_aa - td_aa)::DOUBLE / it_aa::DOUBLE AS margin, 0 AS rounds
    FROM filings WHERE it_aa > 0 AND td_aa IS NOT NULL
    UNION ALL
    SELECT ejercicio, margin, rounds + 1 FROM (
        SELECT *, min(margin) OVER its_year < max(margin) OVER its_year
            AND abs(margin - avg(margin) OVER its_year) > 3 * stddev_pop(margin) OVER its_year
            AS outlier
        FROM passes WINDOW its_year AS (PARTITION BY ejercicio)
    ) QUALIFY bool_or(outlier) OVER (PARTITION BY ejercicio) AND NOT outlier
)
SELECT ejercicio, count(*) AS kept, max(count(*)) OVER its_year - count(*) AS removed, rounds,
    avg(margin) AS mean_margin, stddev_pop(margin) AS sd_margin
FROM passes GROUP BY ejercicio, rounds WINDOW its_year AS (PARTITION BY ejercicio)
QUALIFY rounds = max(rounds) OVER its_year
"""

DELIVERY_DRIFT_SQL = f"""
WITH delivered AS (
    FROM (
        SELECT delivery_id,
            try_cast(round({render_per_column(PARSE_NUMBER_TEMPLATE, ["it_aa"])}, 4) AS DECIMAL(20, 4)) AS income
        FROM raw_filings
    ) WHERE income > 0
),
pooled AS (
    SELECT delivery_id, income, 1 AS sent FROM delivered
    UNION ALL
    SELECT delivery_id, it_aa, 0 FROM filings, (SELECT DISTINCT delivery_id FROM delivered)
    WHERE it_aa > 0
),
shares AS (
    SELECT *, sum(sent) OVER so_far / sum(sent) OVER whole AS sent_share,
        sum(1 - sent) OVER so_far / nullif(sum(1 - sent) OVER whole, 0) AS stored_share
    FROM pooled
    WINDOW whole AS (PARTITION BY delivery_id), so_far AS (PARTITION BY delivery_id ORDER BY income)
)
SELECT delivery_id, sum(sent)::BIGINT AS value_count,
    min(income) FILTER (sent_share >= 0.5) AS median_income,
    max(abs(sent_share - stored_share)) AS distance
FROM shares GROUP BY ALL
"""

TOP_TAXPAYERS_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY ejercicio ORDER BY tax DESC) AS tax_rank,
        tax::DOUBLE / sum(tax) OVER (PARTITION BY ejercicio) AS year_share
    FROM (
        SELECT ejercicio, rfc_anon, sum(isreje_c_aa)::DECIMAL(30, 4) AS tax
        FROM {FACTS_WITH_YEAR_AND_TAXPAYER} WHERE isreje_c_aa > 0 GROUP BY ALL
    )
)
SELECT r.*, earlier.tax_rank AS previous_rank
FROM ranked r LEFT JOIN ranked earlier
    ON r.rfc_anon = earlier.rfc_anon AND r.ejercicio = earlier.ejercicio::BIGINT + 1
WHERE r.tax_rank <= 100
"""

INCOME_DECILES_SQL = f"""
SELECT ejercicio, (10 * place // size + 1)::INTEGER AS decile, count(*) AS fact_count,
    min(it_aa) AS min_income, max(it_aa) AS max_income, sum(it_aa)::DECIMAL(30, 4) AS income,
    coalesce(sum(isreje_c_aa), 0)::DECIMAL(30, 4) AS tax, tax::DOUBLE / income AS effective_rate
FROM (
    SELECT *, count(*) OVER (PARTITION BY ejercicio) AS size,
        row_number() OVER (PARTITION BY ejercicio ORDER BY it_aa, declaracion_key) - 1 AS place
    FROM {FACTS_WITH_YEAR} WHERE it_aa > 0
) GROUP BY ejercicio, decile
"""

TAX_CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER downwards AS place, sum(tax) OVER downwards AS so_far,
        count(*) OVER its_year AS size, sum(tax) OVER its_year AS whole
    FROM (
        SELECT ejercicio, contribuyente_key, sum(isreje_c_aa) AS tax
        FROM {FACTS_WITH_YEAR} WHERE isreje_c_aa > 0 GROUP BY ALL
    )
    WINDOW its_year AS (PARTITION BY ejercicio),
        downwards AS (PARTITION BY ejercicio ORDER BY tax DESC, contribuyente_key)
)
SELECT ejercicio, size AS payers, whole::DECIMAL(30, 4) AS total,
    sum(tax) FILTER (place <= ceil(size / 100))::DOUBLE / whole AS top_percent_share,
    min(place) FILTER (2 * so_far >= whole) AS payers_for_half,
    sum(tax::DOUBLE * (size + 1 - 2 * place)) / size / whole AS gini
FROM ranked GROUP BY ejercicio, size, whole
"""

YEAR_OVER_YEAR_SQL = """
SELECT f.rfc_anon, f.ejercicio, f.it_aa AS income, p.it_aa AS previous_income,
    if(p.it_aa > 0, (f.it_aa - p.it_aa)::DOUBLE / p.it_aa, NULL) AS growth,
    coalesce(f.upaptu_c_aa < 0 AND p.upaptu_c_aa > 0, false) AS turned_to_loss
FROM filings f JOIN filings p ON f.rfc_anon = p.rfc_anon AND f.ejercicio = p.ejercicio::BIGINT + 1
"""

TAXPAYER_HISTORY_SQL = """
WITH streaks AS (
    SELECT rfc_anon, island, count(*) AS years FROM (
        SELECT rfc_anon,
            ejercicio - row_number() OVER (PARTITION BY rfc_anon ORDER BY ejercicio) AS island
        FROM filings WHERE estadovalidacion = 'Invalido'
    ) GROUP BY ALL
)
SELECT rfc_anon, min(ejercicio) AS first_year, max(ejercicio) AS last_year,
    count(*) AS filing_count, last_year::BIGINT - first_year + 1 - count(*) AS skipped_years,
    count(*) FILTER (estadovalidacion = 'Invalido') AS invalid_count,
    (SELECT coalesce(max(years), 0) FROM streaks s WHERE s.rfc_anon = f.rfc_anon)
        AS longest_invalid_streak,
    last(estadovalidacion ORDER BY ejercicio) AS latest_status
FROM filings f GROUP BY rfc_anon
"""

LOSS_CARRYFORWARD_SQL = """
WITH RECURSIVE claims AS (
    SELECT rfc_anon, ejercicio, greatest(pfea_aa, 0)::DECIMAL(30, 4) AS claimed,
        greatest(pfe_c_aa, 0)::DECIMAL(30, 4) AS new_loss,
        row_number() OVER (PARTITION BY rfc_anon ORDER BY ejercicio) AS step
    FROM filings
),
balances AS (
    SELECT rfc_anon, step, 0::DECIMAL(30, 4) AS opening FROM claims WHERE step = 1
    UNION ALL
    SELECT rfc_anon, step + 1, opening - least(claimed, opening) + new_loss
    FROM balances JOIN claims USING (rfc_anon, step)
)
SELECT rfc_anon, ejercicio, opening, claimed, least(claimed, opening) AS allowed,
    (claimed - allowed)::DECIMAL(30, 4) AS unsupported, new_loss,
    (opening - allowed + new_loss)::DECIMAL(30, 4) AS closing
FROM claims JOIN balances USING (rfc_anon, step)
"""

COHORT_RETENTION_SQL = f"""
WITH cohorts AS (
    SELECT contribuyente_key, min(ejercicio) AS cohort_year,
        count(*) OVER (PARTITION BY min(ejercicio)) AS cohort_size
    FROM {FACTS_WITH_YEAR} GROUP BY contribuyente_key
)
SELECT cohort_year, ejercicio, cohort_size, count(DISTINCT contribuyente_key) AS active,
    active / cohort_size AS retention
FROM {FACTS_WITH_YEAR} JOIN cohorts USING (contribuyente_key)
GROUP BY cohort_year, ejercicio, cohort_size
"""

IDENTICAL_FIGURES_GROUPS_SQL = """
WITH RECURSIVE ties AS (
    SELECT rfc_anon, (ejercicio, it_aa, td_aa)::VARCHAR AS figures
    FROM filings WHERE it_aa > 0 AND td_aa > 0
    QUALIFY count(DISTINCT rfc_anon) OVER (PARTITION BY ejercicio, it_aa, td_aa) > 1
),
labels AS (
    SELECT rfc_anon, figures, rfc_anon AS label FROM ties
    UNION ALL
    SELECT rfc_anon, figures, min(lowest) OVER (PARTITION BY rfc_anon)
    FROM (SELECT *, min(label) OVER (PARTITION BY figures) AS lowest FROM labels)
    QUALIFY bool_or(lowest < label) OVER ()
)
SELECT rfc_anon, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM labels GROUP BY rfc_anon
"""

# For approximations and models, only the row set and the exact columns can be specified.
VALID_KEYS_SQL = f"""
WITH {TYPED_ROWS_CTE}
SELECT row_id, taxpayer AS rfc_anon, yr AS ejercicio FROM typed
WHERE taxpayer IS NOT NULL AND yr IS NOT NULL
"""

FILINGS_BEFORE_2015_SQL = """
SELECT rfc_anon, count(*) FILTER (ejercicio < 2015) AS prior_filings
FROM filings GROUP BY ALL HAVING bool_or(ejercicio = 2015)
"""

LATEST_INCOMES_SQL = """
SELECT rfc_anon, max(ejercicio) AS last_year, arg_max(it_aa, ejercicio) AS last_income
FROM filings WHERE ejercicio < 2015 AND it_aa > 0 GROUP BY ALL
"""

TAXPAYER_FEATURES_SQL = """
SELECT rfc_anon, ln(avg(it_aa)) AS log_income,
    least(sum(td_aa)::DOUBLE / sum(it_aa), 3) AS deduction_ratio,
    avg((td_aa > it_aa)::INTEGER) AS loss_share
FROM filings WHERE it_aa > 0 AND td_aa >= 0 GROUP BY ALL
"""
