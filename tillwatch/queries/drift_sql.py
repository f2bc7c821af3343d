"""The drift queries in DuckDB SQL."""

from tillwatch.queries.shared_sql import DATED_LOG, MONEY_COLUMNS_SQL
from tillwatch.schemas import FLAG_COLUMNS, MONEY_COLUMNS, TEXT_COLUMNS

_MONITORED_COLUMNS = [*TEXT_COLUMNS, *MONEY_COLUMNS]
_COMPARISON_KEYS = "ingest_date, reference_date, column_name"
_COMPARISON_COLUMNS = f"{_COMPARISON_KEYS}, n AS reference_values, m AS current_values"
_DATES = f"(SELECT DISTINCT ingest_date FROM {DATED_LOG})"
_CONSECUTIVE_DATE_PAIRS = f"""(
    SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS reference_date
    FROM {_DATES})"""
_ALL_DATE_PAIRS = f"""(
    SELECT a.ingest_date, b.ingest_date AS reference_date
    FROM {_DATES} a JOIN {_DATES} b ON b.ingest_date < a.ingest_date)"""
_LATEST_TRAINING_DATE = """
    SELECT training_date FROM training_runs WHERE training_date IS NOT NULL {}
    ORDER BY finished_at DESC, run_id DESC LIMIT 1"""
_FINISHED_BY_INGEST_DATE = "AND epoch(finished_at) < epoch(ingest_date + 1)"


def _chi_square_p_value_sql(statistic: str, degrees_of_freedom: str) -> str:
    x = f"(({statistic}) / 2)"
    a = f"(({degrees_of_freedom}) / 2)"
    terms = (
        f"[exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1)) FOR k IN range(3000)]"
    )
    return f"""CASE WHEN {a} = 0 OR {x} = 0 THEN 1 WHEN {x} > 2 * {a} + 100 THEN 0.000001
        ELSE greatest(1 - list_sum({terms}), 0.000001) END"""


def _drift_statistics_sql(date_pairs: str) -> str:
    """Build SQL for all drift statistics per date pair and log column, excluding ``step``."""
    return f"""(
    WITH observed AS MATERIALIZED (
        SELECT ingest_date AS day, column_name, x, NULL AS text
        FROM {DATED_LOG} UNPIVOT (x FOR column_name IN ({MONEY_COLUMNS_SQL})) WHERE isfinite(x)
        UNION ALL SELECT ingest_date, column_name, (flag <> 0)::DOUBLE, NULL
        FROM {DATED_LOG} UNPIVOT (flag FOR column_name IN ({", ".join(FLAG_COLUMNS)}))
        UNION ALL SELECT ingest_date, column_name, NULL, text
        FROM {DATED_LOG} UNPIVOT (text FOR column_name IN ({", ".join(TEXT_COLUMNS)}))),
    counts AS (
        SELECT {_COMPARISON_KEYS}, x, text, count(*) FILTER (day = reference_date) AS r,
            count(*) FILTER (day = ingest_date) AS c
        FROM (SELECT *, unnest([ingest_date, reference_date]) AS day FROM {date_pairs})
        JOIN observed USING (day) GROUP BY ALL),
    shares AS (
        SELECT *, sum(r) OVER whole::BIGINT AS n, sum(c) OVER whole::BIGINT AS m,
            r / n AS p, c / m AS q, (r + c) / (n + m) AS pooled,
            abs(sum(r) OVER up_to / n - sum(c) OVER up_to / m) AS gap,
            lead(x) OVER up_to - x AS width, sum(r * x) OVER whole / n AS mean
        FROM counts
        WINDOW whole AS (PARTITION BY {_COMPARISON_KEYS}),
            up_to AS (PARTITION BY {_COMPARISON_KEYS} ORDER BY x)),
    statistics AS (
        SELECT {_COMPARISON_KEYS}, n, m, count(*) AS categories, count(*) FILTER (r = 0) AS unseen,
            sum(p * x) AS reference_mean, sum(q * x) AS current_mean, max(gap) AS ks,
            coalesce(sum(gap * width), 0) AS distance,
            distance / greatest(sqrt(sum(p * pow(x - mean, 2))), 0.001) AS wasserstein,
            if(unseen = 0, sum(pow(c - p * m, 2) / nullif(p * m, 0)), NULL) AS chi_square,
            sqrt(greatest(sum(if(p > 0, p * ln(2 * p / (p + q)), 0)
                + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2, 0)) AS jensen_shannon,
            max(if(pooled = 1, 0, abs(p - q) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)))) AS z
        FROM shares WHERE n > 0 AND m > 0 GROUP BY {_COMPARISON_KEYS}, n, m)
    SELECT *, if(ks = 0, 1, greatest(0.000001, 2 * list_sum(
            [pow(-1, k - 1) * exp(-2 * pow(k * ks, 2) * n * m / (n + m)) FOR k IN range(1, 1000)]
        ))) AS ks_p,
        if(unseen = 0, {_chi_square_p_value_sql("chi_square", "categories - 1")}, NULL) AS chi_square_p,
        if(categories <= 2, {_chi_square_p_value_sql("z * z", "1")}, NULL) AS z_p
    FROM statistics)"""


def _drift_report_sql(date_pairs: str) -> str:
    return f"""(
    SELECT {_COMPARISON_KEYS}, CASE
            WHEN column_name IN {MONEY_COLUMNS} AND categories > 5
                THEN if(n <= 1000, 'ks', 'wasserstein')
            WHEN n > 1000 THEN 'jensen_shannon' WHEN categories <= 2 THEN 'z_test'
            WHEN categories > 2 THEN 'chi_square' END AS test,
        CASE test WHEN 'ks' THEN ks WHEN 'wasserstein' THEN wasserstein WHEN 'z_test' THEN z
            WHEN 'chi_square' THEN chi_square ELSE jensen_shannon END AS statistic,
        CASE test WHEN 'ks' THEN ks_p < 0.05 WHEN 'z_test' THEN z_p < 0.05
            WHEN 'chi_square' THEN unseen > 0 OR chi_square_p < 0.05
            ELSE coalesce(statistic >= 0.1, false) END AS drifted
    FROM (
        SELECT *, unnest({_MONITORED_COLUMNS}) AS column_name FROM {date_pairs}
        WHERE reference_date <> ingest_date AND reference_date IN {_DATES})
    LEFT JOIN {_drift_statistics_sql(date_pairs)} USING ({_COMPARISON_KEYS}))"""


def _drift_summary_sql(date_pairs: str) -> str:
    return f"""(
    SELECT ingest_date, reference_date, count(*) FILTER (drifted)::INTEGER AS drifted_columns,
        drifted_columns >= 3 AS critical
    FROM {_drift_report_sql(date_pairs)} GROUP BY ingest_date, reference_date)"""


DRIFT_KS = f"""
SELECT {_COMPARISON_COLUMNS}, ks AS statistic, ks_p AS p_value, p_value < 0.05 AS drifted
FROM {_drift_statistics_sql(_CONSECUTIVE_DATE_PAIRS)} WHERE column_name IN {MONEY_COLUMNS}"""

DRIFT_WASSERSTEIN = f"""
SELECT {_COMPARISON_COLUMNS}, distance, wasserstein AS statistic, statistic >= 0.1 AS drifted
FROM {_drift_statistics_sql(_CONSECUTIVE_DATE_PAIRS)} WHERE column_name IN {MONEY_COLUMNS}"""

# Exact reference values for validating the sketch-based estimates.
WASSERSTEIN_BETWEEN_ALL_DATES = f"""
SELECT {_COMPARISON_COLUMNS}, wasserstein AS statistic
FROM {_drift_statistics_sql(_ALL_DATE_PAIRS)} WHERE column_name IN {MONEY_COLUMNS}"""

DRIFT_CHI_SQUARE = f"""
SELECT {_COMPARISON_COLUMNS}, unseen AS unseen_categories, chi_square AS statistic, chi_square_p AS p_value,
    unseen > 0 OR p_value < 0.05 AS drifted
FROM {_drift_statistics_sql(_CONSECUTIVE_DATE_PAIRS)} WHERE column_name IN {TEXT_COLUMNS}"""

DRIFT_Z_TEST = f"""
SELECT {_COMPARISON_COLUMNS}, reference_mean AS reference_share, current_mean AS current_share,
    z AS statistic, z_p AS p_value, p_value < 0.05 AS drifted
FROM {_drift_statistics_sql(_CONSECUTIVE_DATE_PAIRS)} WHERE column_name IN {FLAG_COLUMNS}"""

DRIFT_JENSEN_SHANNON = f"""
SELECT {_COMPARISON_COLUMNS}, categories, jensen_shannon AS statistic, statistic >= 0.1 AS drifted
FROM {_drift_statistics_sql(_CONSECUTIVE_DATE_PAIRS)} WHERE column_name IN {TEXT_COLUMNS}"""

DRIFT_REPORT = f"SELECT * FROM {_drift_report_sql(_CONSECUTIVE_DATE_PAIRS)}"

DRIFT_HISTORY = f"""
WITH planned AS MATERIALIZED (
    SELECT ingest_date, coalesce(trained, previous) AS reference_date,
        CASE WHEN trained IS NOT NULL THEN 'training' WHEN previous IS NOT NULL THEN 'baseline' END
            AS reference_kind
    FROM (
        SELECT ingest_date, reference_date AS previous,
            ({_LATEST_TRAINING_DATE.format(_FINISHED_BY_INGEST_DATE)}) AS trained
        FROM {_CONSECUTIVE_DATE_PAIRS}))
SELECT planned.*, CASE WHEN reference_date IS NULL THEN 'first_date'
        WHEN reference_date = ingest_date THEN 'same_date'
        WHEN critical IS NULL THEN 'no_reference_rows' ELSE 'checked' END AS status,
    drifted_columns, critical
FROM planned LEFT JOIN {_drift_summary_sql("planned")} USING (ingest_date, reference_date)"""

CHECK_LATEST_DRIFT = f"""
WITH newest AS MATERIALIZED (
    SELECT ingest_date, coalesce(({_LATEST_TRAINING_DATE.format("")}), reference_date) AS reference_date
    FROM {_CONSECUTIVE_DATE_PAIRS} ORDER BY ingest_date DESC LIMIT 1)
SELECT column_name, ingest_date, reference_date, test, statistic, drifted,
    avg(drifted::INTEGER) OVER () AS drift_share, drift_share > 0.3 AS critical
FROM {_drift_report_sql("newest")}"""

RETRAIN_SCHEDULE = f"""
WITH RECURSIVE verdicts AS MATERIALIZED {_drift_summary_sql(_ALL_DATE_PAIRS)},
calendar AS MATERIALIZED (SELECT ingest_date, reference_date AS previous FROM {_CONSECUTIVE_DATE_PAIRS}),
schedule AS (
    SELECT ingest_date, NULL::DATE AS reference_date, NULL::INTEGER AS drifted_columns,
        false AS retrain, NULL::DATE AS training_date
    FROM calendar WHERE previous IS NULL
    UNION ALL
    SELECT v.*, if(critical, s.ingest_date, s.training_date)
    FROM schedule s JOIN calendar c ON c.previous = s.ingest_date
    JOIN verdicts v ON v.ingest_date = c.ingest_date
        AND v.reference_date = coalesce(s.training_date, s.ingest_date))
SELECT * FROM schedule"""
