"""DuckDB SQL fragments shared by the query modules."""

from tillwatch.schemas import (
    DETAIL_COLUMNS,
    KNOWN_TYPES,
    LOG_COLUMNS,
    MONEY_COLUMNS,
    NATURAL_KEY,
)

DETAIL_COLUMNS_SQL = ", ".join(DETAIL_COLUMNS)
LOG_COLUMNS_SQL = ", ".join(LOG_COLUMNS)
MONEY_COLUMNS_SQL = ", ".join(MONEY_COLUMNS)
NATURAL_KEY_SQL = ", ".join(NATURAL_KEY)

SIMULATION_DAY = "floor((step - 1) / 24)::INTEGER"
DATED_LOG = (
    f"(SELECT *, DATE '2025-10-23' + {SIMULATION_DAY} AS ingest_date FROM transaction_log"
    " WHERE step IS NOT NULL)"
)
BOOLEAN_FLAGS = (
    "coalesce(isfraud <> 0, false) AS isfraud,"
    " coalesce(isflaggedfraud <> 0, false) AS isflaggedfraud"
)
AUDIT_ROWS = f"""(
    SELECT p.*, {LOG_COLUMNS_SQL}, ingest_date, t.created_at AS transaction_created_at
    FROM predictions p JOIN all_transactions t ON t.id = p.transaction_id)"""
NEWEST_FIRST = "prediction_time DESC, id DESC"
CONFUSION_COUNTS = """
    count(*) FILTER (NOT prediction AND NOT actual_label) AS tn,
    count(*) FILTER (prediction AND NOT actual_label) AS fp,
    count(*) FILTER (NOT prediction AND actual_label) AS fn,
    count(*) FILTER (prediction AND actual_label) AS tp"""


def trim_to_null_sql(expr: str) -> str:
    """Return SQL that trims whitespace and converts an empty result to null."""
    return rf"nullif(regexp_replace({expr}, '^\s+|\s+$', '', 'g'), '')"


CLEAN_TYPE = f"upper({trim_to_null_sql('type')})"
IS_KNOWN_OR_NULL_TYPE = f"coalesce({CLEAN_TYPE} IN {KNOWN_TYPES}, true)"


def is_nan_sql(expr: str) -> str:
    """Return SQL that detects NaN by casting to a string.

    Avoids ``isnan``, which DuckDB may optimize away based on Parquet statistics.
    """
    return f"({expr}::VARCHAR LIKE '%nan')"


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if it is invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DOUBLE), NULL)"
    )


def integer(expr: str) -> str:
    """Return SQL that parses optionally signed digits as a 32-bit integer, or null if invalid."""
    return (
        rf"if(regexp_full_match({expr}, '[+-]?\d+'), try_cast({expr} AS INTEGER), NULL)"
    )


def split_csv_line_sql(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields."""
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return (
        f"""[if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN {raw_fields}]"""
    )


def metric_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio metric: null if no rows are labeled, else 0 for a zero denominator."""
    return f"if(labeled_count = 0, NULL, coalesce(({numerator}) / nullif({denominator}, 0), 0))"


def grouped_auc_sql(group_key: str, scores_query: str) -> str:
    """Return SQL for rank-sum ``auc`` and class counts per group, from ``label`` and ``score``."""
    return f"""(
    SELECT {group_key}, count(*) FILTER (label) AS fraud_rows,
        count(*) FILTER (NOT label) AS legitimate_rows,
        (sum(mid_rank) FILTER (label) - fraud_rows * (fraud_rows + 1) / 2)
            / nullif(fraud_rows * legitimate_rows, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_key}, score) - 1) / 2 AS mid_rank
        FROM ({scores_query}) WHERE label IS NOT NULL AND isfinite(score))
    GROUP BY {group_key})"""


def model_scores_sql(input_query: str, key: str) -> str:
    """Return SQL that adds ``probability`` by recursively traversing the stored model's trees."""
    money_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in MONEY_COLUMNS)
    return f"""(
    WITH RECURSIVE inputs AS MATERIALIZED ({input_query}),
    features AS MATERIALIZED (
        SELECT {key}, feature_name, CASE feature_name {money_cases} END AS money,
            CASE WHEN starts_with(feature_name, 'type_')
                THEN ('type_' || {CLEAN_TYPE} IS NOT DISTINCT FROM feature_name)::DOUBLE
                WHEN isfinite(money) THEN (money - center) / if(spread = 0, 1, spread) END AS x
        FROM inputs, model_features),
    walk AS (
        SELECT {key}, tree_no, node_no FROM inputs, model_nodes WHERE node_no = 0
        UNION ALL
        SELECT {key}, tree_no, CASE WHEN x IS NULL THEN missing_node
            WHEN x < split_value THEN left_node ELSE right_node END
        FROM walk JOIN model_nodes USING (tree_no, node_no)
        LEFT JOIN features USING ({key}, feature_name)
        WHERE leaf_value IS NULL),
    margins AS (
        SELECT {key}, sum(leaf_value ORDER BY tree_no) AS margin
        FROM walk JOIN model_nodes USING (tree_no, node_no)
        WHERE leaf_value IS NOT NULL GROUP BY {key})
    SELECT inputs.*, 1 / (1 + exp(-coalesce(margin, 0))) AS probability
    FROM inputs LEFT JOIN margins USING ({key}))"""
