"""DuckDB SQL reference queries for the warehouse jobs, run against the source tables."""

from quarterlight.sources.schemas import (
    BUSINESS_DATE_COLUMNS,
    PRIMARY_KEYS,
    SOURCE_SCHEMAS,
)

SEEDED_REGIONS = """
SELECT *, false AS inserted FROM dim_region
UNION ALL
SELECT (SELECT coalesce(max(region_id), 0) FROM dim_region) + row_number() OVER (ORDER BY place),
       code, name, planning_group, true
FROM (
    VALUES (1, 'NA', 'North America', 'AMER'), (2, 'EU', 'Europe', 'EMEA'),
           (3, 'AP', 'Asia Pacific', 'APAC'), (4, 'LA', 'Latin America', 'LATAM'),
           (5, 'ME', 'Middle East', 'EMEA'), (6, 'AF', 'Africa', 'EMEA')
) standard (place, code, name, planning_group)
WHERE code NOT IN (SELECT region_code FROM dim_region)
"""

QUARTERLY_PERFORMANCE = """
WITH cents AS (
    SELECT region_code, date_trunc('quarter', booking_date)::DATE AS quarter_start,
           (sum(booking_amount_usd) * 100)::HUGEINT AS b,
           (sum(target_amount_usd) * 100)::HUGEINT AS t
    FROM daily_bookings GROUP BY ALL
)
SELECT region_code, quarter_start, b / 100 AS bookings_usd, t / 100 AS target_usd,
       sign(b * t) * ((abs(b) * 100000 // nullif(abs(t), 0) + 5) // 10) / 10000 AS attainment_ratio
FROM cents
"""

REFRESHED_QUARTERLY_PERFORMANCE = f"""
WITH loads AS (
    SELECT *, loaded_at < date_trunc('quarter', max(booking_date) OVER ()) AS early
    FROM daily_bookings
)
SELECT * FROM ({QUARTERLY_PERFORMANCE}) JOIN (
    SELECT region_code, date_trunc('quarter', booking_date)::DATE AS quarter_start,
           (sum(booking_amount_usd) FILTER (early))::DOUBLE AS previous_bookings_usd,
           CASE WHEN NOT bool_or(early) THEN 'new' WHEN NOT bool_and(early) THEN 'restated'
                ELSE 'unchanged'
           END AS change_type
    FROM loads GROUP BY ALL
) USING (region_code, quarter_start)
"""

ACCOUNT_OPPORTUNITY_ROLLUP = """
WITH gathered AS (
    SELECT region_code, account_id, list(snapshot_date) AS dates,
           list(weighted_pipeline_usd) AS amounts, list(commit_probability) AS odds,
           list(slippage_risk) AS labels
    FROM opportunity_snapshots GROUP BY ALL
)
SELECT region_code, account_id, list_max(dates) AS latest_snapshot_date,
       list_sum(amounts)::DOUBLE AS weighted_pipeline_usd, list_avg(odds) AS avg_commit_probability,
       list_max(labels) AS slippage_risk,
       [label FOR label IN ['high', 'medium', 'low'] IF list_contains(labels, label)][1]
           AS worst_slippage_risk
FROM gathered
"""

HIGH_SLIPPAGE_ACCOUNTS = f"""
SELECT account_id, * EXCLUDE (account_id, latest_snapshot_date, worst_slippage_risk)
FROM ({ACCOUNT_OPPORTUNITY_ROLLUP}) WHERE slippage_risk = 'high'
ORDER BY weighted_pipeline_usd DESC NULLS LAST, account_id, region_code LIMIT 25
"""

EXECUTIVE_KPIS = f"""
WITH combinations AS (
    FROM customer_contracts
    LEFT JOIN product_usage USING (account_id)
    LEFT JOIN ({ACCOUNT_OPPORTUNITY_ROLLUP}) USING (account_id)
)
SELECT current_date AS snapshot_date, count(DISTINCT account_id) AS accounts_in_scope,
       sum(contract_value_usd)::DOUBLE AS total_contract_value_usd,
       avg(satisfaction_score) AS avg_satisfaction_score,
       count(*) FILTER (slippage_risk = 'high') AS high_pipeline_accounts,
       (SELECT sum(contract_value_usd)::DOUBLE FROM customer_contracts) AS contract_value_once_usd,
       count(DISTINCT account_id) FILTER (slippage_risk = 'high') AS high_accounts_once
FROM combinations HAVING count(*) > 0
"""

WAREHOUSE_OBJECTS = " UNION ALL ".join(
    f"SELECT '{name}' AS object_name, '{kind}' AS object_kind, count(*) AS row_count FROM {relation}"
    for name, kind, relation in (
        ("dim_region", "table", f"({SEEDED_REGIONS})"),
        ("dim_account", "table", "customer_contracts"),
        ("fact_daily_bookings", "table", "daily_bookings"),
        ("fact_pipeline_snapshot", "table", "opportunity_snapshots"),
        ("fact_product_usage", "table", "product_usage"),
        ("vw_regional_forecast", "view", f"({QUARTERLY_PERFORMANCE})"),
        ("vw_pipeline_risk", "view", f"({ACCOUNT_OPPORTUNITY_ROLLUP})"),
        ("mv_exec_kpis", "materialized", f"({EXECUTIVE_KPIS})"),
    )
)

_NULL_PREDICATES = {
    table: " OR ".join(f"{column} IS NULL" for column in SOURCE_SCHEMAS[table].names)
    for table in PRIMARY_KEYS
}
_FACT_ROWS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {_NULL_PREDICATES[table]} AS has_null, account_id,
           {"NULL" if table == "product_usage" else "region_code"} AS region_code,
           json_array({", ".join(PRIMARY_KEYS[table])}) AS row_key
    FROM {table}
    """ for table in BUSINESS_DATE_COLUMNS)

WAREHOUSE_LOAD_COUNTS = f"""
WITH codes AS (SELECT region_code FROM ({SEEDED_REGIONS})),
accounts AS (
    SELECT account_id,
           CASE WHEN {_NULL_PREDICATES["customer_contracts"]} THEN 'null_value'
                WHEN region_code NOT IN (FROM codes) THEN 'unknown_region'
                ELSE 'loaded'
           END AS status
    FROM customer_contracts
),
facts AS (
    SELECT table_name, row_key,
           CASE WHEN has_null THEN 'null_value'
                WHEN region_code NOT IN (FROM codes) THEN 'unknown_region'
                WHEN account_id NOT IN (SELECT account_id FROM accounts WHERE status = 'loaded')
                    THEN 'unknown_account'
           END AS refusal
    FROM ({_FACT_ROWS})
),
statuses (table_name, status) AS (
    SELECT 'customer_contracts', status FROM accounts
    UNION ALL
    SELECT table_name, coalesce(refusal, if(
        row_number() OVER (PARTITION BY table_name, row_key, refusal) = 1, 'loaded', 'duplicate_key'
    ))
    FROM facts
)
SELECT table_name, status, count(*) AS row_count FROM statuses GROUP BY ALL
"""

_FOREIGN_KEY_TABLES = {"region_code": "dim_region", "account_id": "customer_contracts"}
_CONSTRAINT_CHECKS = (
    *(
        (table, "not_null", column, f"count(*) FILTER ({column} IS NULL)")
        for table in PRIMARY_KEYS
        for column in SOURCE_SCHEMAS[table].names
        if column != "loaded_at"
    ),
    *(
        (
            table,
            "primary_key",
            ",".join(key),
            f"count(*) - count(DISTINCT ({', '.join(key)}))",
        )
        for table, key in PRIMARY_KEYS.items()
    ),
    ("dim_region", "unique", "region_code", "count(*) - count(DISTINCT region_code)"),
    *(
        (
            table,
            "foreign_key",
            column,
            f"count(*) FILTER ({column} NOT IN (SELECT {column} FROM {parent_table}))",
        )
        for table in PRIMARY_KEYS
        for column, parent_table in _FOREIGN_KEY_TABLES.items()
        if column in SOURCE_SCHEMAS[table].names and parent_table != table
    ),
)

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{constraint_type}' AS constraint_type, '{columns}' AS column_names,
           {violations_expr} AS violations
    FROM {table}
    """ for table, constraint_type, columns, violations_expr in _CONSTRAINT_CHECKS)
