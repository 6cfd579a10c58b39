"""DuckDB reference queries that reproduce the publishing job results from the source tables."""

from quarterlight.plans.forecast_sql import (
    FORECAST_SCENARIOS,
    FORECAST_SUMMARY,
    REGIONAL_FORECAST,
)
from quarterlight.plans.risk_sql import (
    ACCOUNT_RISK_SCORES,
    RISK_ORDER,
    TOP_RISK_ACCOUNTS,
)
from quarterlight.sources.schemas import (
    DATE,
    MAIN_MEASURE_COLUMNS,
    SOURCE_SCHEMAS,
    TEXT,
)

_USD_FORMAT_SQL = "'$' || printf('%,d', round_even({}, 0)::BIGINT)"
_GAP_MESSAGE = f"""
    'Current-quarter forecast gap remains ' || {_USD_FORMAT_SQL.format("forecast_gap_usd")} || '.'
"""
_ACCOUNT_MESSAGE = """
    coalesce(account_name, 'nan') || ' is carrying elevated forecast risk with score '
    || coalesce(printf('%.1f', risk_score), 'nan') || '.'
"""
_RANKED_REGIONS = f"""
SELECT *, row_number() OVER (
    ORDER BY forecast_gap_usd DESC, weighted_pipeline_usd DESC, region_code
) AS place
FROM ({REGIONAL_FORECAST})
"""

FORECAST_ALERTS = f"""
SELECT 0 AS alert_rank, if(forecast_gap_usd > 400000, 'high', 'medium') AS severity,
       'portfolio' AS account_id, 'all' AS region_code, {_GAP_MESSAGE} AS message,
       'Review conversion assumptions, renewal slippage, and regional recovery plans.'
           AS recommended_action
FROM ({FORECAST_SUMMARY}) WHERE forecast_gap_usd > 0
UNION ALL
SELECT risk_rank, if(risk_score >= 62, 'high', 'medium'), account_id, region_code,
       {_ACCOUNT_MESSAGE}, recommended_action
FROM ({TOP_RISK_ACCOUNTS}) WHERE risk_rank <= 5
"""

NOTIFY_HIGH_RISK = f"""
SELECT 'account' AS alert_scope, account_id, region_code, 'commercial-forecast-alerts' AS channel,
       '[HIGH] Forecast signal for ' || account_id AS subject, {_ACCOUNT_MESSAGE} AS body
FROM ({ACCOUNT_RISK_SCORES}) WHERE risk_score >= 62
UNION ALL
SELECT 'region', 'portfolio', region_code, 'commercial-forecast-alerts',
       if(forecast_gap_usd > 400000, '[HIGH]', '[MEDIUM]') || ' Forecast signal for '
       || region_code,
       {_GAP_MESSAGE}
FROM ({REGIONAL_FORECAST}) WHERE forecast_gap_usd > 0
"""

EXECUTIVE_HIGHLIGHTS = f"""
WITH regions AS ({_RANKED_REGIONS})
SELECT accounts_in_scope, {_USD_FORMAT_SQL.format("current_quarter_bookings_usd")} AS bookings_text,
       {_USD_FORMAT_SQL.format("quarterly_target_usd")} AS target_text,
       printf('%.1f%%', s.attainment_pct) AS attainment_text,
       {_USD_FORMAT_SQL.format("s.weighted_pipeline_usd")} AS weighted_text,
       {_USD_FORMAT_SQL.format("s.forecast_gap_usd")} AS gap_text,
       r.region_code AS worst_region_code,
       {_USD_FORMAT_SQL.format("r.forecast_gap_usd")} AS worst_region_gap_text,
       {_USD_FORMAT_SQL.format("r.weighted_pipeline_usd")} AS worst_region_weighted_text,
       (
           SELECT string_agg(
               concat_ws(
                   '|', region_code, {_USD_FORMAT_SQL.format("bookings_usd")}, {_USD_FORMAT_SQL.format("target_usd")},
                   coalesce(printf('%.1f%%', projected_attainment_pct), 'n/a')
               ),
               '; ' ORDER BY place
           )
           FROM regions WHERE place <= 5
       ) AS top_regions_text,
       account_name AS top_account_name, printf('%.1f', risk_score) AS top_account_score_text,
       recommended_action AS top_account_action
FROM ({FORECAST_SUMMARY}) s
LEFT JOIN regions r ON place = 1
LEFT JOIN ({TOP_RISK_ACCOUNTS}) ON risk_rank = 1
"""

_NUMERIC_EXPR_BY_TYPE = {TEXT: "length({})", DATE: "{} - DATE '1970-01-01'"}

RAW_EXTRACT_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({field.name} IS NULL) AS null_count,
           coalesce(sum({_NUMERIC_EXPR_BY_TYPE.get(field.dataType, "{}").format(field.name)}), 0)::DOUBLE
               AS control_total
    FROM {table}
    """
    for table in MAIN_MEASURE_COLUMNS
    for field in SOURCE_SCHEMAS[table]
    if field.name != "loaded_at"
)

DASHBOARD_CONTENTS = f"""
SELECT 'summary' AS section_name, 1 AS item_no, 'portfolio' AS item_key, forecast_gap_usd AS figure
FROM ({FORECAST_SUMMARY})
UNION ALL
SELECT 'regions', place::INT, region_code, forecast_gap_usd
FROM ({_RANKED_REGIONS}) WHERE place <= 8
UNION ALL
SELECT 'pipeline_risk', (row_number() OVER (ORDER BY {RISK_ORDER}))::INT AS place, account_id,
       risk_score
FROM ({ACCOUNT_RISK_SCORES}) QUALIFY place <= 12
UNION ALL
SELECT 'alerts', (row_number() OVER (ORDER BY alert_rank))::INT, account_id, NULL
FROM ({FORECAST_ALERTS})
UNION ALL
SELECT 'scenarios',
       list_position(
           ['baseline_plus_conversion', 'renewal_recovery', 'combined_play'], scenario_name
       ),
       scenario_name, revenue_uplift_usd
FROM ({FORECAST_SCENARIOS})
"""

SCENARIO_LOOKUP = f"""
SELECT requested_name, scenario_name IS NOT NULL AS found, revenue_uplift_usd, attainment_pct
FROM unnest(['combined_play', 'renewal_recovery', 'Combined_Play', 'price_rise']) r(requested_name)
LEFT JOIN ({FORECAST_SCENARIOS}) ON requested_name = scenario_name
"""

PUBLISHED_OUTPUT_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS output_name, count(*) AS row_count,
           coalesce(sum({measure}), 0)::DOUBLE AS control_total
    FROM {relation}
    """
    for name, relation, measure in (
        *((table, table, measure) for table, measure in MAIN_MEASURE_COLUMNS.items()),
        ("regional_forecast", f"({REGIONAL_FORECAST})", "forecast_gap_usd"),
        ("account_risk_scores", f"({ACCOUNT_RISK_SCORES})", "risk_score"),
        ("forecast_summary", f"({FORECAST_SUMMARY})", "forecast_gap_usd"),
        ("dashboard_snapshot", f"({FORECAST_SUMMARY})", "forecast_gap_usd"),
    )
)
