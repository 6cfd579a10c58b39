"""DuckDB SQL reference queries for the account risk jobs, run against the source tables."""

from quarterlight.plans.forecast_sql import LATEST_OPPORTUNITIES, LATEST_USAGE

RISK_ORDER = (
    "risk_score DESC NULLS LAST, weighted_pipeline_usd DESC, account_id, region_code"
)

_DEAL_MEASURES = """
    coalesce(sum(weighted_pipeline_usd), 0)::DOUBLE AS weighted_pipeline_usd,
    sum(commit_probability)::DOUBLE / count(commit_probability) AS p,
    count(*) FILTER (slippage_risk = 'high') AS h
"""
_USAGE_MEASURES = """
    sum(active_users)::DOUBLE / count(active_users) AS users,
    sum(support_tickets)::DOUBLE / count(support_tickets) AS t,
    sum(satisfaction_score)::DOUBLE / count(satisfaction_score) AS s
"""
_RISK_SCORE_EXPR = """
    round_even(
        ((1 - p) * 40 + h * 12 + (t / nullif(m, 0)) * 18 + ((100 - s) / 100) * 30) * 10, 0
    ) / 10
"""

ACCOUNT_RISK_SCORES = f"""
WITH inputs AS (
    SELECT *, max(t) OVER () AS m
    FROM (
        SELECT account_id, region_code, {_DEAL_MEASURES} FROM ({LATEST_OPPORTUNITIES}) GROUP BY ALL
    )
    LEFT JOIN customer_contracts USING (account_id, region_code)
    LEFT JOIN (SELECT account_id, {_USAGE_MEASURES} FROM ({LATEST_USAGE}) GROUP BY ALL)
        USING (account_id)
)
SELECT account_id, region_code, weighted_pipeline_usd, p AS avg_commit_probability,
       h AS high_risk_flags, account_name, segment, product_family,
       contract_value_usd::DOUBLE AS contract_value_usd, renewal_date, users AS active_users,
       t AS support_tickets, s AS satisfaction_score, {_RISK_SCORE_EXPR} AS risk_score,
       CASE WHEN risk_score >= 62 THEN 'Escalate commercial review and tighten close plan'
            WHEN risk_score >= 44 THEN 'Run renewal recovery plan and inspect stage slippage'
            ELSE 'Monitor account momentum and update scenario assumptions'
       END AS recommended_action
FROM inputs
"""

TOP_RISK_ACCOUNTS = f"""
SELECT (row_number() OVER (ORDER BY {RISK_ORDER}))::INT AS risk_rank, account_id, region_code,
       account_name, weighted_pipeline_usd, risk_score, recommended_action
FROM ({ACCOUNT_RISK_SCORES}) QUALIFY risk_rank <= 10
"""

REGIONAL_ACTION_LISTS = f"""
WITH parts AS (
    SELECT *, [
        (1 - avg_commit_probability) * 40, high_risk_flags * 12,
        (support_tickets / max(support_tickets) OVER ()) * 18,
        ((100 - satisfaction_score) / 100) * 30
    ] AS points
    FROM ({ACCOUNT_RISK_SCORES})
)
SELECT region_code,
       (row_number() OVER (PARTITION BY region_code ORDER BY {RISK_ORDER}))::INT AS region_rank,
       account_id, account_name, risk_score, recommended_action,
       points[1] AS commit_points, points[2] AS slippage_points, points[3] AS ticket_points,
       points[4] AS satisfaction_points,
       ['commit', 'slippage', 'tickets', 'satisfaction'][list_position(points, list_max(points))]
           AS main_driver
FROM parts WHERE risk_score IS NOT NULL QUALIFY region_rank <= 25
"""

RISK_CONCENTRATION = f"""
WITH tiered AS (
    SELECT coalesce(segment, 'unknown') AS segment,
           coalesce(product_family, 'unknown') AS product_family,
           CASE WHEN contract_value_usd IS NULL THEN 'unknown'
                WHEN contract_value_usd >= 250000 THEN 'large'
                WHEN contract_value_usd >= 75000 THEN 'medium'
                ELSE 'small'
           END AS account_tier,
           risk_score, weighted_pipeline_usd AS w, if(risk_score >= 62, w, 0) AS escalated
    FROM ({ACCOUNT_RISK_SCORES})
)
SELECT segment, product_family, account_tier, count(*) AS account_rows,
       count(*) FILTER (risk_score IS NULL) AS unscored_rows,
       count(*) FILTER (risk_score >= 62) AS escalated_rows,
       sum(w) AS weighted_pipeline_usd, sum(escalated) AS escalated_usd,
       avg(risk_score) AS avg_risk_score,
       sum(escalated) / (SELECT nullif(sum(escalated), 0) FROM tiered) AS escalated_share
FROM tiered GROUP BY CUBE (segment, product_family, account_tier) HAVING count(*) > 0
"""

_SCORED_SNAPSHOTS = f"""
WITH deals AS (
    SELECT snapshot_date, account_id, region_code, {_DEAL_MEASURES}
    FROM opportunity_snapshots GROUP BY ALL
),
inputs AS (
    SELECT *, max(t) OVER (PARTITION BY snapshot_date) AS m
    FROM deals
    ASOF LEFT JOIN (SELECT DISTINCT usage_date FROM product_usage) ON snapshot_date >= usage_date
    LEFT JOIN (SELECT account_id, usage_date, {_USAGE_MEASURES} FROM product_usage GROUP BY ALL)
        USING (account_id, usage_date)
)
SELECT snapshot_date, account_id, region_code, usage_date, weighted_pipeline_usd,
       {_RISK_SCORE_EXPR} AS risk_score,
       CASE WHEN risk_score >= 62 THEN 'escalate' WHEN risk_score >= 44 THEN 'recover'
            WHEN risk_score < 44 THEN 'monitor' ELSE 'unscored'
       END AS risk_band,
       s, t
FROM inputs
"""

RISK_SCORE_HISTORY = f"SELECT * EXCLUDE (s, t) FROM ({_SCORED_SNAPSHOTS})"

ACTION_CASES = f"""
WITH routed AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS turn,
           CASE WHEN risk_band = 'escalate' THEN 'commercial_leadership'
                WHEN risk_band = 'recover' AND (s < 76 OR t >= 12) THEN 'customer_success'
                WHEN risk_band = 'recover' THEN 'sales_operations'
           END AS team
    FROM ({_SCORED_SNAPSHOTS})
),
numbered AS (
    SELECT *,
           turn - row_number() OVER (PARTITION BY account_id, region_code, team ORDER BY turn)
               AS stretch
    FROM routed WHERE team IS NOT NULL
),
cases AS (
    SELECT account_id, region_code, min(snapshot_date) AS opened_date, team, count(*) AS snapshots,
           max(risk_score) AS peak_risk_score,
           arg_max(weighted_pipeline_usd, turn) AS weighted_pipeline_usd, max(turn) + 1 AS turn
    FROM numbered GROUP BY account_id, region_code, team, stretch
)
SELECT cases.* EXCLUDE (turn), calendar.snapshot_date AS closed_date,
       CASE WHEN closed_date IS NULL THEN 'open'
            WHEN later.team IS NOT NULL THEN 'handed_over'
            WHEN later.risk_band = 'monitor' THEN 'recovered'
            ELSE coalesce(later.risk_band, 'absent')
       END AS status
FROM cases
LEFT JOIN (SELECT DISTINCT turn, snapshot_date FROM routed) AS calendar USING (turn)
LEFT JOIN routed AS later USING (account_id, region_code, turn)
"""

CONSECUTIVE_SNAPSHOT_DATES = """
SELECT lag(snapshot_date) OVER (ORDER BY snapshot_date) AS from_date, snapshot_date AS to_date
FROM (SELECT DISTINCT snapshot_date FROM opportunity_snapshots) QUALIFY from_date IS NOT NULL
"""

RISK_BAND_MIGRATION = f"""
WITH history AS ({RISK_SCORE_HISTORY}), steps AS ({CONSECUTIVE_SNAPSHOT_DATES})
SELECT to_date AS snapshot_date, coalesce(was.risk_band, 'absent') AS from_band,
       coalesce(now.risk_band, 'absent') AS to_band, count(*) AS account_rows,
       coalesce(sum(now.weighted_pipeline_usd::DECIMAL(24, 2)), 0)::DOUBLE AS weighted_pipeline_usd
FROM (FROM history JOIN steps ON snapshot_date = from_date) was
FULL JOIN (FROM history JOIN steps ON snapshot_date = to_date) now
    USING (to_date, account_id, region_code)
GROUP BY 1, 2, 3
"""
