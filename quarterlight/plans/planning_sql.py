"""DuckDB reference query that reproduces the monthly account table from the source tables."""

from quarterlight.plans.contracts_sql import CONTRACT_HISTORY
from quarterlight.plans.opportunities_sql import DEDUPLICATED_SNAPSHOTS

ACCOUNT_MONTHS = f"""
WITH mentions AS (
    SELECT account_id, date_trunc('month', booking_date)::DATE AS month_start FROM daily_bookings
    UNION SELECT account_id, date_trunc('month', snapshot_date)::DATE FROM opportunity_snapshots
    UNION SELECT account_id, date_trunc('month', usage_date)::DATE FROM product_usage
    UNION SELECT account_id, NULL FROM customer_contracts
    UNION SELECT account_id, NULL FROM contract_updates
),
grid AS (
    SELECT account_id, month_start, last_day(month_start) AS month_end
    FROM (SELECT DISTINCT account_id FROM mentions),
         (SELECT DISTINCT month_start FROM mentions WHERE month_start IS NOT NULL)
),
booked AS (
    SELECT account_id, last_day(booking_date) AS month_end, sum(booking_amount_usd) AS amount,
           sum(target_amount_usd) AS target
    FROM daily_bookings GROUP BY ALL
),
deals AS (
    SELECT account_id, last_day(snapshot_date) AS month_end, count(*) AS n,
           sum(weighted_pipeline_usd) AS usd
    FROM ({DEDUPLICATED_SNAPSHOTS}) GROUP BY account_id, snapshot_date
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY month_end)
),
readings AS (
    SELECT account_id, usage_date, avg(active_users) AS active_users,
           avg(support_tickets) AS support_tickets, avg(satisfaction_score) AS satisfaction_score
    FROM product_usage GROUP BY ALL
)
SELECT g.account_id, month_start, region_code, segment,
       contract_value_usd::DOUBLE AS contract_value_usd,
       coalesce(amount, 0)::DOUBLE AS bookings_usd,
       coalesce(target, 0)::DOUBLE AS target_usd, coalesce(n, 0) AS open_opportunities,
       coalesce(usd, 0)::DOUBLE AS weighted_pipeline_usd, r.* EXCLUDE (account_id)
FROM grid g
LEFT JOIN booked USING (account_id, month_end)
LEFT JOIN deals USING (account_id, month_end)
LEFT JOIN ({CONTRACT_HISTORY}) h ON h.account_id = g.account_id
    AND coalesce(valid_from::DATE <= g.month_end, true)
    AND coalesce(valid_to::DATE > g.month_end, true)
ASOF LEFT JOIN readings r ON r.account_id = g.account_id AND g.month_end >= usage_date
"""
