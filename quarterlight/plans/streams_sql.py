"""DuckDB SQL reference queries for the streams' final output, run against the source tables."""

from quarterlight.plans.events_sql import BOOKING_SIGNALS, DATED_SIGNALS, INBOUND_ALERTS

_DISTINCT_ALERTS = f"SELECT DISTINCT * EXCLUDE (message) FROM ({INBOUND_ALERTS})"

DAILY_SIGNAL_TOTALS = f"""
SELECT day AS event_date, target_table, coalesce(region_code, 'unknown') AS region_code,
       count(*) AS signal_count, coalesce(sum(amount), 0)::DOUBLE + sum(outsized) AS value_total
FROM ({DATED_SIGNALS}) LEFT JOIN customer_contracts USING (account_id) GROUP BY 1, 2, 3
"""

SILENT_ACCOUNTS = f"""
SELECT account_id, day AS last_seen_date,
       lead(day) OVER (PARTITION BY account_id ORDER BY day) AS resumed_date,
       (coalesce(resumed_date, max(day) OVER ()) - day)::INT AS silent_days
FROM (
    SELECT DISTINCT account_id, day FROM ({DATED_SIGNALS}) WHERE target_table = 'fact_product_usage'
)
QUALIFY silent_days > 21
"""

NOTIFIED_ALERTS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY account_id, severity ORDER BY sent_at, envelope_id, alert_no
    ) AS n
    FROM ({_DISTINCT_ALERTS})
),
walk (account_id, severity, n, notified_n, notified_at) AS (
    SELECT account_id, severity, n, n, sent_at FROM numbered WHERE n = 1
    UNION ALL
    SELECT a.account_id, a.severity, a.n,
           if(sent_at >= notified_at + INTERVAL 24 HOUR, a.n, notified_n),
           if(sent_at >= notified_at + INTERVAL 24 HOUR, sent_at, notified_at)
    FROM walk w JOIN numbered a
        ON a.account_id = w.account_id AND a.severity = w.severity AND a.n = w.n + 1
)
SELECT envelope_id, alert_no, a.account_id, a.severity, sent_at, count(*) - 1 AS suppressed_count
FROM numbered a JOIN walk w
    ON a.account_id = w.account_id AND a.severity = w.severity AND a.n = w.notified_n
GROUP BY ALL
"""

ALERT_INCIDENTS = f"""
WITH moments AS (
    SELECT account_id, sent_at, count(*) AS n, count(*) FILTER (severity = 'HIGH') AS high,
           lag(sent_at) OVER (PARTITION BY account_id ORDER BY sent_at) AS earlier
    FROM ({_DISTINCT_ALERTS}) GROUP BY account_id, sent_at
),
assigned AS (
    SELECT *, max(sent_at) FILTER (earlier IS NULL OR sent_at > earlier + INTERVAL 6 HOUR)
                  OVER (PARTITION BY account_id ORDER BY sent_at) AS started_at
    FROM moments
)
SELECT account_id, started_at, max(sent_at) AS ended_at, sum(n)::BIGINT AS alert_count,
       sum(high)::BIGINT AS high_count
FROM assigned GROUP BY ALL
"""

ALERT_FOLLOWUPS = f"""
SELECT a.account_id, alert_date, high_alerts, count(day) AS booking_count,
       coalesce(sum(amount), 0)::DOUBLE + coalesce(sum(outsized), 0) AS bookings_usd,
       min(day) AS first_booking_date
FROM (
    SELECT account_id, sent_at::DATE AS alert_date, count(*) AS high_alerts
    FROM ({_DISTINCT_ALERTS}) WHERE severity = 'HIGH' GROUP BY ALL
) a LEFT JOIN (FROM ({BOOKING_SIGNALS}) WHERE value > 0) b
    ON a.account_id = b.account_id AND day > alert_date AND day <= alert_date + 7
GROUP BY ALL
"""

ACCOUNT_HEALTH = """
SELECT account_id, usage_date, active_users, weekly_sessions, support_tickets,
       satisfaction_score::DOUBLE AS satisfaction_score,
       coalesce(
           satisfaction_score < 76 OR support_tickets >= 12 OR renewal_date <= usage_date + 120,
           false
       ) AS at_risk
FROM product_usage LEFT JOIN customer_contracts USING (account_id)
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY usage_date DESC, loaded_at DESC, active_users DESC NULLS LAST,
             weekly_sessions DESC NULLS LAST, support_tickets DESC NULLS LAST,
             satisfaction_score DESC NULLS LAST
) = 1
"""
