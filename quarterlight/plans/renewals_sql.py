"""DuckDB SQL reference queries for the customer health jobs, run against the source tables."""

RENEWAL_RISK = """
SELECT account_id, usage_date, support_tickets,
       satisfaction_score::DOUBLE AS satisfaction_score,
       contract_value_usd::DOUBLE AS contract_value_usd, renewal_date,
       coalesce(satisfaction_score < 76, false) AS low_satisfaction,
       coalesce(support_tickets >= 12, false) AS many_tickets,
       coalesce(renewal_date <= usage_date + 120, false) AS renewal_near
FROM product_usage LEFT JOIN customer_contracts USING (account_id)
WHERE usage_date = (SELECT max(usage_date) FROM product_usage)
  AND (low_satisfaction OR many_tickets OR renewal_near)
"""

RENEWAL_EXPOSURE = """
WITH today AS (SELECT max(usage_date) AS d FROM product_usage),
latest AS (SELECT * FROM product_usage WHERE usage_date = (FROM today)),
renewing AS (
    SELECT *, date_trunc('quarter', renewal_date)::DATE AS renewal_quarter,
           account_id IN (
               SELECT account_id FROM latest WHERE satisfaction_score < 76 OR support_tickets >= 12
           ) AS unhealthy,
           account_id NOT IN (SELECT account_id FROM latest) AS unmonitored
    FROM customer_contracts
    WHERE date_diff('quarter', (FROM today), renewal_date) IN (1, 2)
)
SELECT region_code, renewal_quarter, count(*) AS contracts,
       coalesce(sum(contract_value_usd), 0)::DOUBLE AS renewing_usd,
       count(*) FILTER (unhealthy) AS unhealthy_contracts,
       coalesce(sum(contract_value_usd) FILTER (unhealthy), 0)::DOUBLE AS unhealthy_usd,
       count(*) FILTER (unmonitored) AS unmonitored_contracts,
       coalesce(sum(contract_value_usd) FILTER (unmonitored), 0)::DOUBLE AS unmonitored_usd
FROM renewing GROUP BY ALL
"""

INTERVENTION_QUEUE = """
WITH today AS (SELECT max(usage_date) AS d FROM product_usage),
aged AS (SELECT *, (FROM today) - usage_date AS age FROM product_usage),
sums AS (
    SELECT account_id,
           sum(active_users) FILTER (age <= 27) AS recent,
           count(active_users) FILTER (age <= 27) AS recent_n,
           sum(active_users) FILTER (age BETWEEN 28 AND 111) AS earlier,
           count(active_users) FILTER (age BETWEEN 28 AND 111) AS earlier_n,
           avg(support_tickets) FILTER (age <= 27) AS tickets
    FROM aged GROUP BY ALL
),
flagged AS (
    SELECT *,
           coalesce(earlier > 0 AND 5 * recent * earlier_n <= 4 * earlier * recent_n, false)
               AS usage_decline,
           coalesce(tickets >= 12, false) AS support_drag,
           coalesce(renewal_date <= (FROM today) + 120, false) AS renewal_near
    FROM customer_contracts LEFT JOIN sums USING (account_id)
),
counted AS (SELECT *, usage_decline::INT + support_drag::INT + renewal_near::INT AS n FROM flagged)
SELECT account_id,
       row_number() OVER (ORDER BY n DESC, contract_value_usd DESC NULLS LAST, account_id)
           AS queue_rank,
       contract_value_usd::DOUBLE AS contract_value_usd,
       recent / recent_n AS recent_users, earlier / earlier_n AS earlier_users,
       usage_decline, support_drag, renewal_near
FROM counted WHERE n >= 2
"""

USAGE_TREND = """
WITH daily AS (
    SELECT account_id, usage_date, avg(active_users) AS users FROM product_usage GROUP BY ALL
),
periods AS (
    SELECT d.account_id, d.usage_date, d.users AS active_users,
           avg(e.users) FILTER (d.usage_date - e.usage_date BETWEEN 0 AND 27) AS recent_users,
           avg(e.users) FILTER (d.usage_date - e.usage_date BETWEEN 28 AND 55) AS prior_users
    FROM daily d JOIN daily e USING (account_id) GROUP BY ALL
)
SELECT *, recent_users / nullif(prior_users, 0) AS trend_ratio FROM periods
"""

UNHEALTHY_USAGE_STREAKS = """
WITH readings AS (
    SELECT account_id, usage_date,
           coalesce(bool_or(satisfaction_score < 76 OR support_tickets >= 12), false) AS unhealthy,
           min(satisfaction_score) AS lowest, max(support_tickets) AS peak,
           row_number() OVER (PARTITION BY account_id ORDER BY usage_date DESC) AS from_end
    FROM product_usage GROUP BY account_id, usage_date
),
islands AS (
    SELECT *, from_end + row_number() OVER (PARTITION BY account_id ORDER BY usage_date) AS island
    FROM readings WHERE unhealthy
)
SELECT account_id, min(usage_date) AS start_date, max(usage_date) AS end_date, count(*) AS readings,
       min(lowest)::DOUBLE AS lowest_satisfaction, max(peak) AS peak_tickets,
       min(from_end) = 1 AS ongoing
FROM islands GROUP BY account_id, island HAVING count(*) >= 3
"""

RENEWAL_RETENTION = """
SELECT region_code, date_trunc('quarter', decision_date)::DATE AS quarter_start,
       count(*) AS decisions, count(*) FILTER (decision_date > d.renewal_date) AS decided_late,
       count(*) FILTER (churned IS NULL OR churned NOT IN (0, 1)) AS undecided,
       count(*) FILTER (churned = 0) AS renewed, count(*) FILTER (churned = 1) AS lost,
       coalesce(sum(d.contract_value_usd) FILTER (churned = 0), 0)::DOUBLE AS renewed_usd,
       coalesce(sum(d.contract_value_usd) FILTER (churned = 1), 0)::DOUBLE AS lost_usd,
       renewed / nullif(renewed + lost, 0) AS renewal_rate,
       renewed_usd / nullif(renewed_usd + lost_usd, 0) AS value_renewal_rate
FROM (SELECT DISTINCT ON (decision_id) * FROM renewal_decisions) d
     LEFT JOIN customer_contracts USING (account_id)
GROUP BY 1, 2
"""

RENEWAL_RULE_BACKTEST = """
WITH decisions AS (
    SELECT *, (
        SELECT max(usage_date) FROM product_usage
        WHERE account_id = o.account_id AND decision_date - usage_date BETWEEN 30 AND 57
    ) AS usage_date
    FROM renewal_outcomes o WHERE churned IN (0, 1)
),
checked AS (
    SELECT account_id, churned, rule, coalesce(bool_or(CASE rule
        WHEN 'low_satisfaction' THEN satisfaction_score < 76
        WHEN 'many_tickets' THEN support_tickets >= 12
        WHEN 'either' THEN satisfaction_score < 76 OR support_tickets >= 12
        ELSE usage_date IS NULL
    END), false) AS warned
    FROM decisions LEFT JOIN product_usage USING (account_id, usage_date),
         unnest(['low_satisfaction', 'many_tickets', 'either', 'unmonitored']) rules(rule)
    GROUP BY 1, 2, 3
)
SELECT rule, count(*) AS decisions, count(*) FILTER (warned) AS warnings,
       avg(churned) FILTER (warned) AS churn_rate_if_warned,
       avg(churned) FILTER (NOT warned) AS churn_rate_otherwise,
       avg(warned::INT) FILTER (churned = 1) AS churn_caught
FROM checked GROUP BY 1
"""
