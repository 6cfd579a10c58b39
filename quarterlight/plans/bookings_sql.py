"""DuckDB reference queries for the booking and target jobs, run against the source tables."""

QUARTER_PACING = """
WITH quarters AS (
    SELECT region_code, date_trunc('quarter', booking_date)::DATE AS opens,
           (opens + INTERVAL 3 MONTH)::DATE - opens AS n,
           coalesce(sum(target_amount_usd), 0)::DOUBLE AS quarter_target_usd
    FROM daily_bookings GROUP BY 1, 2
),
calendar AS (SELECT *, opens + k::INT AS calendar_date FROM quarters, range(92) r(k) WHERE k < n),
daily AS (
    SELECT region_code, booking_date AS calendar_date, sum(booking_amount_usd) AS amount
    FROM daily_bookings GROUP BY ALL
)
SELECT region_code, calendar_date, coalesce(amount, 0)::DOUBLE AS bookings_usd,
       coalesce(sum(amount) OVER (PARTITION BY region_code, opens ORDER BY k), 0)::DOUBLE
           AS quarter_to_date_usd,
       quarter_target_usd,
       quarter_to_date_usd / nullif(quarter_target_usd * (k + 1) / n, 0) AS pace_ratio
FROM calendar LEFT JOIN daily USING (region_code, calendar_date)
WHERE calendar_date <= (SELECT max(booking_date) FROM daily_bookings)
"""

MONTHLY_SERIES = """
WITH monthly AS (
    SELECT *, date_trunc('month', booking_date)::DATE AS month_start FROM daily_bookings
),
span AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM monthly
)
SELECT region_code, product_family, month_start, coalesce(sum(booking_amount_usd), 0) AS y,
       count(DISTINCT account_id) FILTER (booking_amount_usd > 0) AS buying_accounts
FROM (FROM (SELECT DISTINCT region_code, product_family FROM monthly), span)
LEFT JOIN monthly USING (region_code, product_family, month_start)
GROUP BY ALL
"""

BOOKINGS_GROWTH = f"""
WITH lagged AS (
    SELECT *, lag(y, 1) OVER pair AS month_ago, lag(y, 12) OVER pair AS year_ago
    FROM ({MONTHLY_SERIES})
    WINDOW pair AS (PARTITION BY region_code, product_family ORDER BY month_start)
)
SELECT region_code, product_family, month_start, y::DOUBLE AS bookings_usd, buying_accounts,
       CASE WHEN month_ago > 0 THEN (y - month_ago)::DOUBLE / month_ago END AS month_growth,
       CASE WHEN year_ago > 0 THEN (y - year_ago)::DOUBLE / year_ago END AS year_growth
FROM lagged
"""

DISCOUNT_LEAKAGE = """
WITH orders AS (
    SELECT date_trunc('quarter', booking_date)::DATE AS quarter_start, product_family,
           coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel,
           booking_amount_usd AS net, discount_pct AS d,
           coalesce(net > 0 AND d >= 0 AND d < 1, false) AS priced
    FROM daily_bookings
)
SELECT quarter_start, product_family, channel, count(*) FILTER (priced) AS priced_rows,
       count(*) FILTER (NOT priced) AS other_rows, sum(if(priced, net, 0))::DOUBLE AS net_usd,
       sum(if(priced, net::DOUBLE * d / (1 - d), 0)) AS discount_usd,
       discount_usd / nullif(net_usd + discount_usd, 0) AS effective_discount
FROM orders GROUP BY 1, 2, 3
"""

COHORT_RETENTION = """
WITH purchases AS (
    SELECT account_id, booking_amount_usd,
           date_trunc('quarter', min(booking_date) OVER (PARTITION BY account_id))::DATE
               AS cohort_quarter,
           date_diff('quarter', cohort_quarter, booking_date) AS since,
           date_diff('quarter', cohort_quarter, max(booking_date) OVER ()) AS horizon
    FROM daily_bookings WHERE booking_amount_usd > 0
),
cohorts AS (
    SELECT cohort_quarter, count(DISTINCT account_id) AS cohort_accounts,
           sum(booking_amount_usd) FILTER (since = 0) AS first_usd,
           unnest(generate_series(0, max(horizon))) AS since
    FROM purchases GROUP BY 1
)
SELECT cohort_quarter, since::INT AS quarters_since, cohort_accounts,
       count(DISTINCT account_id) AS active_accounts,
       coalesce(sum(booking_amount_usd), 0)::DOUBLE AS bookings_usd,
       active_accounts / cohort_accounts AS account_retention,
       bookings_usd / first_usd AS booking_retention
FROM cohorts LEFT JOIN purchases USING (cohort_quarter, since) GROUP BY 1, 2, 3, first_usd
"""

ACCOUNT_VALUE_TIERS = """
WITH accounts AS (
    SELECT account_id, sum(booking_amount_usd) AS b FROM daily_bookings GROUP BY ALL HAVING b > 0
),
ranked AS (
    SELECT *, row_number() OVER by_value AS value_rank, sum(b) OVER by_value AS held,
           sum(b) OVER () AS overall
    FROM accounts WINDOW by_value AS (ORDER BY b DESC, account_id)
)
SELECT account_id, b::DOUBLE AS bookings_usd, value_rank,
       held::DOUBLE / overall AS cumulative_share,
       CASE WHEN held - b < 0.8 * overall THEN 'A' WHEN held - b < 0.95 * overall THEN 'B' ELSE 'C'
       END AS value_tier
FROM ranked
"""

# Scale amounts to hundredths of a cent so the median and median absolute deviation are integers.
BOOKING_OUTLIERS = """
WITH centred AS (
    SELECT *, (booking_amount_usd * 10000)::BIGINT AS x, median(x) OVER account AS m,
           count(*) OVER account AS n
    FROM daily_bookings WHERE booking_amount_usd IS NOT NULL
    WINDOW account AS (PARTITION BY account_id)
)
SELECT account_id, booking_date, product_family, booking_amount_usd::DOUBLE AS booking_amount_usd,
       m / 10000 AS median_usd, d / 10000 AS deviation_usd, (x - m) / d AS outlier_score
FROM (SELECT *, median(abs(x - m)) OVER (PARTITION BY account_id) AS d FROM centred)
WHERE n >= 8 AND d > 0 AND abs(x - m) > 6 * d
"""

MONTHLY_TARGETS = """
SELECT account_id, opens::DATE AS month_start,
       printf('%.2f', contract_value_usd::DOUBLE * CASE segment
           WHEN 'enterprise' THEN 0.025 WHEN 'mid-market' THEN 0.038 ELSE 0.045
       END)::DOUBLE AS monthly_target_usd,
       if(month(opens) IN (3, 6, 9, 12), 1.04, 0.88)::DOUBLE AS seasonality
FROM customer_contracts,
     generate_series(DATE '2024-10-01', DATE '2026-03-01', INTERVAL 1 MONTH) calendar(opens)
"""

PLAN_VS_ACTUAL = f"""
WITH actuals AS (
    SELECT account_id, date_trunc('month', booking_date)::DATE AS month_start,
           sum(booking_amount_usd) AS booked
    FROM daily_bookings GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(booked, 0) - monthly_target_usd::DECIMAL(14, 2) AS difference
    FROM ({MONTHLY_TARGETS}) LEFT JOIN actuals USING (account_id, month_start)
)
SELECT account_id, month_start, monthly_target_usd,
       monthly_target_usd * seasonality AS expected_usd,
       coalesce(booked, 0)::DOUBLE AS bookings_usd, difference::DOUBLE AS variance_usd,
       (sum(difference) OVER (
           PARTITION BY account_id, date_trunc('quarter', month_start) ORDER BY month_start
       ))::DOUBLE AS quarter_variance_usd
FROM compared
"""
