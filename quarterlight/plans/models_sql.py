"""DuckDB reference queries that reproduce the closed-form model results from the source tables."""

SMOOTHED_ACCOUNT_BOOKINGS = """
WITH RECURSIVE monthly AS MATERIALIZED (
    SELECT account_id,
           date_diff('month', booking_date, (SELECT max(booking_date) FROM daily_bookings)) AS age,
           coalesce(sum(booking_amount_usd), 0)::DOUBLE AS y
    FROM daily_bookings GROUP BY 1, 2
),
walk (account_id, age, months, level_usd, trend_usd) AS (
    SELECT account_id, max(age), 1, arg_max(y, age), 0::DOUBLE FROM monthly GROUP BY 1
    UNION ALL
    SELECT w.account_id, w.age - 1, months + 1,
           0.3 * coalesce(y, 0) + 0.7 * (level_usd + trend_usd) AS new_level,
           0.1 * (new_level - level_usd) + 0.9 * trend_usd
    FROM walk w LEFT JOIN monthly m ON m.account_id = w.account_id AND m.age = w.age - 1
    WHERE w.age > 0
)
SELECT * EXCLUDE (age), greatest(3 * level_usd + 6 * trend_usd, 0) AS next_quarter_usd
FROM walk WHERE age = 0
"""

CONVERSION_FACTORS = """
WITH observed AS (
    SELECT region_code, coalesce(sum(weighted_pipeline_usd), 0)::DOUBLE AS x,
           (
               SELECT coalesce(sum(booking_amount_usd), 0)::DOUBLE FROM daily_bookings b
               WHERE b.region_code = s.region_code AND booking_date > s.snapshot_date
                 AND date_diff('quarter', s.snapshot_date, booking_date) = 0
           ) AS y
    FROM opportunity_snapshots s
    WHERE date_diff('quarter', snapshot_date, (SELECT max(booking_date) FROM daily_bookings)) > 0
    GROUP BY snapshot_date, region_code
),
factors AS (SELECT region_code, sum(x * y) / nullif(sum(x * x), 0) AS f FROM observed GROUP BY 1)
SELECT region_code, count(*) AS observations, f AS conversion_factor,
       sqrt(avg((y - f * x) ^ 2)) AS fitted_rmse_usd,
       sqrt(avg((y - 0.08 * x) ^ 2)) AS default_rmse_usd
FROM observed JOIN factors USING (region_code) GROUP BY region_code, f
"""
