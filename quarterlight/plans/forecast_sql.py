"""DuckDB reference queries that reproduce the forecast job results from the source tables."""

from quarterlight.plans.renewals_sql import RENEWAL_RISK

CURRENT_QUARTER_BOOKINGS = """
SELECT * FROM daily_bookings
WHERE booking_date >= (SELECT date_trunc('quarter', max(booking_date)) FROM daily_bookings)
"""

LATEST_OPPORTUNITIES = """
SELECT * FROM opportunity_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM opportunity_snapshots)
"""

LATEST_USAGE = """
SELECT * FROM product_usage WHERE usage_date = (SELECT max(usage_date) FROM product_usage)
"""

FORECAST_SUMMARY = f"""
WITH totals AS (
    SELECT coalesce(sum(booking_amount_usd), 0) AS b, coalesce(sum(target_amount_usd), 0) AS t,
           (SELECT coalesce(sum(weighted_pipeline_usd), 0) FROM ({LATEST_OPPORTUNITIES})) AS w,
           (SELECT coalesce(sum(contract_value_usd::DECIMAL(14, 2)), 0) FROM ({RENEWAL_RISK})) AS r
    FROM ({CURRENT_QUARTER_BOOKINGS})
)
SELECT (SELECT count(DISTINCT account_id) FROM customer_contracts) AS accounts_in_scope,
       b::DOUBLE AS current_quarter_bookings_usd, t::DOUBLE AS quarterly_target_usd,
       printf('%.1f', coalesce(b::DOUBLE / nullif(t, 0)::DOUBLE * 100, 0))::DOUBLE
           AS attainment_pct,
       w::DOUBLE AS weighted_pipeline_usd, r::DOUBLE AS projected_renewal_risk_usd,
       round(greatest(t - (b + 0.08 * w), 0), 2)::DOUBLE AS forecast_gap_usd
FROM totals
"""

REGIONAL_TOTALS = f"""
SELECT region_code, coalesce(booked.b, 0) AS b, coalesce(booked.t, 0) AS t,
       coalesce(deals.w, 0) AS w, coalesce(deals.h, 0) AS h
FROM (
    SELECT region_code, sum(booking_amount_usd) AS b, sum(target_amount_usd) AS t
    FROM ({CURRENT_QUARTER_BOOKINGS}) GROUP BY ALL
) booked LEFT JOIN (
    SELECT region_code, sum(weighted_pipeline_usd) AS w,
           sum(weighted_pipeline_usd) FILTER (slippage_risk = 'high') AS h
    FROM ({LATEST_OPPORTUNITIES}) GROUP BY ALL
) deals USING (region_code)
"""

REGIONAL_FORECAST = f"""
SELECT region_code, b::DOUBLE AS bookings_usd, t::DOUBLE AS target_usd,
       w::DOUBLE AS weighted_pipeline_usd,
       round_even(bookings_usd / nullif(target_usd, 0) * 100 * 10, 0) / 10 AS attainment_pct,
       round_even(
           (bookings_usd + weighted_pipeline_usd * 0.08) / nullif(target_usd, 0) * 100 * 10, 0
       ) / 10 AS projected_attainment_pct,
       round(greatest(t - (b + 0.08 * w), 0), 2)::DOUBLE AS forecast_gap_usd
FROM ({REGIONAL_TOTALS})
"""

REGIONAL_MISS_RISK = f"""
SELECT region_code, remaining::DOUBLE AS remaining_usd, w::DOUBLE AS weighted_pipeline_usd,
       w::DOUBLE / nullif(remaining, 0) AS coverage,
       (w - h)::DOUBLE / nullif(remaining, 0) AS risk_adjusted_coverage,
       CASE WHEN w > 0 THEN remaining::DOUBLE / w END AS required_conversion,
       remaining > 0.08 * w AND w >= 3 * remaining AS misses_despite_coverage
FROM (SELECT *, greatest(t - b, 0) AS remaining FROM ({REGIONAL_TOTALS}))
"""

PLANNING_GROUP_ROLLUP = f"""
WITH members AS (
    SELECT *, coalesce(planning_group, 'unassigned') AS grp,
           round(greatest(t - (b + 0.08 * w), 0), 2) AS gap
    FROM ({REGIONAL_TOTALS}) LEFT JOIN dim_region USING (region_code)
),
levels (rollup_level, planning_group, region_code, b, t, w, gap) AS (
    SELECT 'region', grp, region_code, b, t, w, gap FROM members
    UNION ALL
    SELECT 'group', grp, 'all', sum(b), sum(t), sum(w), sum(gap) FROM members GROUP BY grp
    UNION ALL
    SELECT 'total', 'all', 'all', sum(b), sum(t), sum(w), sum(gap) FROM members HAVING count(*) > 0
)
SELECT rollup_level, planning_group, region_code, b::DOUBLE AS bookings_usd,
       t::DOUBLE AS target_usd, w::DOUBLE AS weighted_pipeline_usd,
       (b + 0.08 * w)::DOUBLE / nullif(t, 0) * 100 AS projected_attainment_pct,
       round(greatest(t - (b + 0.08 * w), 0), 2)::DOUBLE AS net_gap_usd,
       gap::DOUBLE AS summed_gap_usd
FROM levels
"""

FORECAST_BACKTEST = """
WITH replay AS (
    SELECT snapshot_date, region_code,
           coalesce(sum(booking_amount_usd) FILTER (
               booking_date <= snapshot_date AND loaded_at::DATE <= snapshot_date
           ), 0) AS known,
           coalesce(sum(booking_amount_usd), 0) AS outcome
    FROM (SELECT DISTINCT snapshot_date FROM opportunity_snapshots)
    JOIN daily_bookings ON date_diff('quarter', booking_date, snapshot_date) = 0
    GROUP BY ALL
),
deals AS (
    SELECT snapshot_date, region_code, sum(weighted_pipeline_usd) AS w
    FROM opportunity_snapshots GROUP BY ALL
)
SELECT snapshot_date, region_code, known::DOUBLE AS known_bookings_usd,
       coalesce(w, 0)::DOUBLE AS weighted_pipeline_usd,
       (known + 0.08 * coalesce(w, 0))::DOUBLE AS projection_usd,
       outcome::DOUBLE AS final_bookings_usd,
       (known + 0.08 * coalesce(w, 0) - outcome)::DOUBLE AS error_usd,
       error_usd / nullif(outcome, 0) AS error_ratio,
       date_diff('quarter', snapshot_date, (SELECT max(booking_date) FROM daily_bookings)) > 0
           AS quarter_closed
FROM replay LEFT JOIN deals USING (snapshot_date, region_code)
"""

FORECAST_SCENARIOS = f"""
WITH levers (scenario_name, a, b, notes) AS (
    VALUES ('baseline_plus_conversion', 0.03, 0, 'A further 3% of the open deal value is booked.'),
           ('renewal_recovery', 0, 0.08, '8% of the contract value at risk is won back.'),
           ('combined_play', 0.03, 0.08, 'Better conversion and renewal recovery both happen.')
),
projected AS (
    SELECT *, current_quarter_bookings_usd + weighted_pipeline_usd * 0.08 AS base,
           base + weighted_pipeline_usd * a + projected_renewal_risk_usd * b AS improved
    FROM ({FORECAST_SUMMARY}), levers
)
SELECT scenario_name, printf('%.2f', improved - base)::DOUBLE AS revenue_uplift_usd,
       printf('%.1f', improved / nullif(quarterly_target_usd, 0) * 100)::DOUBLE AS attainment_pct,
       notes
FROM projected
"""

SCENARIO_GRID = f"""
WITH exposure AS (
    SELECT c.region_code, sum(c.contract_value_usd) AS r
    FROM ({RENEWAL_RISK}) JOIN customer_contracts c USING (account_id) GROUP BY ALL
),
grid AS (
    SELECT *, (b * booking_lift_pct + w * conversion_lift_pct
               + coalesce(r, 0) * renewal_recovery_pct) * 0.01 AS uplift
    FROM ({REGIONAL_TOTALS}) LEFT JOIN exposure USING (region_code),
         unnest([0, 5, 10]) x(booking_lift_pct),
         unnest([0, 1, 3, 5]) y(conversion_lift_pct),
         unnest([0, 4, 8, 12]) z(renewal_recovery_pct)
)
SELECT region_code, booking_lift_pct, conversion_lift_pct, renewal_recovery_pct,
       uplift::DOUBLE AS revenue_uplift_usd,
       (b + 0.08 * w + uplift)::DOUBLE / nullif(t, 0) * 100 AS attainment_pct,
       greatest(t - (b + 0.08 * w + uplift), 0)::DOUBLE AS forecast_gap_usd
FROM grid
"""

CURRENT_PERIOD_SLICES = f"""
WITH slices (table_name, account_id, period_date, measure) AS (
    SELECT 'daily_bookings', account_id, date_trunc('quarter', booking_date)::DATE,
           booking_amount_usd
    FROM ({CURRENT_QUARTER_BOOKINGS})
    UNION ALL
    SELECT 'opportunity_snapshots', account_id, snapshot_date, weighted_pipeline_usd
    FROM ({LATEST_OPPORTUNITIES})
    UNION ALL
    SELECT 'product_usage', account_id, usage_date, active_users FROM ({LATEST_USAGE})
)
SELECT table_name, account_id, period_date, count(*) AS row_count,
       coalesce(sum(measure), 0)::DOUBLE AS measure_total
FROM slices GROUP BY ALL
"""
