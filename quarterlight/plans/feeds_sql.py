"""DuckDB reference queries for the feed monitoring jobs, run against the source tables."""

from quarterlight.plans.forecast_sql import (
    CURRENT_QUARTER_BOOKINGS,
    LATEST_OPPORTUNITIES,
    LATEST_USAGE,
)

ACCOUNT_FEED_GAPS = f"""
WITH placed AS (
    SELECT account_id, region_code FROM daily_bookings
    UNION ALL
    SELECT account_id, region_code FROM opportunity_snapshots
)
SELECT account_id,
       (SELECT max(booking_date) FROM daily_bookings WHERE account_id = c.account_id)
           AS last_booking_date,
       (SELECT max(snapshot_date) FROM opportunity_snapshots WHERE account_id = c.account_id)
           AS last_snapshot_date,
       (SELECT max(usage_date) FROM product_usage WHERE account_id = c.account_id)
           AS last_usage_date,
       account_id IN (SELECT account_id FROM ({CURRENT_QUARTER_BOOKINGS})) AS in_current_quarter,
       account_id IN (SELECT account_id FROM ({LATEST_OPPORTUNITIES})) AS in_latest_snapshot,
       account_id IN (SELECT account_id FROM ({LATEST_USAGE})) AS in_latest_usage,
       (
           SELECT count(*) FROM placed
           WHERE account_id = c.account_id AND region_code <> c.region_code
       ) AS other_region_rows
FROM customer_contracts c
"""

FEED_LATENESS = """
WITH arrivals (table_name, day, loaded_at) AS (
    SELECT 'daily_bookings', booking_date, loaded_at FROM daily_bookings
    UNION ALL
    SELECT 'opportunity_snapshots', snapshot_date, loaded_at FROM opportunity_snapshots
    UNION ALL
    SELECT 'product_usage', usage_date, loaded_at FROM product_usage
)
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS row_count,
       count(*) FILTER (delay > 1) AS late_rows,
       count(*) FILTER (delay > 1 AND date_diff('quarter', day, loaded_at) > 0)
           AS after_quarter_rows,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay_days,
       list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_delay_days,
       max(delay) AS max_delay_days
FROM (SELECT *, (loaded_at::DATE - day)::INT AS delay FROM arrivals) GROUP BY 1, 2
"""
