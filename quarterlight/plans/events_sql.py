"""DuckDB reference queries for the event jobs, run against the source tables."""

_STRIPPED = r"regexp_replace({}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"
_NUMBER = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

_ITEMS = """
SELECT envelope_id, sent_at, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
FROM (
    SELECT *, if(json_valid(payload), payload, 'null') -> '$.{array}[*]' AS items FROM {envelopes}
)
"""

_VALIDATED_RECORDS = f"""
SELECT envelope_id, item_no AS record_no,
       {_STRIPPED.format("coalesce(item ->> 'event_type', '')")} AS event_type,
       {_STRIPPED.format("coalesce(item ->> 'account_id', '')")} AS account_id,
       {_STRIPPED.format("coalesce(item ->> 'event_date', '')")} AS event_date,
       {_STRIPPED.format("coalesce(item ->> 'value', '0')")} AS written,
       CASE WHEN NOT regexp_full_match(written, '{_NUMBER}')
                 OR NOT coalesce(isfinite(try_cast(written AS DOUBLE)), false) THEN 'bad_value'
            WHEN event_type NOT IN ('booking', 'usage') THEN 'bad_type'
            WHEN account_id = '' THEN 'no_account'
            WHEN event_date = '' THEN 'no_date'
            ELSE 'accepted'
       END AS status
FROM ({_ITEMS.format(array="records", envelopes="signal_envelopes")})
"""

# Omits the ingestion timestamp, which cannot be derived from the source tables.
ACCEPTED_SIGNALS = f"""
SELECT envelope_id, record_no,
       if(event_type = 'booking', 'fact_daily_bookings', 'fact_product_usage') AS target_table,
       account_id, event_date, printf('%.2f', try_cast(written AS DOUBLE))::DOUBLE AS value
FROM ({_VALIDATED_RECORDS}) WHERE status = 'accepted'
"""

DATED_SIGNALS = f"""
SELECT DISTINCT *, try_cast(value AS DECIMAL(28, 2)) AS amount, try_cast(event_date AS DATE) AS day,
       if(amount IS NULL, value, 0) AS outsized
FROM ({ACCEPTED_SIGNALS})
WHERE length(event_date) = 10 AND day::VARCHAR = event_date
"""

BOOKING_SIGNALS = f"FROM ({DATED_SIGNALS}) WHERE target_table = 'fact_daily_bookings'"

SIGNAL_BATCH_RECEIPTS = f"""
WITH delivered AS (
    SELECT envelope_id, count(*) AS deliveries,
           any_value(json_type(if(json_valid(payload), payload, 'null'))) = 'OBJECT' AS readable
    FROM signal_envelopes GROUP BY ALL
)
SELECT envelope_id, deliveries, readable, count(status) AS record_count,
       count(*) FILTER (status = 'accepted') AS accepted,
       count(*) FILTER (status = 'bad_value') AS bad_value,
       count(*) FILTER (status = 'bad_type') AS bad_type,
       count(*) FILTER (status = 'no_account') AS no_account,
       count(*) FILTER (status = 'no_date') AS no_date
FROM delivered LEFT JOIN (SELECT DISTINCT * FROM ({_VALIDATED_RECORDS})) USING (envelope_id)
GROUP BY ALL
"""

_DAILY_SIGNAL_TOTALS = f"""
SELECT account_id, day AS booking_date, coalesce(sum(amount), 0) AS usd, count(*) AS n,
       sum(outsized) AS beyond
FROM ({BOOKING_SIGNALS}) GROUP BY ALL
"""
_DAILY_FEED_TOTALS = """
SELECT account_id, booking_date, coalesce(sum(booking_amount_usd), 0) AS usd, count(*) AS n
FROM daily_bookings GROUP BY ALL
"""

BOOKING_MISMATCHES = f"""
WITH s AS ({_DAILY_SIGNAL_TOTALS}), f AS ({_DAILY_FEED_TOTALS})
SELECT account_id, booking_date,
       CASE WHEN f.n IS NULL THEN 'signal_only' WHEN s.n IS NULL THEN 'feed_only'
            ELSE 'amount_differs'
       END AS status,
       coalesce(s.n, 0) AS signal_count, coalesce(s.usd::DOUBLE + beyond, 0) AS signal_usd,
       coalesce(f.n, 0) AS feed_count, coalesce(f.usd, 0)::DOUBLE AS feed_usd,
       (coalesce(s.usd, 0) - coalesce(f.usd, 0))::DOUBLE + coalesce(beyond, 0) AS difference_usd
FROM s FULL JOIN f USING (account_id, booking_date)
WHERE (s.usd IS DISTINCT FROM f.usd OR beyond != 0)
  AND booking_date BETWEEN (SELECT min(booking_date) FROM s) AND (SELECT max(booking_date) FROM s)
"""

BOOKING_LEDGER = f"""
WITH f AS ({_DAILY_FEED_TOTALS})
SELECT account_id, booking_date, usd::DOUBLE AS bookings_usd, n AS row_count, 'feed' AS origin
FROM f
UNION ALL
SELECT account_id, booking_date, usd::DOUBLE + beyond, n, 'signal'
FROM ({_DAILY_SIGNAL_TOTALS}) ANTI JOIN f USING (account_id, booking_date)
WHERE account_id IN (SELECT account_id FROM customer_contracts)
"""

INBOUND_ALERTS = f"""
SELECT envelope_id, item_no AS alert_no, coalesce(item ->> 'account_id', 'unknown') AS account_id,
       upper(coalesce(item ->> 'severity', 'medium')) AS severity, sent_at,
       coalesce(item ->> 'message', '') AS message
FROM ({_ITEMS.format(array="alerts", envelopes="alert_envelopes")})
"""

ROUTED_ALERTS = f"""
SELECT envelope_id, alert_no, 'commercial-forecast-alerts' AS channel,
       '[' || severity || '] Forecast signal for ' || account_id AS subject, message AS body
FROM ({INBOUND_ALERTS})
"""
