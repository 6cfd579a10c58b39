"""DuckDB reference queries for the contract amendment jobs, run against the source tables."""

_TERMS = "account_name, region_code, segment, product_family, contract_value_usd, renewal_date"

CURRENT_CONTRACTS = f"""
WITH winners AS (
    SELECT account_id, update_id, struct_pack({_TERMS}) AS amended FROM contract_updates
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY effective_at DESC, update_id DESC
    ) = 1
)
SELECT account_id, unnest(coalesce(amended, original)), update_id AS last_update_id,
       CASE WHEN original IS NULL THEN 'inserted'
            WHEN update_id IS NOT NULL AND amended IS DISTINCT FROM original THEN 'updated'
            ELSE 'unchanged'
       END AS change_type
FROM (SELECT account_id, struct_pack({_TERMS}) AS original FROM customer_contracts)
FULL JOIN winners USING (account_id)
"""

CONTRACT_HISTORY = f"""
WITH versions AS (
    SELECT account_id, NULL::TIMESTAMP AS valid_from, {_TERMS} FROM customer_contracts
    UNION ALL
    SELECT account_id, effective_at, {_TERMS} FROM contract_updates
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM versions
    QUALIFY struct_pack({_TERMS}) IS DISTINCT FROM lag(struct_pack({_TERMS})) OVER (
        PARTITION BY account_id ORDER BY valid_from NULLS FIRST
    )
)
SELECT account_id, (row_number() OVER in_time)::INT AS version_no, {_TERMS}, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
"""

BOOKINGS_BY_SEGMENT_AS_OF = """
WITH placed AS (
    SELECT b.*, coalesce(
        (
            SELECT struct_pack(u.region_code, u.segment) FROM contract_updates u
            WHERE u.account_id = b.account_id AND u.effective_at::DATE <= b.booking_date
            ORDER BY effective_at DESC, update_id DESC LIMIT 1
        ),
        struct_pack(c.region_code, c.segment)
    ) AS home
    FROM daily_bookings b LEFT JOIN customer_contracts c USING (account_id)
)
SELECT date_trunc('quarter', booking_date)::DATE AS quarter_start,
       coalesce(home.region_code, 'unknown') AS home_region,
       coalesce(home.segment, 'unknown') AS segment, count(*) AS booking_rows,
       coalesce(sum(booking_amount_usd), 0)::DOUBLE AS bookings_usd,
       coalesce(sum(target_amount_usd), 0)::DOUBLE AS target_usd,
       bookings_usd / nullif(target_usd, 0) AS attainment_ratio
FROM placed GROUP BY 1, 2, 3
"""

CONTRACT_VALUE_BRIDGE = f"""
WITH versions AS ({CONTRACT_HISTORY}),
amended AS (
    SELECT DISTINCT account_id, date_trunc('quarter', effective_at)::DATE AS quarter_start
    FROM contract_updates
),
books AS (
    SELECT quarter_start, months, account_id, region_code, contract_value_usd AS usd
    FROM (SELECT DISTINCT quarter_start, unnest([0, 3]) AS months FROM amended) JOIN versions
        ON coalesce(valid_from < quarter_start + to_months(months), true)
        AND coalesce(valid_to >= quarter_start + to_months(months), true)
),
compared AS (
    SELECT quarter_start, account_id, c.region_code AS home, o.region_code AS was_home,
           c.usd AS now, o.usd AS was,
           unnest(list_distinct([c.region_code, o.region_code])) AS region
    FROM (FROM books WHERE months = 3) c
    LEFT JOIN (FROM books WHERE months = 0) o USING (quarter_start, account_id)
),
bridged AS (
    SELECT quarter_start, region AS region_code,
           count(is_amended) FILTER (home = region) AS amended_accounts,
           sum(was) FILTER (was_home = region) AS opening_usd,
           sum(now) FILTER (was_home IS NULL) AS new_usd,
           sum(was) FILTER (was_home != region) AS moved_in_usd,
           sum(now - was) FILTER (home = region AND now > was) AS expansion_usd,
           sum(was - now) FILTER (home = region AND now < was) AS contraction_usd,
           sum(coalesce(now, -was))
               FILTER (home = region AND was_home IS NOT NULL AND now + was IS NULL) AS unknown_usd,
           sum(was) FILTER (home != region) AS moved_out_usd,
           coalesce(sum(now) FILTER (home = region), 0)
               - coalesce(opening_usd, 0) AS net_change_usd,
           sum(now) FILTER (home = region) AS closing_usd
    FROM compared LEFT JOIN (SELECT *, true AS is_amended FROM amended)
        USING (quarter_start, account_id)
    GROUP BY 1, 2 HAVING count(is_amended) > 0
)
SELECT quarter_start, region_code, amended_accounts, coalesce(COLUMNS('_usd'), 0)::DOUBLE
FROM bridged
"""
