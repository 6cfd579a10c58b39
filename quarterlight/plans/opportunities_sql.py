"""DuckDB reference queries that reproduce the opportunity job results from the source tables."""

from quarterlight.plans.risk_sql import CONSECUTIVE_SNAPSHOT_DATES

DEDUPLICATED_SNAPSHOTS = """
SELECT * FROM opportunity_snapshots
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, opportunity_id
    ORDER BY loaded_at DESC, account_id DESC, region_code DESC, stage_name DESC NULLS LAST,
             weighted_pipeline_usd DESC NULLS LAST, commit_probability DESC NULLS LAST,
             expected_close_date DESC NULLS LAST, slippage_risk DESC NULLS LAST
) = 1
"""

CLASSIFIED_OPPORTUNITIES = """
SELECT snapshot_date, opportunity_id, p::DOUBLE AS commit_probability,
       CASE WHEN p >= 0.75 THEN 'commit' WHEN p >= 0.5 THEN 'proposal'
            WHEN p >= 0.25 THEN 'solution-fit' WHEN p < 0.25 THEN 'discover'
       END AS derived_stage,
       CASE WHEN p >= 0.58 THEN 'low' WHEN p >= 0.35 THEN 'medium' WHEN p < 0.35 THEN 'high'
       END AS derived_slippage,
       stage_name = derived_stage AS stage_agrees,
       slippage_risk = derived_slippage AS slippage_agrees
FROM (SELECT *, commit_probability AS p FROM opportunity_snapshots)
"""

CLOSE_CALENDAR = f"""
WITH latest AS (
    SELECT *, expected_close_date - snapshot_date AS d, coalesce(weighted_pipeline_usd, 0) AS w
    FROM ({DEDUPLICATED_SNAPSHOTS}) QUALIFY snapshot_date = max(snapshot_date) OVER ()
)
SELECT region_code,
       CASE WHEN d > 120 THEN 'later' WHEN d > 60 THEN 'days_61_120' WHEN d > 30 THEN 'days_31_60'
            WHEN d >= 0 THEN 'days_0_30' WHEN d < 0 THEN 'overdue' ELSE 'undated'
       END AS close_bucket,
       count(*) AS opportunities, sum(w)::DOUBLE AS weighted_pipeline_usd,
       sum(if(slippage_risk = 'high', w, 0))::DOUBLE AS high_slippage_usd,
       sum(w)::DOUBLE / nullif(sum(sum(w)) OVER (PARTITION BY region_code), 0) AS region_share
FROM latest GROUP BY 1, 2
"""

ACCOUNT_CONCENTRATION = """
WITH accounts AS (
    SELECT snapshot_date, region_code, account_id, sum(weighted_pipeline_usd) AS w
    FROM opportunity_snapshots GROUP BY ALL HAVING w > 0
),
shares AS (
    SELECT *, w::DOUBLE / sum(w) OVER (PARTITION BY snapshot_date, region_code) AS share,
           row_number() OVER (PARTITION BY snapshot_date, region_code ORDER BY w DESC, account_id)
               AS place
    FROM accounts
)
SELECT snapshot_date, region_code, count(*) AS accounts, sum(w)::DOUBLE AS weighted_pipeline_usd,
       arg_min(account_id, place) AS top_account_id, max(share) AS top_share,
       sum(share) FILTER (place <= 10) AS top_ten_share, sum(share * share) AS concentration_index
FROM shares GROUP BY ALL
"""

OPPORTUNITY_WATERFALL = f"""
WITH settled AS (SELECT *, coalesce(weighted_pipeline_usd, 0) AS w FROM ({DEDUPLICATED_SNAPSHOTS})),
steps AS ({CONSECUTIVE_SNAPSHOT_DATES})
SELECT to_date AS snapshot_date, region_code,
       coalesce(sum(was.w), 0)::DOUBLE AS opening_usd,
       sum(if(was.w IS NULL, now.w, 0))::DOUBLE AS added_usd,
       sum(greatest(now.w - was.w, 0))::DOUBLE AS increased_usd,
       sum(greatest(was.w - now.w, 0))::DOUBLE AS decreased_usd,
       sum(if(now.w IS NULL, was.w, 0))::DOUBLE AS removed_usd,
       coalesce(sum(now.w), 0)::DOUBLE AS closing_usd
FROM (FROM settled JOIN steps ON snapshot_date = from_date) was
FULL JOIN (FROM settled JOIN steps ON snapshot_date = to_date) now
    USING (to_date, region_code, opportunity_id)
GROUP BY 1, 2
"""

STAGE_TRANSITIONS = f"""
WITH settled AS (SELECT *, coalesce(stage_name, '(none)') AS stage FROM ({DEDUPLICATED_SNAPSHOTS}))
SELECT was.region_code, was.stage AS from_stage, coalesce(now.stage, '(exited)') AS to_stage,
       count(*) AS moves,
       coalesce(sum(was.weighted_pipeline_usd), 0)::DOUBLE AS weighted_pipeline_usd,
       count(*) / sum(count(*)) OVER (PARTITION BY was.region_code, was.stage) AS transition_rate
FROM settled was JOIN ({CONSECUTIVE_SNAPSHOT_DATES}) ON was.snapshot_date = from_date
LEFT JOIN settled now ON now.snapshot_date = to_date AND now.opportunity_id = was.opportunity_id
GROUP BY 1, 2, 3
"""

CLOSE_DATE_SLIPPAGE = f"""
WITH dated AS (
    SELECT *, expected_close_date AS due,
           lag(expected_close_date) OVER (PARTITION BY opportunity_id ORDER BY snapshot_date) AS was
    FROM ({DEDUPLICATED_SNAPSHOTS}) WHERE expected_close_date IS NOT NULL
)
SELECT opportunity_id, last(account_id ORDER BY snapshot_date) AS account_id,
       first(due ORDER BY snapshot_date) AS first_close_date,
       last(due ORDER BY snapshot_date) AS last_close_date,
       count(*) FILTER (due > was) AS pushes, sum(greatest(due - was, 0))::BIGINT AS days_pushed,
       count(*) FILTER (date_diff('quarter', was, due) > 0) AS quarter_pushes,
       (last_close_date - first_close_date)::INT AS net_slip_days
FROM dated GROUP BY 1 HAVING pushes > 0
"""

STALLED_OPPORTUNITIES = f"""
WITH settled AS ({DEDUPLICATED_SNAPSHOTS}),
runs AS (
    SELECT *,
           (SELECT min(snapshot_date) FROM settled WHERE opportunity_id = o.opportunity_id) AS born,
           (
               SELECT min(snapshot_date) FROM settled s
               WHERE opportunity_id = o.opportunity_id AND NOT EXISTS (
                   FROM settled
                   WHERE opportunity_id = s.opportunity_id AND snapshot_date >= s.snapshot_date
                     AND stage_name IS DISTINCT FROM o.stage_name
               )
           ) AS stage_since
    FROM settled o WHERE snapshot_date = (SELECT max(snapshot_date) FROM settled)
)
SELECT opportunity_id, account_id, region_code, stage_name,
       weighted_pipeline_usd::DOUBLE AS weighted_pipeline_usd, stage_since,
       (snapshot_date - stage_since)::INT AS days_in_stage, (snapshot_date - born)::INT AS age_days
FROM runs WHERE days_in_stage >= 90
"""

DEAL_WIN_RATES = f"""
WITH deals AS (
    SELECT *, coalesce(weighted_pipeline_usd, 0) AS w,
           closed_date - min(snapshot_date) OVER (PARTITION BY opportunity_id) AS days_open
    FROM ({DEDUPLICATED_SNAPSHOTS}) JOIN opportunity_outcomes USING (opportunity_id)
    WHERE won IN (0, 1) AND snapshot_date <= closed_date
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY opportunity_id)
)
SELECT region_code, date_trunc('quarter', closed_date)::DATE AS quarter_start,
       count(*) AS closed_deals, avg(won) AS win_rate, sum(w * won)::DOUBLE AS won_usd,
       won_usd / nullif(sum(w), 0) AS value_win_rate,
       avg(days_open) FILTER (won = 1) AS days_to_win,
       avg(days_open) FILTER (won = 0) AS days_to_lose
FROM deals GROUP BY 1, 2
"""
