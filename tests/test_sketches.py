"""Tests that sketch estimates stay within their stated error bounds."""

import pytest

from quarterlight.plans import feeds, opportunities
from quarterlight.plans.events_sql import ACCEPTED_SIGNALS
from tests.building import collect_by_key, deal, write_tables
from tests.comparing import sql_rows

DISTINCT_COUNTS = """
SELECT region_code, label, count(*), count(DISTINCT opportunity_id), count(DISTINCT account_id)
FROM opportunity_snapshots, unnest([
    year(snapshot_date) || '-Q' || quarter(snapshot_date), year(snapshot_date)::VARCHAR, 'all'
]) periods(label)
GROUP BY ALL
"""

DEAL_SIZES = """
SELECT snapshot_date, region_code, coalesce(stage_name, '(none)'),
       list(weighted_pipeline_usd::DOUBLE)
FROM opportunity_snapshots WHERE weighted_pipeline_usd IS NOT NULL GROUP BY ALL
"""

ROWS_PER_ACCOUNT = f"""
SELECT feed, account_id, count(*), sum(count(*)) OVER (PARTITION BY feed)
FROM (
    SELECT 'daily_bookings' AS feed, account_id FROM daily_bookings
    UNION ALL SELECT 'opportunity_snapshots', account_id FROM opportunity_snapshots
    UNION ALL SELECT 'signal_envelopes', account_id FROM ({ACCEPTED_SIGNALS})
)
GROUP BY feed, account_id
"""


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write a dataset whose cardinality exceeds the capacity of every sketch."""
    accounts = [f"A{number}" for number in range(40_000)]
    accounts[1::100] = ["one_percent"] * 400
    accounts[2::250] = ["too_light"] * 160
    rows = [
        deal(name=f"O{n}", account=a, value=n**2 % 99_991)
        for n, a in enumerate(accounts)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), files=4, opportunity_snapshots=rows
    )


@pytest.fixture(params=["medium_data", "awkward_data", "crowded_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = opportunities.approx_open_opportunities(spark, data_dir)
    rows_by_key = collect_by_key(estimates, "region_code", "period_label")
    for region, period, row_count, *distinct_counts in sql_rows(
        data_dir, DISTINCT_COUNTS
    ):
        row = rows_by_key.pop((region, period))
        assert row.snapshot_rows == row_count
        assert list(row[3:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)
    assert not rows_by_key


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimates = opportunities.approx_deal_size_quantiles(spark, data_dir)
    rows_by_key = collect_by_key(
        estimates, "snapshot_date", "region_code", "stage_name"
    )
    for *group_key, values in sql_rows(data_dir, DEAL_SIZES):
        row = rows_by_key.pop(tuple(group_key))
        assert row.value_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert estimate in values
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
    assert not rows_by_key


def test_detects_heavy_hitters_and_excludes_infrequent_accounts(spark, data_dir):
    rows_by_key = collect_by_key(
        feeds.approx_heavy_accounts(spark, data_dir), "table_name", "account_id"
    )
    for feed, account, row_count, feed_rows in sql_rows(data_dir, ROWS_PER_ACCOUNT):
        if row := rows_by_key.pop((feed, account), None):
            assert row.feed_rows == feed_rows
            assert row_count >= 0.005 * feed_rows >= abs(row.approx_rows - row_count)
        else:
            assert row_count < 0.01 * feed_rows
    assert not rows_by_key
