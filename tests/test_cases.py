"""Tests for opening, reassigning and closing action cases across incremental runs and reruns."""

from pathlib import Path

from quarterlight.plans.risk import route_action_cases
from quarterlight.plans.risk_sql import ACTION_CASES
from tests.building import columns, deal, append_rows, reading
from tests.comparing import assert_matches_sql

# The (commit probability, tickets, satisfaction) inputs that produce each outcome. The account
# always has the maximum ticket count, so tickets always add 18 points to its risk score.
LEADERSHIP = (0, 1, 80)
SUCCESS = (0.5, 12, 80)
OPERATIONS = (0.5, 11, 76)
MONITORED, UNSCORED = (1, 1, 90), (None, 1, 90)


def months(*outcomes, start=1):
    """Build input tables that give account A one outcome per month, beginning at ``start``.

    An outcome of None omits the account from that month's snapshot.
    """
    snapshot_rows, usage_rows = [], []
    for month, outcome in enumerate(outcomes, start):
        snapshot_rows.append(deal(f"2025-{month:02d}-25", account="B"))
        if outcome:
            commit_probability, tickets, satisfaction = outcome
            snapshot_rows.append(
                deal(f"2025-{month:02d}-25", value=month, odds=commit_probability)
            )
            usage_rows.append(
                reading(f"2025-{month:02d}-22", "A", tickets, satisfaction)
            )
    return {"opportunity_snapshots": snapshot_rows, "product_usage": usage_rows}


def collect_case_history(cases_df):
    return [
        (row.opened_date.month, row.team, row.snapshots, row.status)
        for row in cases_df.orderBy("opened_date").collect()
    ]


def test_case_history_records_each_closure_status(spark, data_of):
    outcomes = (
        LEADERSHIP,
        LEADERSHIP,
        SUCCESS,
        MONITORED,
        OPERATIONS,
        UNSCORED,
        SUCCESS,
        None,
    )
    data_dir = data_of(**months(*outcomes, SUCCESS, SUCCESS))
    cases_df = route_action_cases(spark, data_dir, snapshots_per_run=3)
    assert collect_case_history(cases_df) == [
        (1, "commercial_leadership", 2, "handed_over"),
        (3, "customer_success", 1, "recovered"),
        (5, "sales_operations", 1, "unscored"),
        (7, "customer_success", 1, "absent"),
        (9, "customer_success", 2, "open"),
    ]
    first_case_df = cases_df.orderBy("opened_date").limit(1)
    assert columns(first_case_df, "peak_risk_score", "weighted_pipeline_usd") == [
        (64, 2)
    ]


def test_incremental_runs_extend_cases_and_rerun_writes_nothing(spark, data_of, out):
    data_dir = data_of(**months(OPERATIONS))
    route_action_cases(spark, data_dir, output_dir=out)
    for table, rows in months(OPERATIONS, LEADERSHIP, start=2).items():
        append_rows(data_dir, table, rows)
    route_action_cases(spark, data_dir, output_dir=out)
    paths_before_rerun = sorted(Path(out).rglob("*"))
    assert collect_case_history(
        route_action_cases(spark, data_dir, output_dir=out)
    ) == [
        (1, "sales_operations", 2, "handed_over"),
        (3, "commercial_leadership", 1, "open"),
    ]
    assert sorted(Path(out).rglob("*")) == paths_before_rerun
    team_partitions = max(Path(out, "open_cases").iterdir()).glob("team=*")
    assert [partition.name for partition in team_partitions] == [
        "team=commercial_leadership"
    ]


def test_late_arriving_rows_rewrite_cases_for_processed_snapshot(spark, data_of, out):
    data_dir = data_of(**months(SUCCESS, None, SUCCESS))
    assert route_action_cases(spark, data_dir, output_dir=out).count() == 2
    for table, rows in months(SUCCESS, start=2).items():
        append_rows(data_dir, table, rows)
    cases_df = route_action_cases(spark, data_dir, output_dir=out)
    assert collect_case_history(cases_df) == [(1, "customer_success", 3, "open")]
    assert_matches_sql(cases_df, data_dir, ACTION_CASES)
