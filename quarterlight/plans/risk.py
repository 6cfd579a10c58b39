"""Jobs for account risk: scores, action lists and their history."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.functions.numbers import cast_decimals_to_double
from quarterlight.operators import cases, risk, risk_history
from quarterlight.operators.frames import fingerprint
from quarterlight.operators.periods import distinct_dates
from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.sources.stored import (
    DatePartitionedTable,
    MergeOnReadTable,
    OverwriteTable,
)
from quarterlight.sources.tables import SourceTables
from quarterlight.sources.workspace import materialize, resolve_output_dir


def account_risk_scores(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute a risk score and recommended action for each account with open deals."""
    tables = SourceTables(spark, data_dir)
    return risk.account_risk_scores(
        tables.contracts, tables.snapshots, tables.usage, policy
    )


def top_risk_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 10,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the top ``limit`` accounts (1 to 50) by risk score."""
    return risk.top_risk_accounts(
        account_risk_scores(spark, data_dir, policy=policy), limit
    )


def regional_action_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    per_region: int = 25,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each region's highest-risk accounts and their risk drivers."""
    tables = SourceTables(spark, data_dir)
    return risk.regional_action_lists(
        tables.contracts, tables.snapshots, tables.usage, per_region, policy
    )


def risk_concentration(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate risk over a cube of segment, product family and account tier."""
    scores = account_risk_scores(spark, data_dir, policy=policy)
    return risk.risk_concentration(scores, policy=policy)


def risk_score_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    snapshot_dates: Sequence[date] = (),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write each account's risk score per snapshot and return the stored history.

    If ``snapshot_dates`` is given, only those partitions are recomputed and overwritten.
    """
    tables = SourceTables(spark, data_dir)
    snapshots = tables.snapshots
    if snapshot_dates:
        snapshots = snapshots.filter(F.col("snapshot_date").isin(*snapshot_dates))
    scores = risk_history.risk_score_history(snapshots, tables.usage, policy)
    path = f"{resolve_output_dir(spark, output_dir)}/risk_score_history"
    history_table = DatePartitionedTable(spark, path, scores.schema, "snapshot_date")
    history_table.replace_periods(scores, also_clear=snapshot_dates)
    return cast_decimals_to_double(history_table.read())


def risk_band_migration(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return account counts and weighted pipeline per snapshot and risk band transition."""
    tables = SourceTables(spark, data_dir)
    history = risk_history.risk_score_history(tables.snapshots, tables.usage, policy)
    return risk_history.risk_band_migration(history)


def route_action_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    snapshots_per_run: int = 6,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update the cases for at-risk accounts and publish open cases by team.

    Unprocessed snapshots are applied in date order, ``snapshots_per_run`` per write. Each write is
    labeled with a fingerprint of the scores applied so far, so reruns are idempotent. If
    late-arriving rows have changed an already applied snapshot, the full history is replayed.
    """
    tables = SourceTables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    routed_scores = materialize(
        cases.routed_scores(tables.snapshots, tables.usage, policy)
    )
    cases_table = MergeOnReadTable(
        spark, f"{output_root}/action_cases", cases.CASES_SCHEMA
    )
    date_col = F.col("snapshot_date")

    def build_label(end_date: date) -> str:
        return f"{end_date}-{fingerprint(routed_scores.filter(date_col <= end_date))}"

    dates, stored_label = (
        distinct_dates(routed_scores, "snapshot_date").first().dates,
        cases_table.label(),
    )
    last_applied_date = next(
        (day for day in dates if stored_label.startswith(str(day))), None
    )
    if last_applied_date and stored_label == build_label(last_applied_date):
        dates = [day for day in dates if day > last_applied_date]
    elif stored_label:
        rebuilt_cases = cases.advance_cases(cases_table.read().limit(0), routed_scores)
        cases_table.revise(
            cases_table.read(),
            rebuilt_cases,
            build_label(dates[-1]) if dates else "emptied",
        )
        dates = []
    for batch_dates in batched(dates, snapshots_per_run):
        open_cases = cases.open_cases(cases_table.read())
        updated_cases = cases.advance_cases(
            open_cases, routed_scores.filter(date_col.isin(*batch_dates))
        )
        cases_table.revise(open_cases, updated_cases, build_label(batch_dates[-1]))

    team_queues = cases.open_cases(cases_table.read())
    open_cases_table = OverwriteTable(
        spark, f"{output_root}/open_cases", team_queues.schema
    )
    open_cases_table.replace(team_queues, cases_table.label(), split_by=["team"])
    return cases_table.read()
