"""Jobs that publish the reports: extracts, the dashboard snapshot, the brief and notifications."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarterlight.concurrency import run_concurrently
from quarterlight.functions.numbers import as_double, total
from quarterlight.operators import alerts, forecast, reports, risk
from quarterlight.operators.feeds import column_control_totals
from quarterlight.operators.frames import union_all
from quarterlight.operators.periods import filter_current_period
from quarterlight.operators.reports import DEFAULT_TITLE, Outlook
from quarterlight.operators.scenarios import look_up_scenarios
from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.sources.published import EXTRACT_SORT_KEYS, Publication
from quarterlight.sources.schemas import BUSINESS_DATE_COLUMNS, MAIN_MEASURE_COLUMNS
from quarterlight.sources.stored import append_unseen
from quarterlight.sources.tables import SourceTables
from quarterlight.sources.workspace import materialize, resolve_output_dir

# Smoke test for a new publication: two valid names, one with the wrong case and one unknown.
DEFAULT_LOOKUP_SCENARIOS = (
    "combined_play",
    "renewal_recovery",
    "Combined_Play",
    "price_rise",
)


def _build_forecast_summary(tables: SourceTables, policy: Policy) -> DataFrame:
    return forecast.forecast_summary(
        tables.contracts, tables.bookings, tables.snapshots, tables.usage, policy
    )


def _build_regional_forecast(tables: SourceTables, policy: Policy) -> DataFrame:
    return forecast.regional_forecast(tables.bookings, tables.snapshots, policy)


def _build_risk_scores(tables: SourceTables, policy: Policy) -> DataFrame:
    return risk.account_risk_scores(
        tables.contracts, tables.snapshots, tables.usage, policy
    )


def _build_outlook_components(tables: SourceTables, policy: Policy) -> list[DataFrame]:
    return [
        build(tables, policy)
        for build in (
            _build_forecast_summary,
            _build_regional_forecast,
            _build_risk_scores,
        )
    ]


def _build_outlook(
    tables: SourceTables,
    policy: Policy,
    max_dates: Mapping[str, Observation] | None = None,
) -> Outlook:
    """Build the outlook. If given, ``max_dates`` lets each fact table scan skip earlier periods."""

    def filter_period(table_name: str, df: DataFrame) -> DataFrame:
        return (
            filter_current_period(
                table_name, df, max_dates[table_name].get["unix_date"]
            )
            if max_dates
            else df
        )

    return Outlook.of(
        tables.contracts,
        filter_period("daily_bookings", tables.bookings),
        filter_period("opportunity_snapshots", tables.snapshots),
        filter_period("product_usage", tables.usage),
        policy,
    )


def write_reports(
    publication: Publication, outlook: Outlook, title: str, policy: Policy
) -> None:
    """Write the curated reports, dashboard snapshot and brief from a materialized outlook."""
    brief = reports.executive_brief(reports.executive_highlights(outlook), title)
    writes = {
        publication.write_summary: outlook.summary,
        publication.write_regions: outlook.regional.orderBy(*forecast.region_order()),
        publication.write_scores: outlook.scores.orderBy(*risk.risk_order()),
        publication.write_snapshot: reports.dashboard_snapshot(outlook, title, policy),
        publication.write_brief: brief,
    }
    run_concurrently(
        brief.sparkSession, (partial(write, df) for write, df in writes.items())
    )


def _build_extract_writers(
    tables: SourceTables, publication: Publication, **max_dates: Observation
) -> list[Callable[[], None]]:
    write = publication.write_extract
    return [
        partial(write, name, tables[name], max_dates.get(name))
        for name in EXTRACT_SORT_KEYS
    ]


def forecast_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    accounts: int = 5,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build alerts for the portfolio forecast gap and for each of the highest-risk accounts."""
    tables = SourceTables(spark, data_dir)
    summary = _build_forecast_summary(tables, policy)
    scores = _build_risk_scores(tables, policy)
    return alerts.forecast_alerts(summary, scores, accounts, policy)


def add_to_outbox(notifications: DataFrame, output_dir: str) -> DataFrame:
    """Append notifications not already in the outbox and return outbox rows matching the input."""
    batch = materialize(notifications)
    outbox = append_unseen(batch, f"{output_dir}/risk_outbox", batch.columns)
    return outbox.join(batch, batch.columns, "left_semi")


def notify_high_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add an outbox notification for each account to escalate and each region with a forecast gap.

    Exact duplicates of existing outbox rows are skipped. Returns the outbox rows that match
    this run's notifications.
    """
    tables = SourceTables(spark, data_dir)
    notifications = alerts.high_risk_notifications(
        _build_risk_scores(tables, policy),
        _build_regional_forecast(tables, policy),
        policy,
    )
    return add_to_outbox(notifications, resolve_output_dir(spark, output_dir))


def executive_highlights(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the executive brief's metrics, formatted for display."""
    return reports.executive_highlights(
        Outlook(*_build_outlook_components(SourceTables(spark, data_dir), policy))
    )


def export_raw_extracts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the four source tables as CSV and return control totals from the written files."""
    with Publication(spark, resolve_output_dir(spark, output_dir)).run() as publication:
        run_concurrently(
            spark, _build_extract_writers(SourceTables(spark, data_dir), publication)
        )
    return union_all(
        column_control_totals(name, publication.extract(name))
        for name in EXTRACT_SORT_KEYS
    )


def reload_risk_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Export all account risk scores as CSV and read them back with typed columns."""
    scores = _build_risk_scores(SourceTables(spark, data_dir), policy)
    with Publication(spark, resolve_output_dir(spark, output_dir)).run() as publication:
        publication.write_scores(scores.orderBy(*risk.risk_order()))
    return publication.scores()


def publish_dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    title: str = DEFAULT_TITLE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the dashboard JSON document and return the written file's table of contents."""
    outlook = _build_outlook(SourceTables(spark, data_dir), policy).materialized(
        reports.DASHBOARD_ACCOUNTS
    )
    with Publication(spark, resolve_output_dir(spark, output_dir)).run() as publication:
        publication.write_snapshot(reports.dashboard_snapshot(outlook, title, policy))
    return reports.snapshot_contents(publication.snapshot())


def scenario_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    names: Sequence[str] = DEFAULT_LOOKUP_SCENARIOS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the scenarios, then look them up by name using only the published file."""
    summary = _build_forecast_summary(SourceTables(spark, data_dir), policy)
    with Publication(spark, resolve_output_dir(spark, output_dir)).run() as publication:
        publication.write_scenarios(reports.scenario_section(summary, policy))
    return look_up_scenarios(
        reports.snapshot_section(publication.scenarios(), "scenarios"), names
    )


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    title: str = DEFAULT_TITLE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the full batch: raw extracts, curated reports, the dashboard snapshot and the brief.

    Either all previous outputs are replaced or none are. Returns a row count and a
    control total per output, computed from the written files.
    """
    tables = SourceTables(spark, data_dir)
    publication = Publication(spark, resolve_output_dir(spark, output_dir))
    # The extracts already scan every row, so they also observe the max dates for the reports.
    max_dates = {name: Observation() for name in BUSINESS_DATE_COLUMNS}

    with publication.run():
        run_concurrently(
            spark, _build_extract_writers(tables, publication, **max_dates)
        )
        write_reports(
            publication,
            _build_outlook(tables, policy, max_dates).materialized(),
            title,
            policy,
        )

    outputs = {
        **{
            name: (publication.extract(name), MAIN_MEASURE_COLUMNS[name])
            for name in EXTRACT_SORT_KEYS
        },
        "regional_forecast": (publication.regions(), "forecast_gap_usd"),
        "account_risk_scores": (publication.scores(), "risk_score"),
        "forecast_summary": (publication.summary(), "forecast_gap_usd"),
        "dashboard_snapshot": (publication.snapshot(), "summary.forecast_gap_usd"),
    }
    return union_all(
        df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            as_double(total(F.col(measure).cast("decimal(24,2)"))).alias(
                "control_total"
            ),
        )
        for name, (df, measure) in outputs.items()
    )
