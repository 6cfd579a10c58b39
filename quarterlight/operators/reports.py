"""Assemble the five headline reports into the dashboard snapshot and the executive brief."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.concurrency import run_concurrently
from quarterlight.functions.numbers import format_fixed_point
from quarterlight.functions.text import money_text, percent_text
from quarterlight.operators import forecast, renewals, risk
from quarterlight.operators.alerts import PORTFOLIO, forecast_alerts
from quarterlight.operators.forecast import region_order
from quarterlight.operators.frames import first_rows
from quarterlight.operators.risk import risk_order
from quarterlight.operators.scenarios import STANDARD_SCENARIOS, forecast_scenarios
from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.sources.workspace import materialize

DEFAULT_TITLE = "Quarter outlook"

# Row limits for the dashboard and the executive brief.
DASHBOARD_REGIONS = 8
DASHBOARD_ACCOUNTS = 12
DASHBOARD_ACCOUNT_ALERTS = 5
BRIEF_REGIONS = 5


@dataclass(frozen=True)
class Outlook:
    """The forecast summary, regional forecast and risk scores used by the headline reports."""

    summary: DataFrame
    regional: DataFrame
    scores: DataFrame

    @classmethod
    def of(
        cls,
        contracts: DataFrame,
        bookings: DataFrame,
        snapshots: DataFrame,
        usage: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ) -> "Outlook":
        """Build an outlook, filtering and aggregating each fact table's current period only once."""
        aggregates = (
            forecast.quarter_totals(bookings, "region_code"),
            risk.open_deals(snapshots),
            risk.account_health(usage, *renewals.reading_counts(policy)),
        )
        materialize_jobs = (partial(materialize, df) for df in aggregates)
        booking_totals, deals, health = run_concurrently(
            contracts.sparkSession, materialize_jobs
        )
        at_risk = renewals.value_at_risk_from_counts(contracts, health, policy)
        return cls(
            forecast.summarize_forecast(
                contracts, booking_totals, deals, at_risk, policy
            ),
            forecast.forecast_regions(
                forecast.with_open_value(booking_totals, deals), policy
            ),
            risk.score_accounts(contracts, deals, health, policy),
        )

    def materialized(self, top_n: int | None = None) -> "Outlook":
        """Return a materialized copy, optionally limiting scores to the ``top_n`` riskiest."""
        scores = (
            self.scores.orderBy(*risk_order()).limit(top_n) if top_n else self.scores
        )
        results = (self.summary, self.regional, scores)
        spark = self.summary.sparkSession
        return Outlook(
            *run_concurrently(spark, (partial(materialize, df) for df in results))
        )


def scenario_section(summary: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row with a ``scenarios`` array of the standard scenarios in report order."""
    names = [scenario.scenario_name for scenario in STANDARD_SCENARIOS]
    sort_key = F.array_position(F.lit(names), F.col("scenario_name"))
    scenarios = forecast_scenarios(summary, policy=policy)
    return first_rows(scenarios, [sort_key], len(names)).toDF("scenarios")


def dashboard_snapshot(
    outlook: Outlook, title: str = DEFAULT_TITLE, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one nested row with the summary, top regions and accounts, alerts and scenarios."""
    alerts = forecast_alerts(
        outlook.summary, outlook.scores, DASHBOARD_ACCOUNT_ALERTS, policy
    )
    sections = {
        "regions": first_rows(outlook.regional, region_order(), DASHBOARD_REGIONS),
        "pipeline_risk": first_rows(outlook.scores, risk_order(), DASHBOARD_ACCOUNTS),
        "alerts": first_rows(alerts, ["alert_rank"], DASHBOARD_ACCOUNT_ALERTS + 1),
        "scenarios": scenario_section(outlook.summary, policy),
    }
    return outlook.summary.select(
        F.lit(title).alias("title"),
        F.struct(*outlook.summary.columns).alias("summary"),
        *(section.scalar().alias(name) for name, section in sections.items()),
    )


def snapshot_section(snapshot: DataFrame, section: str) -> DataFrame:
    """Explode one section of a dashboard snapshot into rows with a 1-based ``item_no``."""
    items = F.array(section) if section == "summary" else F.col(section)
    exploded = snapshot.select(F.posexplode(items).alias("position", "item"))
    return exploded.select((F.col("position") + 1).alias("item_no"), "item.*")


def snapshot_contents(snapshot: DataFrame) -> DataFrame:
    """Flatten a dashboard snapshot into one row per item, with its key and main metric."""

    def build_entries(section: str, keys: Column, metrics: Column) -> Column:
        return F.transform(
            keys,
            lambda key, index: F.struct(
                F.lit(section).alias("section_name"),
                (index + 1).alias("item_no"),
                key.alias("item_key"),
                F.get(metrics, index).alias("figure"),
            ),
        )

    sections = [
        build_entries(
            "summary", F.lit([PORTFOLIO]), F.array("summary.forecast_gap_usd")
        ),
        build_entries(
            "regions", F.col("regions.region_code"), F.col("regions.forecast_gap_usd")
        ),
        build_entries(
            "pipeline_risk",
            F.col("pipeline_risk.account_id"),
            F.col("pipeline_risk.risk_score"),
        ),
        build_entries(
            "alerts", F.col("alerts.account_id"), F.array().cast("array<double>")
        ),
        build_entries(
            "scenarios",
            F.col("scenarios.scenario_name"),
            F.col("scenarios.revenue_uplift_usd"),
        ),
    ]
    return snapshot.select(F.inline(F.concat(*sections)))


def _region_line(region: Column) -> Column:
    return F.concat_ws(
        "|",
        region["region_code"],
        money_text(region["bookings_usd"]),
        money_text(region["target_usd"]),
        F.coalesce(percent_text(region["projected_attainment_pct"]), F.lit("n/a")),
    )


def executive_highlights(outlook: Outlook) -> DataFrame:
    """Format portfolio metrics, the largest regional gaps and the riskiest account as one row."""
    enriched_summary = outlook.summary.withColumns(
        {
            "regions": first_rows(
                outlook.regional, region_order(), BRIEF_REGIONS
            ).scalar(),
            "accounts": first_rows(outlook.scores, risk_order(), 1).scalar(),
        }
    )
    region = F.get("regions", 0)
    account = F.get("accounts", 0)
    region_lines = F.array_join(F.transform("regions", _region_line), "; ")
    return enriched_summary.select(
        "accounts_in_scope",
        money_text("current_quarter_bookings_usd").alias("bookings_text"),
        money_text("quarterly_target_usd").alias("target_text"),
        percent_text("attainment_pct").alias("attainment_text"),
        money_text("weighted_pipeline_usd").alias("weighted_text"),
        money_text("forecast_gap_usd").alias("gap_text"),
        region["region_code"].alias("worst_region_code"),
        money_text(region["forecast_gap_usd"]).alias("worst_region_gap_text"),
        money_text(region["weighted_pipeline_usd"]).alias("worst_region_weighted_text"),
        F.when(region.isNotNull(), region_lines).alias("top_regions_text"),
        account["account_name"].alias("top_account_name"),
        format_fixed_point(account["risk_score"], 1).alias("top_account_score_text"),
        account["recommended_action"].alias("top_account_action"),
    )


_BRIEF_TEMPLATE = """\
# %s

| Accounts | Booked | Target | Attained | Open deals | Gap |
| ---: | ---: | ---: | ---: | ---: | ---: |
| %s | %s | %s | %s | %s | %s |

## Regions

The widest gap is in %s: %s, against %s in open deals.

| Region | Booked | Target | Projected |
| --- | ---: | ---: | ---: |
|%s|

## Riskiest account

%s scores %s. Next step: %s."""


def executive_brief(highlights: DataFrame, title: str = DEFAULT_TITLE) -> DataFrame:
    """Render the highlights as Markdown, filling the template placeholders in column order."""
    table_rows = F.replace("top_regions_text", F.lit("; "), F.lit("|\n|"))
    template_args = [
        F.coalesce(F.col(name).cast("string"), F.lit("n/a"))
        for name in highlights.columns
    ]
    return highlights.withColumn("top_regions_text", table_rows).select(
        F.format_string(_BRIEF_TEMPLATE, F.lit(title), *template_args).alias("brief")
    )
