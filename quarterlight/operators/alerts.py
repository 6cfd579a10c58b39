"""Generate forecast alerts and format alerts as notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import format_fixed_point
from quarterlight.functions.text import first_matching_label, money_text
from quarterlight.operators.envelopes import parse_envelopes, explode_items
from quarterlight.operators.frames import ranked_first_rows
from quarterlight.operators.risk import risk_order
from quarterlight.policy import DEFAULT_POLICY, Policy

# Static text for alerts and notifications, and defaults for missing fields in inbound alerts.
CHANNEL = "commercial-forecast-alerts"
PORTFOLIO = "portfolio"
PORTFOLIO_ACTION = (
    "Review conversion assumptions, renewal slippage, and regional recovery plans."
)
MISSING_TEXT = "nan"
ALERT_DEFAULTS = {"severity": "medium", "account_id": "unknown", "message": ""}


def _severity(is_high: Column) -> Column:
    return first_matching_label((is_high, "high"), otherwise="medium")


def _gap_severity(policy: Policy) -> Column:
    return _severity(F.col("forecast_gap_usd") > policy.high_gap_above_usd)


def _gap_message() -> Column:
    gap = money_text("forecast_gap_usd")
    return F.format_string("Current-quarter forecast gap remains %s.", gap)


def _account_message() -> Column:
    return F.concat(
        F.coalesce("account_name", F.lit(MISSING_TEXT)),
        F.lit(" is carrying elevated forecast risk with score "),
        F.coalesce(format_fixed_point("risk_score", 1), F.lit(MISSING_TEXT)),
        F.lit("."),
    )


def _notification_columns(
    severity: Column, entity_col: str, body: Column
) -> list[Column]:
    subject = F.concat(
        F.lit("["), severity, F.lit("] Forecast signal for "), entity_col
    )
    return [
        F.lit(CHANNEL).alias("channel"),
        subject.alias("subject"),
        body.alias("body"),
    ]


def forecast_alerts(
    summary: DataFrame,
    scores: DataFrame,
    top_n: int = 5,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return alerts for any portfolio gap (rank 0) and the ``top_n`` highest-risk accounts.

    No minimum risk score is applied.
    """
    gap_alert = summary.filter(F.col("forecast_gap_usd") > 0).select(
        F.lit(0).alias("alert_rank"),
        _gap_severity(policy).alias("severity"),
        F.lit(PORTFOLIO).alias("account_id"),
        F.lit("all").alias("region_code"),
        _gap_message().alias("message"),
        F.lit(PORTFOLIO_ACTION).alias("recommended_action"),
    )
    account_alerts = ranked_first_rows(
        scores, risk_order(), top_n, "alert_rank"
    ).select(
        "alert_rank",
        _severity(F.col("risk_score") >= policy.escalate_from).alias("severity"),
        "account_id",
        "region_code",
        _account_message().alias("message"),
        "recommended_action",
    )
    return gap_alert.unionByName(account_alerts)


def high_risk_notifications(
    scores: DataFrame, regional: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a notification for each account to escalate and each region with a forecast gap."""
    accounts = scores.filter(F.col("risk_score") >= policy.escalate_from).select(
        F.lit("account").alias("alert_scope"),
        "account_id",
        "region_code",
        *_notification_columns(F.lit("HIGH"), "account_id", _account_message()),
    )
    regions = regional.filter(F.col("forecast_gap_usd") > 0).select(
        F.lit("region").alias("alert_scope"),
        F.lit(PORTFOLIO).alias("account_id"),
        "region_code",
        *_notification_columns(
            F.upper(_gap_severity(policy)), "region_code", _gap_message()
        ),
    )
    return accounts.unionByName(regions)


def inbound_alerts(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes into one row per alert, filling in defaults and uppercasing severity."""
    fields = [
        F.coalesce(F.col("item")[name], F.lit(default)).alias(name)
        for name, default in ALERT_DEFAULTS.items()
    ]
    return (
        explode_items(
            parse_envelopes(envelopes, "alerts", list(ALERT_DEFAULTS)), "alert_no"
        )
        .select("envelope_id", "alert_no", "sent_at", *fields)
        .withColumn("severity", F.upper("severity"))
    )


def route_alerts(envelopes: DataFrame) -> DataFrame:
    """Build one notification per inbound alert, without filtering or sending any."""
    return inbound_alerts(envelopes).select(
        "envelope_id",
        "alert_no",
        *_notification_columns(F.col("severity"), "account_id", F.col("message")),
    )
