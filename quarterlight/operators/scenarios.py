"""What-if scenarios on top of the forecast."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.literals import struct_array_literal
from quarterlight.functions.numbers import (
    as_double,
    clamp_non_negative,
    coalesce_zero,
    safe_divide,
    round_binary,
)
from quarterlight.operators.forecast import projection
from quarterlight.policy import DEFAULT_POLICY, Policy


class Scenario(NamedTuple):
    """Additional fractions of weighted pipeline and at-risk contract value assumed to be booked."""

    scenario_name: str
    conversion_lift: float
    renewal_recovery: float
    notes: str


# The scenarios of the standard report, in report order.
STANDARD_SCENARIOS = (
    Scenario(
        "baseline_plus_conversion",
        0.03,
        0.0,
        "A further 3% of the open deal value is booked.",
    ),
    Scenario(
        "renewal_recovery", 0.0, 0.08, "8% of the contract value at risk is won back."
    ),
    Scenario(
        "combined_play",
        0.03,
        0.08,
        "Better conversion and renewal recovery both happen.",
    ),
)


def forecast_scenarios(
    summary: DataFrame,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute revenue uplift and attainment for each scenario from the forecast summary."""
    baseline = projection(policy, "current_quarter_bookings_usd")
    adjusted = (
        baseline
        + F.col("weighted_pipeline_usd") * F.col("conversion_lift")
        + F.col("projected_renewal_risk_usd") * F.col("renewal_recovery")
    )
    return summary.select("*", F.inline(struct_array_literal(scenarios))).select(
        "scenario_name",
        round_binary(adjusted - baseline, 2).alias("revenue_uplift_usd"),
        round_binary(safe_divide(adjusted, "quarterly_target_usd") * 100, 1).alias(
            "attainment_pct"
        ),
        "notes",
    )


def look_up_scenarios(scenarios: DataFrame, names: Sequence[str]) -> DataFrame:
    """Look up each distinct name; ``found`` is false if no scenario matches it exactly."""
    unique_names = F.lit(list(dict.fromkeys(names))).cast("array<string>")
    requests = scenarios.sparkSession.tvf.explode(unique_names).toDF("requested_name")
    joined = requests.join(
        scenarios, F.col("requested_name") == F.col("scenario_name"), "left"
    )
    return joined.select(
        "requested_name",
        F.col("scenario_name").isNotNull().alias("found"),
        "revenue_uplift_usd",
        "attainment_pct",
    )


def scenario_grid(
    regional_forecast: DataFrame,
    at_risk: DataFrame,
    booking_lifts: Sequence[int] = (0, 5, 10),
    conversion_lifts: Sequence[int] = (0, 1, 3, 5),
    renewal_recoveries: Sequence[int] = (0, 4, 8, 12),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each region's forecast for every combination of the three scenario parameters.

    The parameters are percentages. ``at_risk`` is the output of ``value_at_risk``.
    """
    param_grid = {
        "booking_lift_pct": booking_lifts,
        "conversion_lift_pct": conversion_lifts,
        "renewal_recovery_pct": renewal_recoveries,
    }
    exposure = at_risk.groupBy("region_code").agg(
        F.sum("at_risk_usd").alias("at_risk_usd")
    )
    grid = regional_forecast.join(exposure, "region_code", "left")
    for param, values in param_grid.items():
        grid = grid.withColumn(param, F.explode(F.lit(list(values))))
    uplift = (
        F.col("bookings_usd") * F.col("booking_lift_pct")
        + F.col("weighted_pipeline_usd") * F.col("conversion_lift_pct")
        + as_double(coalesce_zero("at_risk_usd")) * F.col("renewal_recovery_pct")
    ) / 100
    adjusted = projection(policy) + uplift
    return grid.select(
        "region_code",
        *param_grid,
        uplift.alias("revenue_uplift_usd"),
        (safe_divide(adjusted, "target_usd") * 100).alias("attainment_pct"),
        clamp_non_negative(F.col("target_usd") - adjusted).alias("forecast_gap_usd"),
    )
