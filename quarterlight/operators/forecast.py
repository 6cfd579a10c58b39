"""Quarterly forecast: bookings to date plus the share of open pipeline expected to convert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.dates import quarter_start
from quarterlight.functions.numbers import (
    as_double,
    clamp_non_negative,
    cast_decimals_to_double,
    exact,
    coalesce_zero,
    safe_divide,
    round_binary,
    round_scaled,
    total,
)
from quarterlight.functions.text import first_matching_label
from quarterlight.operators.periods import (
    current_quarter_bookings,
    latest_opportunities,
    latest_quarter_start,
)
from quarterlight.operators.renewals import value_at_risk
from quarterlight.policy import DEFAULT_POLICY, Policy


def projection(policy: Policy, booked_col: str = "bookings_usd") -> Column:
    """Project quarter-end bookings from a row's booked amount and ``weighted_pipeline_usd``."""
    return (
        as_double(booked_col)
        + as_double("weighted_pipeline_usd") * policy.conversion_factor
    )


def _shortfall(policy: Policy, booked_col: str, target_col: str) -> Column:
    """Return target minus projection as a decimal, since doubles lose cents on large totals."""
    expected_bookings = F.col("weighted_pipeline_usd") * exact(policy.conversion_factor)
    return F.col(target_col) - F.col(booked_col) - expected_bookings


def _gap(
    policy: Policy, booked_col: str = "bookings_usd", target_col: str = "target_usd"
) -> Column:
    return F.bround(clamp_non_negative(_shortfall(policy, booked_col, target_col)), 2)


def region_order() -> list[Column]:
    """Return the regional forecast's sort keys: largest gap first, then largest pipeline."""
    return [
        -F.col("forecast_gap_usd"),
        -F.col("weighted_pipeline_usd"),
        F.col("region_code"),
    ]


def forecast_summary(
    contracts: DataFrame,
    bookings: DataFrame,
    snapshots: DataFrame,
    usage: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row with portfolio-wide bookings, target, pipeline, renewal risk and gap."""
    booking_totals = quarter_totals(bookings)
    deals = latest_opportunities(snapshots)
    return summarize_forecast(
        contracts,
        booking_totals,
        deals,
        value_at_risk(contracts, usage, policy),
        policy,
    )


def quarter_totals(bookings: DataFrame, *keys: str) -> DataFrame:
    """Return exact current-quarter ``bookings_usd`` and ``target_usd``, overall or per key."""
    grouped = current_quarter_bookings(bookings).groupBy(*keys)
    return grouped.agg(
        total("booking_amount_usd").alias("bookings_usd"),
        total("target_amount_usd").alias("target_usd"),
    )


def summarize_forecast(
    contracts: DataFrame,
    booking_totals: DataFrame,
    deals: DataFrame,
    renewal_risk: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Build the forecast summary from ``quarter_totals``, open deals and ``value_at_risk``."""
    quarter = booking_totals.agg(
        total("bookings_usd").alias("booked"), total("target_usd").alias("target")
    )
    pipeline_total = deals.agg(total("weighted_pipeline_usd"))
    at_risk_total = renewal_risk.agg(total("at_risk_usd"))
    totals = quarter.withColumn("weighted_pipeline_usd", pipeline_total.scalar())
    return cast_decimals_to_double(
        totals.select(
            contracts.agg(F.count_distinct("account_id"))
            .scalar()
            .alias("accounts_in_scope"),
            F.col("booked").alias("current_quarter_bookings_usd"),
            F.col("target").alias("quarterly_target_usd"),
            round_binary(coalesce_zero(safe_divide("booked", "target") * 100), 1).alias(
                "attainment_pct"
            ),
            "weighted_pipeline_usd",
            at_risk_total.scalar().alias("projected_renewal_risk_usd"),
            _gap(policy, "booked", "target").alias("forecast_gap_usd"),
        )
    )


def _regional_totals(
    bookings: DataFrame, snapshots: DataFrame, **conditions: Column
) -> DataFrame:
    """Return exact current totals for regions with bookings this quarter.

    Each entry in ``conditions`` adds a column with the weighted pipeline of the matching deals.
    """
    deals = latest_opportunities(snapshots)
    return with_open_value(quarter_totals(bookings, "region_code"), deals, **conditions)


def with_open_value(
    booking_totals: DataFrame, deals: DataFrame, **conditions: Column
) -> DataFrame:
    """Add the weighted pipeline of ``deals``, plus a subtotal per condition, to regional totals."""
    filters = {"weighted_pipeline_usd": None, **conditions}
    pipeline_totals = deals.groupBy("region_code").agg(
        *(
            total("weighted_pipeline_usd", where).alias(name)
            for name, where in filters.items()
        )
    )
    joined = booking_totals.join(pipeline_totals, "region_code", "left")
    return joined.withColumns({name: coalesce_zero(name) for name in filters})


def regional_forecast(
    bookings: DataFrame, snapshots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute attainment, projected attainment and gap for regions with bookings this quarter."""
    return forecast_regions(_regional_totals(bookings, snapshots), policy)


def forecast_regions(totals: DataFrame, policy: Policy) -> DataFrame:
    """Build the regional forecast from the totals returned by ``with_open_value``."""
    attainment = safe_divide("bookings_usd", "target_usd") * 100
    projected_attainment = safe_divide(projection(policy), "target_usd") * 100
    return cast_decimals_to_double(
        totals.select(
            "region_code",
            "bookings_usd",
            "target_usd",
            "weighted_pipeline_usd",
            round_scaled(attainment, 1).alias("attainment_pct"),
            round_scaled(projected_attainment, 1).alias("projected_attainment_pct"),
            _gap(policy).alias("forecast_gap_usd"),
        )
    )


def regional_miss_risk(
    bookings: DataFrame,
    snapshots: DataFrame,
    strong_coverage: float = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute regional pipeline coverage and flag projected misses despite strong coverage."""
    remaining = F.col("remaining_usd")
    pipeline = F.col("weighted_pipeline_usd")
    misses_target = remaining > pipeline * exact(policy.conversion_factor)
    has_strong_coverage = pipeline >= remaining * exact(strong_coverage)
    return cast_decimals_to_double(
        _regional_totals(
            bookings, snapshots, slipping_usd=F.col("slippage_risk") == "high"
        )
        .withColumn(
            "remaining_usd",
            clamp_non_negative(F.col("target_usd") - F.col("bookings_usd")),
        )
        .select(
            "region_code",
            remaining,
            pipeline,
            safe_divide(pipeline, remaining).alias("coverage"),
            safe_divide(pipeline - F.col("slipping_usd"), remaining).alias(
                "risk_adjusted_coverage"
            ),
            F.when(pipeline > 0, safe_divide(remaining, pipeline)).alias(
                "required_conversion"
            ),
            (misses_target & has_strong_coverage).alias("misses_despite_coverage"),
        )
    )


def planning_group_rollup(
    regions: DataFrame,
    bookings: DataFrame,
    snapshots: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Roll up the forecast by region, by planning group and overall.

    One region's surplus offsets another's shortfall in ``net_gap_usd``, not in ``summed_gap_usd``.
    """
    measures = ("bookings_usd", "target_usd", "weighted_pipeline_usd")
    rollup_df = (
        _regional_totals(bookings, snapshots)
        .join(regions.select("region_code", "planning_group"), "region_code", "left")
        .fillna({"planning_group": "unassigned"})
        .withColumn("summed_gap_usd", _gap(policy))
        .rollup("planning_group", "region_code")
        .agg(*(F.sum(name).alias(name) for name in (*measures, "summed_gap_usd")))
    )
    level = first_matching_label(
        (F.col("planning_group").isNull(), "total"),
        (F.col("region_code").isNull(), "group"),
        otherwise="region",
    )
    return cast_decimals_to_double(
        rollup_df.select(
            level.alias("rollup_level"),
            F.coalesce("planning_group", F.lit("all")).alias("planning_group"),
            F.coalesce("region_code", F.lit("all")).alias("region_code"),
            *measures,
            (safe_divide(projection(policy), "target_usd") * 100).alias(
                "projected_attainment_pct"
            ),
            _gap(policy).alias("net_gap_usd"),
            "summed_gap_usd",
        )
    )


def open_value_history(snapshots: DataFrame) -> DataFrame:
    """Return the exact ``weighted_pipeline_usd`` total per snapshot date and region."""
    return snapshots.groupBy("snapshot_date", "region_code").agg(
        total("weighted_pipeline_usd").alias("weighted_pipeline_usd")
    )


def bookings_at_snapshots(
    bookings: DataFrame, snapshots: DataFrame, effective_date: Column
) -> DataFrame:
    """Return quarter-to-date and full-quarter bookings per snapshot date and region.

    A booking counts toward ``so_far_usd`` from its ``effective_date`` onward, and always counts
    toward ``final_usd``.
    """
    daily_totals = bookings.groupBy(
        "region_code",
        quarter_start("booking_date").alias("quarter"),
        effective_date.alias("counts_from"),
    ).agg(F.sum("booking_amount_usd").alias("amount"))
    dates_by_quarter = (
        snapshots.select("snapshot_date")
        .distinct()
        .groupBy(quarter_start("snapshot_date").alias("quarter"))
        .agg(F.collect_list("snapshot_date").alias("dates"))
    )
    is_effective = F.col("counts_from") <= F.col("snapshot_date")
    # Safe to broadcast: one row of at most 92 dates per calendar quarter.
    return (
        daily_totals.join(F.broadcast(dates_by_quarter), "quarter")
        .withColumn("snapshot_date", F.explode("dates"))
        .groupBy("snapshot_date", "region_code")
        .agg(
            total("amount", where=is_effective).alias("so_far_usd"),
            total("amount").alias("final_usd"),
        )
    )


def forecast_backtest(
    bookings: DataFrame, snapshots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each snapshot's projection from the bookings loaded as of its date, and its error."""
    effective_date = F.greatest("booking_date", F.col("loaded_at").cast("date"))
    error = -_shortfall(policy, "so_far_usd", "final_usd")
    is_closed = quarter_start("snapshot_date") < latest_quarter_start(
        bookings, "booking_date"
    )
    return cast_decimals_to_double(
        bookings_at_snapshots(bookings, snapshots, effective_date)
        .join(open_value_history(snapshots), ["snapshot_date", "region_code"], "left")
        .withColumn("weighted_pipeline_usd", coalesce_zero("weighted_pipeline_usd"))
        .select(
            "snapshot_date",
            "region_code",
            F.col("so_far_usd").alias("known_bookings_usd"),
            "weighted_pipeline_usd",
            projection(policy, "so_far_usd").alias("projection_usd"),
            F.col("final_usd").alias("final_bookings_usd"),
            error.alias("error_usd"),
            safe_divide(error, "final_usd").alias("error_ratio"),
            is_closed.alias("quarter_closed"),
        )
    )
