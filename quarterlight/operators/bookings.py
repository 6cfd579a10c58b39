"""Booking history by day, month, quarter, channel, cohort and account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.dates import (
    month_series,
    month_start,
    calendar_months_between,
    quarter_start,
)
from quarterlight.functions.numbers import (
    as_double,
    cast_decimals_to_double,
    exact,
    safe_divide,
    total,
)
from quarterlight.functions.text import first_matching_label
from quarterlight.operators.frames import fill_calendar
from quarterlight.operators.ordering import GroupOrder, apply_ordered_in_slices
from quarterlight.operators.periods import months_spanned, newest, latest_quarter_start

_AMOUNT = "booking_amount_usd"


def quarter_pacing(bookings: DataFrame) -> DataFrame:
    """Compare each region's daily quarter-to-date bookings with a linearly prorated target."""
    daily_totals = (
        bookings.groupBy("region_code", F.col("booking_date").alias("calendar_date"))
        .agg(
            total(_AMOUNT).alias("bookings_usd"),
            total("target_amount_usd").alias("target_usd"),
        )
        .withColumn("quarter", quarter_start("calendar_date"))
    )
    next_quarter = F.add_months("quarter", 3)
    last_day = F.least(F.date_sub(next_quarter, 1), newest(bookings, "booking_date"))
    group_keys = ["region_code", "quarter"]
    quarter_window = Window.partitionBy(*group_keys)
    running_window = quarter_window.orderBy("calendar_date")
    day_number = F.datediff("calendar_date", "quarter") + 1
    prorated_target = (
        as_double("quarter_target_usd")
        * day_number
        / F.datediff(next_quarter, "quarter")
    )
    return cast_decimals_to_double(
        fill_calendar(
            daily_totals, group_keys, "calendar_date", F.sequence("quarter", last_day)
        )
        .withColumn("quarter_to_date_usd", F.sum("bookings_usd").over(running_window))
        .withColumn("quarter_target_usd", F.sum("target_usd").over(quarter_window))
        .withColumn("pace_ratio", safe_divide("quarter_to_date_usd", prorated_target))
        .drop("quarter", "target_usd")
    )


def bookings_growth(bookings: DataFrame) -> DataFrame:
    """Compute monthly bookings with MoM and YoY growth per region and product family."""
    keys = ["region_code", "product_family"]
    monthly = (
        bookings.groupBy(
            *keys, month_start("booking_date").alias("month_start"), "account_id"
        )
        .agg(F.sum(_AMOUNT).alias("amount"), F.max(F.col(_AMOUNT) > 0).alias("bought"))
        .groupBy(*keys, "month_start")
        .agg(
            total("amount").alias("bookings_usd"),
            F.count_if("bought").alias("buying_accounts"),
        )
    )
    month_window = Window.partitionBy(*keys).orderBy("month_start")

    def growth_rate(lag_months: int) -> Column:
        previous = F.lag("bookings_usd", lag_months).over(month_window)
        return F.when(
            previous > 0, safe_divide(F.col("bookings_usd") - previous, previous)
        )

    series = fill_calendar(
        monthly, keys, "month_start", months_spanned(bookings, "booking_date")
    )
    return cast_decimals_to_double(
        series.withColumns(
            {"month_growth": growth_rate(1), "year_growth": growth_rate(12)}
        )
    )


def discount_leakage(bookings: DataFrame) -> DataFrame:
    """Compute the list value lost to discounts per quarter, product family and sales channel."""
    amount = F.col(_AMOUNT)
    discount = F.col("discount_pct")
    has_valid_price = (amount > 0) & (discount >= 0) & (discount < 1)
    discount_amount = safe_divide(as_double(amount) * as_double(discount), 1 - discount)
    channel = F.coalesce(
        F.nullif(F.lower(F.trim("channel")), F.lit("")), F.lit("unknown")
    )
    return (
        bookings.groupBy(
            quarter_start("booking_date").alias("quarter_start"),
            "product_family",
            channel.alias("channel"),
        )
        .agg(
            F.count_if(has_valid_price).alias("priced_rows"),
            (F.count("*") - F.count_if(has_valid_price)).alias("other_rows"),
            as_double(total(amount, where=has_valid_price)).alias("net_usd"),
            total(discount_amount, where=has_valid_price).alias("discount_usd"),
        )
        .withColumn(
            "effective_discount",
            safe_divide("discount_usd", F.col("net_usd") + F.col("discount_usd")),
        )
    )


def cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute quarterly account and booking retention, with cohorts by first purchase quarter."""
    purchases = bookings.filter(F.col(_AMOUNT) > 0)
    activity = (
        purchases.groupBy("account_id", quarter_start("booking_date").alias("quarter"))
        .agg(F.sum(_AMOUNT).alias("amount"))
        .withColumn(
            "cohort_quarter", F.min("quarter").over(Window.partitionBy("account_id"))
        )
        .groupBy("cohort_quarter", "quarter")
        .agg(
            F.count("*").alias("active_accounts"), F.sum("amount").alias("bookings_usd")
        )
    )
    quarters = month_series(
        "cohort_quarter", latest_quarter_start(purchases, "booking_date"), step=3
    )
    cohort_window = Window.partitionBy("cohort_quarter").orderBy("quarter")
    cohort_size = F.first("active_accounts").over(cohort_window)
    return fill_calendar(activity, ["cohort_quarter"], "quarter", quarters).select(
        "cohort_quarter",
        (calendar_months_between("quarter", "cohort_quarter") / 3)
        .cast("int")
        .alias("quarters_since"),
        cohort_size.alias("cohort_accounts"),
        "active_accounts",
        as_double("bookings_usd").alias("bookings_usd"),
        safe_divide("active_accounts", cohort_size).alias("account_retention"),
        safe_divide("bookings_usd", F.first("bookings_usd").over(cohort_window)).alias(
            "booking_retention"
        ),
    )


def account_value_tiers(
    bookings: DataFrame, top_share: float = 0.8, middle_share: float = 0.15
) -> DataFrame:
    """Rank accounts by bookings and assign ABC tiers by cumulative share."""
    value = F.col("bookings_usd")
    accounts = bookings.groupBy("account_id").agg(F.sum(_AMOUNT).alias("bookings_usd"))

    def add_running_totals(df: DataFrame, group_order: GroupOrder) -> DataFrame:
        ranked = group_order.running_sums(df, value_rank=F.lit(1), held=value)
        return ranked.withColumn(
            "overall", df.agg(F.sum(value).cast("decimal(28,2)")).scalar()
        )

    preceding_total = F.col("held") - value
    grand_total = F.col("overall")
    tier = first_matching_label(
        (preceding_total < grand_total * exact(top_share), "A"),
        (preceding_total < grand_total * (exact(top_share) + exact(middle_share)), "B"),
        otherwise="C",
    )
    return apply_ordered_in_slices(
        accounts.filter(value > 0), [], [-value, "account_id"], add_running_totals
    ).select(
        "account_id",
        as_double(value).alias("bookings_usd"),
        "value_rank",
        safe_divide("held", grand_total).alias("cumulative_share"),
        tier.alias("value_tier"),
    )
