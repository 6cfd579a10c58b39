"""Tests for the booking reports, using small tables with hand-computed results."""

from datetime import date

from quarterlight.plans import bookings, models
from tests.building import assert_rows, booking, contract, deal

JAN, FEB, MAR = (date(2026, month, 1) for month in (1, 2, 3))


def test_pacing_fills_missing_days_through_latest_booking(spark, data_of):
    rows = [
        booking("2026-01-02", amount=30, target=900),
        booking("2026-01-02", amount=-10, target=None),
        booking("2026-01-03", region="ZZ", amount=5, target=0),
    ]
    assert_rows(
        bookings.quarter_pacing(spark, data_of(daily_bookings=rows)),
        ("NA", JAN, 0, 0, 900, 0),
        ("NA", date(2026, 1, 2), 20, 20, 900, 1),
        ("NA", date(2026, 1, 3), 0, 20, 900, 2 / 3),
        ("ZZ", JAN, 0, 0, 0, None),
        ("ZZ", date(2026, 1, 2), 0, 0, 0, None),
        ("ZZ", date(2026, 1, 3), 5, 5, 0, None),
    )


def test_growth_requires_positive_baseline_month(spark, data_of):
    rows = [booking("2025-02-01", amount=50), booking("2026-01-01", amount=80)]
    rows += [
        booking("2026-02-01", *order) for order in (("A", 60), ("A", 60), ("B", -20))
    ]
    growth_df = bookings.bookings_growth(spark, data_of(daily_bookings=rows))
    assert growth_df.count() == 13
    assert_rows(
        growth_df.filter("month(month_start) <= 3").drop(
            "region_code", "product_family"
        ),
        (date(2025, 2, 1), 50, 1, None, None),
        (date(2025, 3, 1), 0, 0, -1, None),
        (JAN, 80, 1, None, None),
        (FEB, 100, 1, 0.25, 1),
    )


def test_leakage_prices_only_positive_amounts_with_valid_discounts(spark, data_of):
    rows = [
        booking(amount=80, discount_pct=0.2, channel=" Direct "),
        booking(amount=100, discount_pct=0),
        booking(discount_pct=1),
        booking(amount=0),
        booking(discount_pct=-0.1, channel=""),
        booking(discount_pct=None, channel=None),
    ]
    assert_rows(
        bookings.discount_leakage(spark, data_of(daily_bookings=rows)),
        (JAN, "kit", "direct", 2, 2, 180, 20, 0.1),
        (JAN, "kit", "unknown", 0, 2, 0, 0, None),
    )


def test_cohort_starts_at_first_purchase_and_includes_inactive_quarters(spark, data_of):
    rows = [
        booking("2025-09-30", "A", 60),
        booking("2025-07-01", "B", 40),
        booking("2026-01-01", "A", 150),
        booking("2025-08-01", "C", -5),
        booking("2026-03-31", "C", 9),
    ]
    q3_start = date(2025, 7, 1)
    assert_rows(
        bookings.cohort_retention(spark, data_of(daily_bookings=rows)),
        (q3_start, 0, 2, 2, 100, 1, 1),
        (q3_start, 1, 2, 0, 0, 0, 0),
        (q3_start, 2, 2, 1, 150, 0.5, 1.5),
        (JAN, 0, 1, 1, 9, 1, 1),
    )


def test_tier_ends_when_preceding_cumulative_share_equals_threshold(spark, data_of):
    amounts = {"b": 40, "a": 40, "c": 15, "d": 5, "refunded": -1, "blank": None}
    rows = [
        booking(account=account, amount=amount) for account, amount in amounts.items()
    ]
    assert_rows(
        bookings.account_value_tiers(spark, data_of(daily_bookings=rows)),
        ("a", 40, 1, 0.4, "A"),
        ("b", 40, 2, 0.8, "A"),
        ("c", 15, 3, 0.95, "B"),
        ("d", 5, 4, 1, "C"),
    )


def test_outliers_exceed_six_median_absolute_deviations(spark, data_of):
    amounts_by_account = {
        "A": [-2.01, 8, 9, 9, 11, 11, 12, 19, None],
        "too few": [1, 2, 3, 4, 5, 6, 900],
        "flat": [5] * 8 + [900],
    }
    # The median is 10 and the MAD is 1.5, so 19 is exactly at the threshold and is not an outlier.
    rows = [
        booking(account=account, amount=amount)
        for account, amounts in amounts_by_account.items()
        for amount in amounts
    ]
    outliers_df = bookings.booking_outliers(spark, data_of(daily_bookings=rows))
    assert_rows(
        outliers_df, ("A", date(2026, 2, 10), "kit", -2.01, 10, 1.5, -12.01 / 1.5)
    )


def test_cumulative_variance_resets_each_quarter(spark, data_of):
    data_dir = data_of(
        customer_contracts=[contract(value=4_000), contract("blank", value=None)],
        daily_bookings=[
            booking(amount=130.1, region="EU"),
            booking(account="blank"),
            booking(account="?"),
        ],
    )
    variance_df = bookings.plan_vs_actual(spark, data_dir)
    assert variance_df.count() == 36
    assert_rows(
        variance_df.filter(
            "month_start >= '2026-01-01' AND (account_id = 'A' OR bookings_usd > 0)"
        ),
        ("A", JAN, 100, 88, 0, -100, -100),
        ("A", FEB, 100, 88, 130.1, 30.1, -69.9),
        ("A", MAR, 100, 104, 0, -100, -169.9),
        ("blank", FEB, None, None, 100, None, None),
    )


def test_smoothing_treats_missing_months_as_zero(spark, data_of):
    rows = [
        booking("2026-01-01"),
        booking("2026-03-01", amount=200),
        booking("2026-03-01", "B", -5),
    ]
    # Account A's (level, trend) by month: (100, 0), (70, -3), (106.9, 0.99).
    assert_rows(
        models.smooth_account_bookings(spark, data_of(daily_bookings=rows)),
        ("A", 3, 106.9, 0.99, 326.64),
        ("B", 1, -5, 0, 0),
    )


def test_conversion_factor_fits_post_snapshot_bookings_in_closed_quarters(
    spark, data_of
):
    amounts = {"2025-10-25": 999, "2025-11-25": 10, "2025-12-31": 10, "2026-01-01": 999}
    data_dir = data_of(
        daily_bookings=[booking(day, amount=amount) for day, amount in amounts.items()],
        opportunity_snapshots=[
            *(
                deal(day, value=100)
                for day in ("2025-10-25", "2025-11-25", "2026-01-25")
            ),
            deal("2025-11-25", value=None, region_code="EU"),
        ],
    )
    assert_rows(
        models.fit_conversion_factor(spark, data_dir),
        ("NA", 2, 0.15, 5, 74**0.5),
        ("EU", 1, None, None, 0),
    )
