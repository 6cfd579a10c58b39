"""Tests for opportunity reports, using small tables with hand-calculated results."""

from datetime import date, timedelta

from quarterlight.plans import opportunities, warehouse
from tests.building import assert_rows, deal

DEC = "2025-12-25"
JAN = "2026-01-25"
FEB = "2026-02-25"
MAR = "2026-03-25"
day = date.fromisoformat


def test_probabilities_map_to_stage_and_slippage_bands(spark, data_of):
    expected = [
        (-0.1, "discover", "high", False, False),
        (0.249, "discover", "high", False, False),
        (0.25, "solution-fit", "high", False, False),
        (0.35, "solution-fit", "medium", False, False),
        (0.5, "proposal", "medium", True, False),
        (0.58, "proposal", "low", True, True),
        (0.75, "commit", "low", False, True),
        (None, None, None, None, None),
    ]
    rows = [deal(odds=probability) for probability, *_ in expected] + [
        deal(odds=1.2, slippage="LOW", stage_name=None)
    ]
    classified = opportunities.classify_opportunities(
        spark, data_of(opportunity_snapshots=rows)
    )
    result = classified.drop("snapshot_date", "opportunity_id")
    assert_rows(result, *expected, (1.2, "commit", "low", None, False))


def test_merge_keeps_latest_load_and_breaks_ties_by_greatest_values(spark, data_of):
    rows = [
        deal(DEC, "late", value=9),
        deal(DEC, "late", value=None, loaded_at="2026-02-01"),
        deal(MAR, "tied", "A", value=9),
        deal(MAR, "tied", "B", value=None),
        deal(MAR, "tied", "B", value=-1),
    ]
    merged = opportunities.merge_opportunity_restatements(
        spark, data_of(opportunity_snapshots=rows)
    )
    result = merged.select("opportunity_id", "account_id", "weighted_pipeline_usd")
    assert_rows(result, ("late", "A", None), ("tied", "B", -1))


def test_rollup_covers_all_snapshots_and_includes_both_slippage_labels(spark, data_of):
    rows = [
        deal(JAN, value=10, odds=0.2, slippage="high"),
        deal(FEB, value=None, odds=0.5, slippage="low"),
        deal(MAR, account="B", value=None, odds=None, slippage="HIGH"),
    ]
    assert_rows(
        warehouse.account_opportunity_rollup(
            spark, data_of(opportunity_snapshots=rows)
        ),
        ("NA", "A", day(FEB), 10, 0.35, "low", "high"),
        ("NA", "B", day(MAR), None, None, "HIGH", None),
    )


def test_close_calendar_buckets_by_days_to_close(spark, data_of):
    rows = [
        deal(name=f"O{days}", value=10, expected_close_date=day(MAR) + timedelta(days))
        for days in (-1, 0, 30, 31, 60, 61, 120, 121)
    ]
    rows += [deal(value=20, slippage="high", expected_close_date=None), deal(FEB)]
    calendar = opportunities.close_calendar(spark, data_of(opportunity_snapshots=rows))
    assert_rows(
        calendar.drop("region_code"),
        ("overdue", 1, 10, 0, 0.1),
        ("days_0_30", 2, 20, 0, 0.2),
        ("days_31_60", 2, 20, 0, 0.2),
        ("days_61_120", 2, 20, 0, 0.2),
        ("later", 1, 10, 0, 0.1),
        ("undated", 1, 20, 20, 0.2),
    )


def test_concentration_counts_positive_accounts_and_breaks_ties_by_id(spark, data_of):
    values = {"b": 25, "a": 25, "refund": -5, **{f"small{n}": 5 for n in range(10)}}
    rows = [deal(account=account, value=value) for account, value in values.items()]
    result = opportunities.account_concentration(
        spark, data_of(opportunity_snapshots=rows)
    )
    assert_rows(result, (day(MAR), "NA", 12, 100, "a", 0.25, 0.9, 0.15))


def test_waterfall_treats_region_change_as_removal_and_addition(spark, data_of):
    values = {"grows": (10, 15), "empties": (8, None), "moves": (3, 4)}
    rows = [
        deal(
            as_of,
            name,
            value=usd,
            region_code="EU" if (name, as_of) == ("moves", MAR) else "NA",
        )
        for name, amounts in values.items()
        for as_of, usd in zip((FEB, MAR), amounts)
    ]
    rows += [deal(FEB, "closes", value=100), deal(MAR, "opens", value=50)]
    assert_rows(
        opportunities.opportunity_waterfall(spark, data_of(opportunity_snapshots=rows)),
        (day(MAR), "NA", 121, 50, 5, 8, 103, 65),
        (day(MAR), "EU", 0, 4, 0, 0, 0, 4),
    )


def test_deal_missing_from_next_snapshot_counts_as_exited(spark, data_of):
    rows = [
        *(deal(as_of, "gap") for as_of in (JAN, MAR)),
        deal(JAN, "blank", value=None),
        deal(FEB, "blank", stage_name=None),
        deal(MAR, "blank", stage_name="commit"),
        *(deal(as_of, "stays", value=7) for as_of in (JAN, FEB, MAR)),
    ]
    assert_rows(
        opportunities.stage_transitions(spark, data_of(opportunity_snapshots=rows)),
        ("NA", "proposal", "(exited)", 1, 1000, 0.25),
        ("NA", "proposal", "(none)", 1, 0, 0.25),
        ("NA", "proposal", "proposal", 2, 14, 0.5),
        ("NA", "(none)", "commit", 1, 1000, 1),
    )


def test_slippage_is_counted_across_null_close_dates(spark, data_of):
    close_dates = {
        "2025-11-25": "2026-03-21",
        DEC: "2026-03-31",
        JAN: None,
        FEB: "2026-04-01",
    }
    rows = [
        deal(as_of, expected_close_date=close) for as_of, close in close_dates.items()
    ]
    rows += [deal(MAR, account="B", expected_close_date="2026-03-20")]
    rows += [deal(as_of, "steady") for as_of in (FEB, MAR)]
    result = opportunities.close_date_slippage(
        spark, data_of(opportunity_snapshots=rows)
    )
    assert_rows(result, ("O", "B", day("2026-03-21"), day("2026-03-20"), 2, 11, 1, -1))


def test_deal_is_stalled_after_exactly_90_days_in_stage(spark, data_of):
    rows = [
        deal("2025-11-25", "stuck"),
        *(deal(as_of, "stuck", stage_name=None) for as_of in (DEC, MAR)),
    ]
    rows += [deal(as_of, "a day short") for as_of in ("2025-12-26", MAR)]
    rows += [
        deal(DEC, "came back"),
        deal(JAN, "came back", stage_name="commit"),
        deal(MAR, "came back"),
    ]
    rows += [deal(as_of, "closed") for as_of in ("2025-01-25", FEB)]
    result = opportunities.stalled_opportunities(
        spark, data_of(opportunity_snapshots=rows)
    )
    assert_rows(result, ("stuck", "A", "NA", None, 1000, day(DEC), 90, 120))


def test_win_rates_use_latest_snapshot_before_close(spark, data_of):
    rows = [
        deal(JAN, "won", value=1, region_code="EU"),
        deal(FEB, "won", value=30),
        deal(MAR, "won", value=999),
        deal(FEB, "lost", value=70),
        deal(FEB, "undecided"),
    ]
    outcomes = [
        {"opportunity_id": name, "closed_date": "2026-03-01", "won": won}
        for name, won in {"won": 1, "lost": 0, "undecided": None, "unseen": 1}.items()
    ]
    data = data_of(opportunity_snapshots=rows, opportunity_outcomes=outcomes)
    result = opportunities.deal_win_rates(spark, data)
    assert_rows(result, ("NA", day("2026-01-01"), 2, 0.5, 30, 0.3, 35, 4))
