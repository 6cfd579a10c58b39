"""Tests for the output files of the publishing jobs, read back without Spark."""

import csv
import json
from pathlib import Path

import pytest

from quarterlight.operators.reports import snapshot_section
from quarterlight.plans import publishing, publishing_sql
from quarterlight.sources.published import EXTRACT_SORT_KEYS, Publication
from quarterlight.sources.tables import SourceTables
from tests.building import BOUNDARY_TABLES, booking, columns, deal, append_rows, reading
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import rows_out_of


def list_latest_part_files(path):
    return sorted(max(Path(path).iterdir()).glob("part-*"))


def read_latest_text(path):
    return "".join(
        file.read_text(encoding="utf-8") for file in list_latest_part_files(path)
    )


def read_csv_rows(path):
    rows = []
    for file in list_latest_part_files(path):
        with file.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def test_extracts_round_trip_and_are_sorted(spark, awkward_data, as_if_large, out):
    publishing.export_raw_extracts(spark, awkward_data, output_dir=out)
    for table, sort_cols in EXTRACT_SORT_KEYS.items():
        source = SourceTables(spark, awkward_data)[table].drop("loaded_at").collect()
        assert_same_rows(Publication(spark, out).extract(table).collect(), source)
        keys = [
            [row[name] for name in sort_cols]
            for row in read_csv_rows(f"{out}/raw/{table}")
        ]
        assert len(keys) == len(source) and keys == sorted(keys)


def test_full_run_replaces_previous_outputs(spark, data_of, awkward_data, out):
    publishing.run_all_reports(spark, awkward_data, output_dir=out)
    data_dir = data_of(**BOUNDARY_TABLES)
    totals = publishing.run_all_reports(
        spark, data_dir, output_dir=out, title="Q1 at 100%"
    )
    assert dict(columns(totals, "output_name", "row_count"))["daily_bookings"] == 4

    regions = read_csv_rows(f"{out}/curated/regional_forecast")
    assert [row["region_code"] for row in regions] == ["NA", "AP", "EU"]
    scores = read_csv_rows(f"{out}/curated/account_risk_scores")
    assert [row["risk_score"] for row in scores] == ["62.0", "44.0", ""]

    snapshot_json = read_latest_text(f"{out}/dashboard/dashboard_snapshot")
    assert snapshot_json == read_latest_text(f"{out}/curated/dashboard_snapshot")
    snapshot = json.loads(snapshot_json)
    assert snapshot["title"] == "Q1 at 100%"
    assert snapshot["summary"] == json.loads(
        read_latest_text(f"{out}/curated/forecast_summary")
    )
    assert snapshot["pipeline_risk"][2]["renewal_date"] == "2026-04-01"
    assert snapshot["pipeline_risk"][2]["risk_score"] is None
    assert [item["revenue_uplift_usd"] for item in snapshot["scenarios"]] == [
        5250,
        44000,
        49250,
    ]

    brief = read_latest_text(f"{out}/curated/executive_brief")
    assert "| 4 | $200,000 | $700,000 | 28.6% | $175,000 | $486,000 |" in brief
    assert "in NA: $492,000, against $100,000" in brief
    assert "|NA|$100,000|$600,000|18.0%|\n|AP|$10,000|$20,000|50.0%|" in brief
    assert "A1 Ltd scores 62.0. Next step: Escalate" in brief

    snapshot_df = Publication(spark, out).snapshot()
    assert snapshot_section(snapshot_df, "summary").first().forecast_gap_usd == 486_000
    alerts = columns(snapshot_section(snapshot_df, "alerts"), "item_no", "account_id")
    assert alerts == [(1, "portfolio"), (2, "A1"), (3, "A2"), (4, "A4")]


def test_full_run_scans_history_only_for_sorted_extracts(spark, data_of, out):
    data_dir = data_of(**BOUNDARY_TABLES)
    row_builders = {
        "daily_bookings": booking,
        "opportunity_snapshots": deal,
        "product_usage": reading,
    }
    for table, build_row in row_builders.items():
        append_rows(data_dir, table, [build_row("2025-06-01")] * 200)
    with rows_out_of(spark, "Scan parquet") as scan_row_counts:
        totals = publishing.run_all_reports(spark, data_dir, output_dir=out)
    assert_matches_sql(totals, data_dir, publishing_sql.PUBLISHED_OUTPUT_TOTALS)
    # A global sort scans its input twice: once to sample range boundaries and once to shuffle.
    assert 2 * 600 < sum(scan_row_counts) < 3 * 600
    for table, sort_cols in EXTRACT_SORT_KEYS.items():
        keys = [
            [row[name] for name in sort_cols]
            for row in read_csv_rows(f"{out}/raw/{table}")
        ]
        assert keys == sorted(keys)


def test_full_run_handles_null_dates_duplicates_and_empty_table(spark, data_of, out):
    overrides = {"loaded_at": "2026-03-01 23:00"}
    data_dir = data_of(
        daily_bookings=[
            booking("2026-01-01"),
            booking("2026-01-01"),
            booking(None, **overrides),
        ],
        opportunity_snapshots=[deal(None, **overrides)],
    )
    totals = publishing.run_all_reports(spark, data_dir, output_dir=out)
    assert_matches_sql(totals, data_dir, publishing_sql.PUBLISHED_OUTPUT_TOTALS)
    regions = Publication(spark, out).regions()
    assert columns(regions, "bookings_usd", "weighted_pipeline_usd") == [(200, 0)]


def test_sections_without_items_are_empty_lists(spark, empty_data, out):
    publishing.publish_dashboard_snapshot(spark, empty_data, output_dir=out)
    snapshot = json.loads(read_latest_text(f"{out}/dashboard/dashboard_snapshot"))
    assert [snapshot[name] for name in ("regions", "pipeline_risk", "alerts")] == [
        [],
        [],
        [],
    ]


def test_outbox_deduplicates_and_returns_only_due_notifications(spark, data_of, out):
    def notify_and_count(target):
        data_dir = data_of(daily_bookings=[booking(amount=0, target=target)])
        due_df = publishing.notify_high_risk(spark, data_dir, output_dir=out)
        return due_df.count(), spark.read.parquet(f"{out}/risk_outbox").count()

    counts = [notify_and_count(target) for target in (500, 500, 700, 0)]
    assert counts == [(1, 1), (1, 1), (1, 2), (0, 2)]


def test_partially_failed_run_keeps_previous_outputs_current(
    spark, data_of, empty_data, out, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is full")

    publishing.run_all_reports(spark, data_of(**BOUNDARY_TABLES), output_dir=out)
    monkeypatch.setattr(Publication, "write_snapshot", raise_storage_error)
    with pytest.raises(OSError):
        publishing.run_all_reports(spark, empty_data, output_dir=out)

    publication = Publication(spark, out)
    assert (
        publication.extract("daily_bookings").count() == 4
        and publication.regions().count() == 3
    )
    assert f"{out}/raw/daily_bookings/v000002" in publication.unused_versions()
    (manifest,) = Path(out).glob("manifest/*/manifest.json")
    assert (
        json.loads(manifest.read_text())["raw/daily_bookings"]
        == "raw/daily_bookings/v000001"
    )
