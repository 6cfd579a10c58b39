"""Tests for reading source tables from CSV extracts."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from quarterlight.plans import risk, streams
from quarterlight.sources.tables import SourceTables
from tests.building import columns

EXTRACTS = {
    "customer_contracts": [
        "account_id,account_name,region_code,segment,product_family,contract_value_usd,"
        "renewal_date",
        'A,"Ash, Elm & ""Oak""",NA,enterprise,kit,250000,2026-05-01',
    ],
    "pipeline_snapshots": [
        "snapshot_date,opportunity_id,account_id,region_code,stage_name,weighted_pipeline_usd,"
        "commit_probability,expected_close_date,slippage_risk",
        "2026-03-25,O,A,NA,proposal,1000.5,0.5,,high",
    ],
    "product_usage_signals": [
        "usage_date,account_id,active_users,weekly_sessions,support_tickets,satisfaction_score",
        "2026-03-22,A,10,80,2,90.0",
    ],
}


@pytest.fixture(params=["\n", "\r\n"])
def extracts(request, tmp_path):
    for name, lines in EXTRACTS.items():
        (tmp_path / f"{name}.csv").write_bytes(
            request.param.join([*lines, ""]).encode()
        )
    return str(tmp_path)


def test_jobs_run_on_csv_extracts(spark, extracts):
    assert SourceTables(spark, extracts).usage.collect() == [
        (date(2026, 3, 22), "A", 10, 80, 2, Decimal(90), datetime(2026, 3, 22))
    ]
    scores = risk.account_risk_scores(spark, extracts)
    actual = columns(scores, "account_name", "region_code", "risk_score")
    assert actual == [('Ash, Elm & "Oak"', "NA", 53.0)]
    assert columns(streams.stream_account_health(spark, extracts), "at_risk") == [
        (True,)
    ]


def test_rejects_extract_with_swapped_columns(spark, tmp_path):
    header, row = EXTRACTS["product_usage_signals"]
    swapped = header.replace(
        "active_users,weekly_sessions", "weekly_sessions,active_users"
    )
    (tmp_path / "product_usage.csv").write_text(f"{swapped}\n{row}\n")
    with pytest.raises(Exception, match="header does not conform"):
        SourceTables(spark, str(tmp_path)).usage.collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(AnalysisException, match="daily_bookings.parquet"):
        SourceTables(spark, str(tmp_path))["daily_bookings"]
