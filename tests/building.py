"""Builders for small test source tables. All accounts, amounts and messages are synthetic."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quarterlight.sources.schemas import SOURCE_SCHEMAS


def contract(account="A", region="NA", value=100_000, renewal="2027-06-01", **other):
    return {
        "account_id": account,
        "account_name": f"{account} Ltd",
        "region_code": region,
        "segment": "enterprise",
        "product_family": "kit",
        "contract_value_usd": value,
        "renewal_date": renewal,
        **other,
    }


def update(update_id, effective_at, account="A", **contract_fields):
    return {
        "update_id": update_id,
        "effective_at": effective_at,
        **contract(account, **contract_fields),
    }


def booking(
    day="2026-02-10", account="A", amount=100, target=200, region="NA", **other
):
    return {
        "booking_date": day,
        "region_code": region,
        "account_id": account,
        "product_family": "kit",
        "booking_amount_usd": amount,
        "target_amount_usd": target,
        "discount_pct": 0.1,
        "channel": "direct",
        "loaded_at": f"{day} 23:00",
        **other,
    }


def deal(
    day="2026-03-25",
    name="O",
    account="A",
    value=1000,
    odds=0.5,
    slippage="low",
    **other,
):
    return {
        "snapshot_date": day,
        "opportunity_id": name,
        "account_id": account,
        "region_code": "NA",
        "stage_name": "proposal",
        "weighted_pipeline_usd": value,
        "commit_probability": odds,
        "expected_close_date": "2026-05-01",
        "slippage_risk": slippage,
        "loaded_at": f"{day} 23:00",
        **other,
    }


def reading(
    day="2026-03-22", account="A", tickets=1, satisfaction=90, users=50, **other
):
    return {
        "usage_date": day,
        "account_id": account,
        "active_users": users,
        "weekly_sessions": 300,
        "support_tickets": tickets,
        "satisfaction_score": satisfaction,
        "loaded_at": f"{day} 23:00",
        **other,
    }


def decision(
    decision_id, day="2026-02-10", account="A", churned=0, value=100, due="2026-03-01"
):
    return {
        "decision_id": decision_id,
        "account_id": account,
        "decision_date": day,
        "renewal_date": due,
        "contract_value_usd": value,
        "churned": churned,
    }


def event(day="2026-02-10", account="A", value=10, kind="booking"):
    return {
        "event_type": kind,
        "account_id": account,
        "event_date": day,
        "value": value,
    }


def alert(account="A", severity="high", message="Seats fell"):
    return {"severity": severity, "account_id": account, "message": message}


def envelope(envelope_id, sent_at="2026-02-10 12:00", payload=None, **array_fields):
    """Build an envelope from a raw ``payload``, or from ``records`` or ``alerts`` as JSON."""
    payload_text = json.dumps(array_fields) if array_fields else payload
    return {"envelope_id": envelope_id, "sent_at": sent_at, "payload": payload_text}


def _cast_value(value, kind):
    if value is None:
        return None
    if pa.types.is_decimal(kind):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(kind):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(kind):
        return datetime.fromisoformat(value)
    return value


def append_rows(data_dir, table, rows):
    """Append rows to a table as a new Parquet file."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[table])
    typed_rows = [
        {field.name: _cast_value(row[field.name], field.type) for field in schema}
        for row in rows
    ]
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    # Write, then rename atomically, so a running stream never sees a partial file.
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"part-{part_index:03d}.parquet")


def write_tables(data_dir, files=1, **tables):
    """Write every source table round-robin across ``files`` files. Omitted tables are empty."""
    for table in SOURCE_SCHEMAS:
        for part_index in range(files):
            append_rows(data_dir, table, tables.get(table, [])[part_index::files])
    return str(data_dir)


def read_tables(data_dir):
    """Read all source tables as lists of rows that can be modified and written back."""
    paths = {name: f"{data_dir}/{name}.parquet" for name in SOURCE_SCHEMAS}
    return {name: pq.read_table(path).to_pylist() for name, path in paths.items()}


def collect_by_key(df, *keys):
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def columns(df, *names):
    """Collect the named columns as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.select(*names).collect()]


def assert_rows(df, *expected):
    """Assert that ``df`` has exactly these rows, in any order, rounding floats to six decimals."""

    def count_rounded_rows(rows):
        return Counter(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = count_rounded_rows(df.collect())
    expected_counts = count_rounded_rows(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {actual_counts - expected_counts}, missing: {expected_counts - actual_counts}"


# Four accounts with values at or near each threshold of the default policy.
BOUNDARY_TABLES = {
    "customer_contracts": [
        contract("A1", "NA", 500_000, "2026-07-20"),
        contract("A2", "EU", 200_000, "2026-07-21"),
        contract("A3", "AP", 50_000, "2027-01-01"),
        contract("A4", "LA", 300_000, "2026-04-01"),
    ],
    "daily_bookings": [
        booking("2025-12-31", "A1", 999, 999, "NA"),
        booking("2026-01-01", "A1", 100_000, 600_000, "NA"),
        booking("2026-03-31", "A2", 90_000, 80_000, "EU"),
        booking("2026-02-15", "A3", 10_000, 20_000, "AP"),
    ],
    "opportunity_snapshots": [
        deal("2026-02-25", "O0", "A1", 777, 0.5, "medium"),
        deal("2026-03-25", "O1", "A1", 60_000, 0.2, "high"),
        deal("2026-03-25", "O2", "A1", 40_000, 0.2, "high"),
        deal("2026-03-25", "O3", "A2", 50_000, 0.53, "medium", region_code="EU"),
        deal("2026-03-25", "O4", "A4", 25_000, 0.3, "high", region_code="LA"),
    ],
    "product_usage": [
        reading("2026-03-15", "A1", 20, 70),
        reading("2026-03-22", "A1", 0, 80),
        reading("2026-03-22", "A2", 11, 76),
        reading("2026-03-22", "A3", 12, 90),
        reading("2026-03-15", "A4", 30, 50),
    ],
}
