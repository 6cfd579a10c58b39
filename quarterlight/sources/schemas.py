"""Explicit schemas for the source tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
UTC_TIME = TimestampNTZType()
MONEY = DecimalType(14, 2)
FRACTION = DecimalType(6, 3)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def without_load_time(schema: StructType) -> StructType:
    """Return the schema with only its business columns, dropping ``loaded_at``."""
    return StructType([field for field in schema if field.name != "loaded_at"])


REGIONS_SCHEMA = _schema(
    region_id=LONG, region_code=TEXT, region_name=TEXT, planning_group=TEXT
)

# Account attributes defined by a contract; every amendment restates all of them.
CONTRACT_TERM_FIELDS = {
    "account_name": TEXT,
    "region_code": TEXT,
    "segment": TEXT,
    "product_family": TEXT,
    "contract_value_usd": MONEY,
    "renewal_date": DATE,
}

CONTRACTS_SCHEMA = _schema(account_id=TEXT, **CONTRACT_TERM_FIELDS)

CONTRACT_UPDATES_SCHEMA = _schema(
    update_id=LONG, account_id=TEXT, effective_at=UTC_TIME, **CONTRACT_TERM_FIELDS
)

BOOKINGS_SCHEMA = _schema(
    booking_date=DATE,
    region_code=TEXT,
    account_id=TEXT,
    product_family=TEXT,
    booking_amount_usd=MONEY,
    target_amount_usd=MONEY,
    discount_pct=FRACTION,
    channel=TEXT,
    loaded_at=UTC_TIME,
)

OPPORTUNITY_SNAPSHOTS_SCHEMA = _schema(
    snapshot_date=DATE,
    opportunity_id=TEXT,
    account_id=TEXT,
    region_code=TEXT,
    stage_name=TEXT,
    weighted_pipeline_usd=MONEY,
    commit_probability=FRACTION,
    expected_close_date=DATE,
    slippage_risk=TEXT,
    loaded_at=UTC_TIME,
)

USAGE_SCHEMA = _schema(
    usage_date=DATE,
    account_id=TEXT,
    active_users=INT,
    weekly_sessions=INT,
    support_tickets=INT,
    satisfaction_score=DecimalType(5, 2),
    loaded_at=UTC_TIME,
)

ENVELOPES_SCHEMA = _schema(envelope_id=LONG, sent_at=UTC_TIME, payload=TEXT)

FILE_LINES_SCHEMA = _schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

RENEWAL_OUTCOMES_SCHEMA = _schema(account_id=TEXT, decision_date=DATE, churned=INT)

RENEWAL_DECISIONS_SCHEMA = _schema(
    decision_id=LONG,
    account_id=TEXT,
    decision_date=DATE,
    renewal_date=DATE,
    contract_value_usd=MONEY,
    churned=INT,
)

OPPORTUNITY_OUTCOMES_SCHEMA = _schema(opportunity_id=TEXT, closed_date=DATE, won=INT)

SOURCE_SCHEMAS = {
    "dim_region": REGIONS_SCHEMA,
    "customer_contracts": CONTRACTS_SCHEMA,
    "contract_updates": CONTRACT_UPDATES_SCHEMA,
    "daily_bookings": BOOKINGS_SCHEMA,
    "opportunity_snapshots": OPPORTUNITY_SNAPSHOTS_SCHEMA,
    "product_usage": USAGE_SCHEMA,
    "signal_envelopes": ENVELOPES_SCHEMA,
    "alert_envelopes": ENVELOPES_SCHEMA,
    "booking_csv_lines": FILE_LINES_SCHEMA,
    "renewal_outcomes": RENEWAL_OUTCOMES_SCHEMA,
    "renewal_decisions": RENEWAL_DECISIONS_SCHEMA,
    "opportunity_outcomes": OPPORTUNITY_OUTCOMES_SCHEMA,
}

# Intended primary keys. Uniqueness is only guaranteed for the two dimension tables.
PRIMARY_KEYS = {
    "dim_region": ("region_id",),
    "customer_contracts": ("account_id",),
    "daily_bookings": ("booking_date", "account_id", "product_family"),
    "opportunity_snapshots": ("snapshot_date", "opportunity_id"),
    "product_usage": ("usage_date", "account_id"),
}

# The business date column of each fact table.
BUSINESS_DATE_COLUMNS = {
    "daily_bookings": "booking_date",
    "opportunity_snapshots": "snapshot_date",
    "product_usage": "usage_date",
}

# The measure column summed for each table's control total.
MAIN_MEASURE_COLUMNS = {
    "customer_contracts": "contract_value_usd",
    "daily_bookings": "booking_amount_usd",
    "opportunity_snapshots": "weighted_pipeline_usd",
    "product_usage": "active_users",
}
