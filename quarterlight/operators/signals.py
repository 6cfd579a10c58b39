"""Inbound booking and usage events: validation, receipts and booking feed reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.dates import utc_now_iso
from quarterlight.functions.numbers import (
    ColumnOrName,
    as_double,
    cast_decimals_to_double,
    coalesce_zero,
    round_binary,
    total,
)
from quarterlight.functions.text import (
    finite_number,
    first_matching_label,
    iso_date,
    strip,
)
from quarterlight.operators.envelopes import parse_envelopes, explode_items
from quarterlight.operators.frames import union_all
from quarterlight.operators.skew import salted_left_join
from quarterlight.sources.workspace import materialize

# Target warehouse table for each accepted event type.
BOOKINGS_TABLE = "fact_daily_bookings"
USAGE_TABLE = "fact_product_usage"
TARGET_TABLES = {"booking": BOOKINGS_TABLE, "usage": USAGE_TABLE}

ACCEPTED = "accepted"
STATUSES = (ACCEPTED, "bad_value", "bad_type", "no_account", "no_date")

# Decimal type for exact sums of event values. Values that overflow it are summed as doubles.
AMOUNT_TYPE = "decimal(28,2)"

_EVENT_FIELDS = ("event_type", "account_id", "event_date", "value")


def _open(envelopes: DataFrame) -> DataFrame:
    return parse_envelopes(envelopes, "records", _EVENT_FIELDS)


def _clean_event(item: Column) -> Column:
    """Trim whitespace from the event's fields and fill missing ones with defaults."""
    return F.struct(
        *(
            F.coalesce(strip(item[name]), F.lit("0" if name == "value" else "")).alias(
                name
            )
            for name in _EVENT_FIELDS
        )
    )


def _status(event: Column) -> Column:
    return first_matching_label(
        (finite_number(event["value"]).isNull(), "bad_value"),
        (~event["event_type"].isin(*TARGET_TABLES), "bad_type"),
        (event["account_id"] == "", "no_account"),
        (event["event_date"] == "", "no_date"),
        otherwise=ACCEPTED,
    )


def validate_records(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes into one row per record, with the cleaned ``event`` and its ``status``."""
    # Spark would inline a projected expression into every filter that uses it. Exploding a
    # single-element array ensures that each record is cleaned only once.
    return (
        explode_items(_open(envelopes), "record_no")
        .withColumn("event", F.explode(F.array(_clean_event(F.col("item")))))
        .select(
            "envelope_id", "record_no", "event", _status(F.col("event")).alias("status")
        )
    )


def status_counts() -> list[Column]:
    """Return aggregate expressions that count accepted and rejected records."""
    is_accepted = F.col("status") == ACCEPTED
    return [
        F.count(F.when(is_accepted, 1)).alias("accepted"),
        F.count(F.when(~is_accepted, 1)).alias("rejected"),
    ]


def accepted_signals(validated: DataFrame) -> DataFrame:
    """Return accepted records with their target table and their value rounded to cents."""
    event = F.col("event")
    routes = [
        (event["event_type"] == event_type, table)
        for event_type, table in TARGET_TABLES.items()
    ]
    return validated.filter(F.col("status") == ACCEPTED).select(
        "envelope_id",
        "record_no",
        first_matching_label(*routes).alias("target_table"),
        "event.account_id",
        "event.event_date",
        round_binary(event["value"].try_cast("double"), 2).alias("value"),
        utc_now_iso().alias("ingested_at"),
    )


def dated_signals(envelopes: DataFrame) -> DataFrame:
    """Return accepted signals with a parsed ``day`` (null for non-ISO dates) and a split value.

    A value goes in the decimal ``amount`` column, or in ``outsized`` if it overflows. The columns
    are summed separately so that huge values cause no precision loss in the decimal sum;
    ``combine_value_parts`` adds the two sums at the end.
    """
    amount = F.col("value").try_cast(AMOUNT_TYPE)
    overflow = F.when(amount.isNull(), F.col("value"))
    return accepted_signals(validate_records(envelopes)).withColumns(
        {"day": iso_date("event_date"), "amount": amount, "outsized": overflow}
    )


def combine_value_parts(amount: ColumnOrName, overflow: ColumnOrName) -> Column:
    """Add the decimal and overflow sums of event values as a double, treating nulls as 0."""
    return as_double(coalesce_zero(amount)) + coalesce_zero(overflow)


def booking_signals(envelopes: DataFrame) -> DataFrame:
    """Filter ``dated_signals`` to bookings. Redelivered records appear as exact duplicates."""
    bookings = dated_signals(envelopes).filter(F.col("target_table") == BOOKINGS_TABLE)
    return bookings.drop("target_table", "ingested_at")


def inspect_envelopes(envelopes: DataFrame) -> DataFrame:
    """Deduplicate envelopes and report ``deliveries``, ``record_count`` and ``rejected`` records.

    ``payload`` is kept only for unreadable envelopes, to avoid shuffling the other payloads.
    """
    records = F.transform(
        F.transform("items", _clean_event),
        lambda event, index: F.struct(
            (index + 1).alias("record_no"),
            event.alias("event"),
            _status(event).alias("status"),
        ),
    )
    deliveries = _open(envelopes).select(
        "envelope_id",
        "readable",
        F.when(~F.col("readable"), F.col("payload")).alias("payload"),
        coalesce_zero(F.array_size("items")).cast("long").alias("record_count"),
        F.filter(records, lambda record: record["status"] != ACCEPTED).alias(
            "rejected"
        ),
    )
    return deliveries.groupBy(*deliveries.columns).agg(F.count("*").alias("deliveries"))


def batch_receipts(inspected: DataFrame) -> DataFrame:
    """Count records by status for a single delivery of each inspected envelope."""

    def count_rejected(status: str) -> Column:
        matching = F.filter(
            "rejected.status", lambda record_status: record_status == status
        )
        return coalesce_zero(F.array_size(matching)).cast("long").alias(status)

    return inspected.select(
        "envelope_id",
        "deliveries",
        "readable",
        "record_count",
        (F.col("record_count") - coalesce_zero(F.array_size("rejected"))).alias(
            ACCEPTED
        ),
        *(count_rejected(status) for status in STATUSES if status != ACCEPTED),
    )


def quarantined_records(inspected: DataFrame) -> DataFrame:
    """Return rejected records (as JSON) and unreadable payloads (as record 0) with a ``reason``."""
    rejected_records = inspected.select("envelope_id", F.inline("rejected")).select(
        "envelope_id",
        "record_no",
        F.col("status").alias("reason"),
        F.to_json("event").alias("content"),
    )
    unreadable_payloads = inspected.filter(~F.col("readable")).select(
        "envelope_id",
        F.lit(0).alias("record_no"),
        F.lit("unreadable").alias("reason"),
        F.col("payload").alias("content"),
    )
    return rejected_records.unionByName(unreadable_payloads)


def reconcile_bookings(signals: DataFrame, bookings: DataFrame) -> DataFrame:
    """Find mismatches with the booking feed per account and day, within the signals' date range."""
    signal_rows = materialize(
        signals.filter(F.col("day").isNotNull()).select(
            "account_id",
            F.col("day").alias("booking_date"),
            coalesce_zero("amount").alias("signalled"),
            "outsized",
        )
    )
    min_date = signal_rows.select(F.min("booking_date")).scalar()
    max_date = signal_rows.select(F.max("booking_date")).scalar()
    feed_rows = bookings.filter(
        F.col("booking_date").between(min_date, max_date)
    ).select(
        "account_id", "booking_date", coalesce_zero("booking_amount_usd").alias("fed")
    )
    difference = combine_value_parts(
        total("signalled") - total("fed"), total("outsized")
    )
    daily = (
        union_all([signal_rows, feed_rows])
        .groupBy("account_id", "booking_date")
        .agg(
            F.count("signalled").alias("signal_count"),
            combine_value_parts(total("signalled"), total("outsized")).alias(
                "signal_usd"
            ),
            F.count("fed").alias("feed_count"),
            total("fed").alias("feed_usd"),
            difference.alias("difference_usd"),
        )
    )
    status = first_matching_label(
        (F.col("feed_count") == 0, "signal_only"),
        (F.col("signal_count") == 0, "feed_only"),
        (F.col("difference_usd") != 0, "amount_differs"),
    )
    labelled = daily.select(
        *daily.columns[:2], status.alias("status"), *daily.columns[2:]
    )
    return cast_decimals_to_double(labelled.filter(F.col("status").isNotNull()))


def validate_booking_signals(signals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add a ``refusal`` column: ``bad_date``, ``unknown_account``, or null for valid signals."""
    known_accounts = contracts.select("account_id", F.lit(True).alias("known"))
    rejection_reason = first_matching_label(
        (F.col("day").isNull(), "bad_date"),
        (F.col("known").isNull(), "unknown_account"),
    )
    joined = salted_left_join(materialize(signals), known_accounts, "account_id")
    return joined.withColumn("refusal", rejection_reason).drop("known")


def aggregate_daily_ledger(
    df: DataFrame, date_col: str, value_agg: Column, origin: str
) -> DataFrame:
    """Build one ledger entry per account and day, with the row count and ``value_agg``."""
    return df.groupBy("account_id", F.col(date_col).alias("booking_date")).agg(
        as_double(value_agg).alias("bookings_usd"),
        F.count("*").alias("row_count"),
        F.lit(origin).alias("origin"),
    )
