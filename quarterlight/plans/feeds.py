"""Jobs for file ingestion and feed monitoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.concurrency import run_concurrently
from quarterlight.operators import feeds, signals, sketches
from quarterlight.operators.booking_lines import read_booking_lines
from quarterlight.operators.constraints import LOADED
from quarterlight.operators.frames import union_all
from quarterlight.sources.schemas import BUSINESS_DATE_COLUMNS
from quarterlight.sources.stored import append_unseen
from quarterlight.sources.tables import SourceTables
from quarterlight.sources.workspace import materialize, resolve_output_dir


def load_booking_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines from booking CSV files and quarantine the rest with a rejection reason.

    Lines are keyed by file name and line number, so reloading a file is idempotent.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    lines = materialize(read_booking_lines(SourceTables(spark, data_dir).booking_lines))
    key_cols = ["file_name", "line_no"]
    is_valid = F.col("status") == LOADED
    accepted = lines.filter(is_valid).select(*key_cols, "status", "booking.*")
    rejected = lines.filter(~is_valid).select(*key_cols, "status", "line_text")
    outputs = {
        f"{base_dir}/delivered_bookings": accepted,
        f"{base_dir}/quarantine/booking_lines": rejected,
    }
    append_tasks = (
        partial(append_unseen, df, path, key_cols) for path, df in outputs.items()
    )
    return union_all(run_concurrently(spark, append_tasks)).drop("line_text")


def account_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify accounts missing from reports because of stale feeds or region mismatches."""
    tables = SourceTables(spark, data_dir)
    return feeds.account_feed_gaps(
        tables.contracts, tables.bookings, tables.snapshots, tables.usage
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fact feed's arrival delay, which shows how long monthly totals may change."""
    tables = SourceTables(spark, data_dir)
    return feeds.feed_lateness({name: tables[name] for name in BUSINESS_DATE_COLUMNS})


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: accounts with a disproportionate share of a feed's rows."""
    tables = SourceTables(spark, data_dir)
    monitored_feeds = {
        "daily_bookings": tables.bookings,
        "opportunity_snapshots": tables.snapshots,
        "signal_envelopes": signals.dated_signals(tables.signal_envelopes),
    }
    return sketches.heavy_accounts(monitored_feeds, share)
