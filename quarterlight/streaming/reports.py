"""Streaming jobs that incrementally update reports from the fact feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterlight.functions.dates import quarter_start
from quarterlight.functions.numbers import cast_decimals_to_double
from quarterlight.operators.forecast import regional_forecast
from quarterlight.operators.frames import sum_by_key, greatest_per_key, union_all
from quarterlight.operators.renewals import renewal_near, unhealthy
from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.sources.published import REGION_SCHEMA
from quarterlight.sources.stored import MergeOnReadTable, OverwriteTable
from quarterlight.streaming.jobs import MergingJob

# Column order matters: it sets the sort precedence for selecting an account's latest reading.
_HEALTH_SCHEMA = """
    account_id string, usage_date date, loaded_at timestamp_ntz, active_users int,
    weekly_sessions int, support_tickets int, satisfaction_score decimal(5,2), at_risk boolean
"""


class RegionalForecast(MergingJob):
    """Publishes the regional forecast after each batch of bookings and opportunity snapshots.

    The streaming state holds one row of exact sums per region and quarter or snapshot date.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ):
        super().__init__(spark, folder)
        self._policy = policy
        self._forecast = OverwriteTable(
            spark, f"{folder}/forecast", StructType.fromDDL(REGION_SCHEMA)
        )

    def changes(self, bookings: DataFrame, snapshots: DataFrame) -> DataFrame:
        booking_amounts = bookings.select(
            "region_code",
            quarter_start("booking_date").alias("booking_date"),
            "booking_amount_usd",
            "target_amount_usd",
        )
        pipeline_amounts = snapshots.select(
            "region_code", "snapshot_date", "weighted_pipeline_usd"
        )
        return sum_by_key(
            union_all([booking_amounts, pipeline_amounts]),
            ["region_code", "booking_date", "snapshot_date"],
        )

    def merge(self, changes: DataFrame, label: str) -> None:
        # Each row has only its own feed's date set, so each period filter selects the right feed.
        self._forecast.replace(regional_forecast(changes, changes, self._policy), label)

    def result(self) -> DataFrame:
        return self._forecast.read()


class AccountHealth(MergingJob):
    """Maintains each account's latest usage reading and its renewal risk flag."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        contracts: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(spark, folder)
        self._renewals = contracts.select("account_id", "renewal_date")
        self._policy = policy
        self._schema = StructType.fromDDL(_HEALTH_SCHEMA)
        self._health = MergeOnReadTable(spark, f"{folder}/health", _HEALTH_SCHEMA)

    def changes(self, usage: DataFrame) -> DataFrame:
        return usage

    def _newest(self, readings: DataFrame) -> DataFrame:
        order_columns = [
            name for name in self._schema.names[1:] if name in readings.columns
        ]
        return greatest_per_key(readings, ["account_id"], order_columns)

    def merge(self, changes: DataFrame, label: str) -> None:
        flagged_readings = (
            self._newest(changes)
            .join(self._renewals, "account_id", "left")
            .withColumn("at_risk", unhealthy(self._policy) | renewal_near(self._policy))
            .drop("renewal_date")
        )
        existing = self._health.read(changes.select("account_id"))
        self._health.revise(
            existing, self._newest(existing.unionByName(flagged_readings)), label
        )

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self._health.read().drop("loaded_at"))
