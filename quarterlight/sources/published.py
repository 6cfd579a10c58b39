"""Directory layout and schemas of the published reports, shared by writers and readers."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterlight.sources.exports import (
    read_csv,
    read_json,
    write_csv,
    write_json,
    write_text,
)
from quarterlight.sources.folders import VersionedOutput
from quarterlight.sources.schemas import (
    BUSINESS_DATE_COLUMNS,
    SOURCE_SCHEMAS,
    without_load_time,
)

_MANIFEST = "manifest.json"

# The exported source tables and their sort keys.
EXTRACT_SORT_KEYS = {
    "customer_contracts": (),
    "daily_bookings": ("booking_date", "account_id"),
    "opportunity_snapshots": ("snapshot_date", "opportunity_id"),
    "product_usage": ("usage_date", "account_id"),
}

SUMMARY_SCHEMA = """
    accounts_in_scope bigint, current_quarter_bookings_usd double, quarterly_target_usd double,
    attainment_pct double, weighted_pipeline_usd double, projected_renewal_risk_usd double,
    forecast_gap_usd double
"""
REGION_SCHEMA = """
    region_code string, bookings_usd double, target_usd double, weighted_pipeline_usd double,
    attainment_pct double, projected_attainment_pct double, forecast_gap_usd double
"""
SCORE_SCHEMA = """
    account_id string, region_code string, weighted_pipeline_usd double,
    avg_commit_probability double, high_risk_flags bigint, account_name string, segment string,
    product_family string, contract_value_usd double, renewal_date date, active_users double,
    support_tickets double, satisfaction_score double, risk_score double, recommended_action string
"""
ALERT_SCHEMA = """
    alert_rank int, severity string, account_id string, region_code string, message string,
    recommended_action string
"""
SCENARIOS_SCHEMA = """
    scenarios array<struct<
        scenario_name string, revenue_uplift_usd double, attainment_pct double, notes string
    >>
"""
SNAPSHOT_SCHEMA = f"""
    title string, summary struct<{SUMMARY_SCHEMA}>, regions array<struct<{REGION_SCHEMA}>>,
    pipeline_risk array<struct<{SCORE_SCHEMA}>>, alerts array<struct<{ALERT_SCHEMA}>>,
    {SCENARIOS_SCHEMA}
"""


class Publication:
    """Reads and writes a directory of ``raw`` extracts, ``curated`` results and ``dashboard`` data.

    Outputs are written inside ``run``, which commits a new ``manifest/<version>/manifest.json``.
    The manifest points to the current version of every output, so a run is published atomically.
    A ``Publication`` caches the manifest on first read, so it never mixes outputs from two runs.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = output_dir
        self._manifests = VersionedOutput(spark, f"{output_dir}/manifest")
        self._pending: dict[str, str] = {}

    @cached_property
    def current(self) -> dict[str, str]:
        """Mapping of each output to its current version, both relative to the publication root."""
        latest = self._manifests.newest()
        return json.loads((latest / _MANIFEST).read_text()) if latest else {}

    @contextmanager
    def run(self) -> Iterator[Self]:
        """Commit all writes in the block atomically; if the block fails, nothing is published."""
        try:
            yield self
            manifest = self.current | self._pending
            version = self._manifests.begin()
            (version / _MANIFEST).write_text(
                json.dumps(manifest, indent=2, sort_keys=True)
            )
            (version / "_SUCCESS").write_text("")
            self.current = manifest
        finally:
            self._pending = {}

    def unused_versions(self) -> list[str]:
        """Return the paths of non-current output versions, for a retention job between runs."""
        return [
            version.path
            for output, current_path in self.current.items()
            for version in VersionedOutput(
                self._spark, f"{self._folder}/{output}"
            ).finished()
            if version.path != f"{self._folder}/{current_path}"
        ]

    def _write(
        self, write_fn: Callable[[DataFrame, str], str], output: str, df: DataFrame
    ) -> None:
        version = write_fn(df, f"{self._folder}/{output}")
        self._pending[output] = f"{output}/{version}"

    def _read(
        self, read_fn: Callable, output: str, schema: StructType | str
    ) -> DataFrame:
        current_path = self._pending.get(output) or self.current.get(output)
        if current_path is None:
            raise FileNotFoundError(
                f"Nothing has been published to {self._folder}/{output}."
            )
        return read_fn(self._spark, self._folder, schema, version=current_path)

    def write_extract(
        self, table: str, df: DataFrame, observation: Observation | None = None
    ) -> None:
        """Publish a source table's business columns as CSV.

        For a fact table, ``observation`` records the maximum business date as ``unix_date``.
        """
        extract_df = df.drop("loaded_at")
        if sort_keys := EXTRACT_SORT_KEYS[table]:
            # Salt the sort with the partition ID so Spark can split a skewed key across tasks.
            salted_df = extract_df.withColumn("lane", F.spark_partition_id())
            extract_df = salted_df.orderBy(*sort_keys, "lane").drop("lane")
        if observation is not None:
            # Use epoch days, because Spark's date range is wider than Python's.
            max_unix_date = F.max(F.unix_date(BUSINESS_DATE_COLUMNS[table]))
            extract_df = extract_df.observe(
                observation, max_unix_date.alias("unix_date")
            )
        self._write(write_csv, f"raw/{table}", extract_df)

    def extract(self, table: str) -> DataFrame:
        """Read the published extract of a source table."""
        return self._read(
            read_csv, f"raw/{table}", without_load_time(SOURCE_SCHEMAS[table])
        )

    def write_summary(self, summary_df: DataFrame) -> None:
        """Publish the forecast summary as JSON."""
        self._write(write_json, "curated/forecast_summary", summary_df)

    def summary(self) -> DataFrame:
        """Read the published forecast summary."""
        return self._read(read_json, "curated/forecast_summary", SUMMARY_SCHEMA)

    def write_regions(self, regions_df: DataFrame) -> None:
        """Publish the regional forecast as CSV."""
        self._write(write_csv, "curated/regional_forecast", regions_df)

    def regions(self) -> DataFrame:
        """Read the published regional forecast."""
        return self._read(read_csv, "curated/regional_forecast", REGION_SCHEMA)

    def write_scores(self, scores_df: DataFrame) -> None:
        """Publish the account risk scores as CSV."""
        self._write(write_csv, "curated/account_risk_scores", scores_df)

    def scores(self) -> DataFrame:
        """Read the published account risk scores."""
        return self._read(read_csv, "curated/account_risk_scores", SCORE_SCHEMA)

    def write_snapshot(self, snapshot_df: DataFrame) -> None:
        """Publish the nested snapshot, and a copy of that file for the dashboard."""
        self._write(write_json, "curated/dashboard_snapshot", snapshot_df)
        curated_df = self._read(
            read_json, "curated/dashboard_snapshot", SNAPSHOT_SCHEMA
        )
        self._write(write_json, "dashboard/dashboard_snapshot", curated_df)

    def snapshot(self) -> DataFrame:
        """Read the dashboard's copy of the nested snapshot."""
        return self._read(read_json, "dashboard/dashboard_snapshot", SNAPSHOT_SCHEMA)

    def write_scenarios(self, scenarios_df: DataFrame) -> None:
        """Publish a snapshot that has only the scenarios section."""
        self._write(write_json, "curated/scenario_snapshot", scenarios_df)

    def scenarios(self) -> DataFrame:
        """Read the published scenario snapshot."""
        return self._read(read_json, "curated/scenario_snapshot", SCENARIOS_SCHEMA)

    def write_brief(self, brief_df: DataFrame) -> None:
        """Publish the executive brief as text."""
        self._write(write_text, "curated/executive_brief", brief_df)
