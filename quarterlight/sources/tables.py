"""Readers for the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.sources.exports import read_csv_files
from quarterlight.sources.folders import Folder
from quarterlight.sources.schemas import (
    BUSINESS_DATE_COLUMNS,
    SOURCE_SCHEMAS,
    without_load_time,
)

# Alternative file names used for CSV extracts of these tables.
_CSV_ALIASES = {
    "opportunity_snapshots": "pipeline_snapshots",
    "product_usage": "product_usage_signals",
}


def _table_property(name: str) -> property:
    return property(lambda sources: sources[name], doc=f"The ``{name}`` table.")


class SourceTables:
    """Reads ``<table>.parquet``, falling back to ``<table>.csv``, with an explicit schema.

    Either can be a file or a directory, optionally partitioned by business date. A table's files
    are listed once, so all results computed from one ``SourceTables`` use the same input.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def parquet_path(self, name: str) -> str:
        """Return the table's Parquet path, whether or not it exists."""
        return f"{self._data_dir}/{name}.parquet"

    def _open_csv(self, name: str) -> DataFrame | None:
        for file_name in (name, _CSV_ALIASES.get(name, name)):
            path = f"{self._data_dir}/{file_name}.csv"
            if Folder(self._spark, path).exists():
                df = read_csv_files(
                    self._spark, path, without_load_time(SOURCE_SCHEMAS[name])
                )
                # Each file is read by a single task, so rebalance to parallelize downstream work.
                df = df.hint("rebalance")
                if name not in BUSINESS_DATE_COLUMNS:
                    return df
                # Extracts have no load timestamp, so default it to the business date.
                return df.withColumn(
                    "loaded_at", F.to_timestamp_ntz(BUSINESS_DATE_COLUMNS[name])
                )
        return None

    def _open(self, name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[name]
        path = self.parquet_path(name)
        df = None if Folder(self._spark, path).exists() else self._open_csv(name)
        if df is None:
            df = self._spark.read.schema(schema).parquet(path)
        # Restore the column order, because Spark moves partition columns to the end.
        return df if df.columns == schema.names else df.select(*schema.names)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    regions = _table_property("dim_region")
    contracts = _table_property("customer_contracts")
    contract_updates = _table_property("contract_updates")
    bookings = _table_property("daily_bookings")
    snapshots = _table_property("opportunity_snapshots")
    usage = _table_property("product_usage")
    signal_envelopes = _table_property("signal_envelopes")
    alert_envelopes = _table_property("alert_envelopes")
    booking_lines = _table_property("booking_csv_lines")
    renewal_outcomes = _table_property("renewal_outcomes")
    renewal_decisions = _table_property("renewal_decisions")
    opportunity_outcomes = _table_property("opportunity_outcomes")
