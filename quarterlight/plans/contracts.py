"""Jobs that apply contract amendments."""

from pyspark.sql import DataFrame, SparkSession

from quarterlight.operators import contracts
from quarterlight.operators.frames import union_all
from quarterlight.sources.schemas import CONTRACT_UPDATES_SCHEMA
from quarterlight.sources.stored import OverwriteTable, overwrite_table
from quarterlight.sources.tables import SourceTables
from quarterlight.sources.workspace import resolve_output_dir


def upsert_contract_updates(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert amendments into the accounts table and return each account with its change type.

    Each row stores its amendment's timestamp and ID, so late-arriving or duplicate amendments
    cannot overwrite a newer version.
    """
    tables = SourceTables(spark, data_dir)
    accounts = OverwriteTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/accounts",
        CONTRACT_UPDATES_SCHEMA,
    )
    applied_updates = accounts.read().filter("update_id IS NOT NULL")
    versions = union_all(
        [
            contracts.as_versions(tables.contracts),
            applied_updates,
            tables.contract_updates,
        ]
    )
    accounts.replace(contracts.newest_versions(versions))
    return contracts.describe_changes(accounts.read(), tables.contracts)


def contract_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every contract version with its validity period (SCD Type 2)."""
    tables = SourceTables(spark, data_dir)
    history = contracts.contract_history(tables.contracts, tables.contract_updates)
    return overwrite_table(
        history, f"{resolve_output_dir(spark, output_dir)}/contract_history"
    )


def bookings_by_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly attainment by account segment and region as of the booking date."""
    tables = SourceTables(spark, data_dir)
    return contracts.bookings_by_segment_as_of(
        tables.contracts, tables.contract_updates, tables.bookings
    )


def contract_value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's quarterly contract value change into gains, losses and transfers."""
    tables = SourceTables(spark, data_dir)
    return contracts.contract_value_bridge(tables.contracts, tables.contract_updates)
