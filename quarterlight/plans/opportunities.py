"""Jobs that process opportunity snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.operators import opportunities, outcomes, sketches
from quarterlight.operators.periods import latest_quarter_start
from quarterlight.sources.schemas import OPPORTUNITY_SNAPSHOTS_SCHEMA
from quarterlight.sources.stored import DatePartitionedTable, overwrite_table
from quarterlight.sources.tables import SourceTables
from quarterlight.sources.workspace import resolve_output_dir


def merge_snapshot_load(batch: DataFrame, output_dir: str) -> DataFrame:
    """Upsert a batch into the snapshot table, rewriting only the affected date partitions."""
    path = f"{output_dir}/settled_snapshots"
    table = DatePartitionedTable(
        batch.sparkSession, path, OPPORTUNITY_SNAPSHOTS_SCHEMA, "snapshot_date"
    )
    table.merge(batch, opportunities.settle_restatements)
    return table.read()


def merge_opportunity_restatements(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a deduplicated table with the latest record per snapshot date and opportunity.

    Rows loaded before the latest quarter are backfilled first, then the rest are upserted.
    """
    snapshots = SourceTables(spark, data_dir).snapshots
    output_path = resolve_output_dir(spark, output_dir)
    is_backfill = F.col("loaded_at").cast("date") < latest_quarter_start(
        snapshots, "snapshot_date"
    )
    merge_snapshot_load(snapshots.filter(is_backfill), output_path)
    return merge_snapshot_load(snapshots.filter(~is_backfill), output_path)


def classify_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sellers' stage and slippage labels with those derived from commit probability."""
    return opportunities.classify_opportunities(SourceTables(spark, data_dir).snapshots)


def close_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each region's open pipeline by close date, showing overdue and high-slippage value."""
    return opportunities.close_calendar(SourceTables(spark, data_dir).snapshots)


def account_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the account concentration of open pipeline per region and snapshot."""
    return opportunities.account_concentration(SourceTables(spark, data_dir).snapshots)


def opportunity_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each region's open pipeline between consecutive snapshots."""
    return opportunities.opportunity_waterfall(SourceTables(spark, data_dir).snapshots)


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stage transition rates per region, including unchanged stages and pipeline exits."""
    return opportunities.stage_transitions(SourceTables(spark, data_dir).snapshots)


def close_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals whose close date has slipped, with the number and length of the delays."""
    return opportunities.close_date_slippage(SourceTables(spark, data_dir).snapshots)


def stalled_opportunities(
    spark: SparkSession, data_dir: str, *, min_days: int = 90
) -> DataFrame:
    """Return open deals that have not changed stage for at least ``min_days`` days."""
    return opportunities.stalled_opportunities(
        SourceTables(spark, data_dir).snapshots, min_days
    )


def deal_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate and sales cycle length per region and close quarter."""
    tables = SourceTables(spark, data_dir)
    return outcomes.deal_win_rates(tables.snapshots, tables.opportunity_outcomes)


def approx_open_opportunities(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct deals and accounts per region and period from stored monthly sketches."""
    monthly_sketches = sketches.monthly_sketches(
        SourceTables(spark, data_dir).snapshots
    )
    stored_sketches = overwrite_table(
        monthly_sketches, f"{resolve_output_dir(spark, output_dir)}/monthly_sketches"
    )
    return sketches.distinct_counts_by_period(stored_sketches)


def approx_deal_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deal size quantiles per snapshot, region and stage."""
    return sketches.deal_size_quantiles(SourceTables(spark, data_dir).snapshots)
