"""Jobs that build, load, audit and query the warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.concurrency import run_concurrently
from quarterlight.functions.dates import quarter_start
from quarterlight.operators import constraints, views
from quarterlight.operators.constraints import LOADED
from quarterlight.operators.frames import fingerprint, union_all
from quarterlight.sources.catalog import Database
from quarterlight.sources.schemas import (
    BUSINESS_DATE_COLUMNS,
    PRIMARY_KEYS,
    REGIONS_SCHEMA,
    without_load_time,
)
from quarterlight.sources.stored import OverwriteTable, overwrite_table
from quarterlight.sources.tables import SourceTables
from quarterlight.sources.workspace import materialize, resolve_output_dir

# Maps each source table to its target warehouse table.
WAREHOUSE_TABLES = {
    "customer_contracts": "dim_account",
    "daily_bookings": "fact_daily_bookings",
    "opportunity_snapshots": "fact_pipeline_snapshot",
    "product_usage": "fact_product_usage",
}


def _add_missing_regions(regions: DataFrame) -> DataFrame:
    return regions.unionByName(constraints.missing_standard_regions(regions))


def seed_regions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert any of the six standard regions missing from the stored region dimension."""
    source_regions = SourceTables(spark, data_dir).regions
    table = OverwriteTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/dim_region", REGIONS_SCHEMA
    )
    table.replace(
        _add_missing_regions(table.read() if table.exists() else source_regions)
    )
    source_codes = source_regions.select("region_code", F.lit(False).alias("inserted"))
    flagged_regions = (
        table.read()
        .join(source_codes, "region_code", "left")
        .fillna({"inserted": True})
    )
    return flagged_regions.select(*REGIONS_SCHEMA.names, "inserted")


def bootstrap_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Idempotently create and populate the warehouse tables, views and KPI row in the catalog.

    Rows are loaded without validation; use ``load_warehouse`` to enforce constraints. Returns each
    catalog object with its row count.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = Database(spark, resolve_output_dir(spark, output_dir), database)
    table_dfs = {
        "dim_region": _add_missing_regions(tables.regions),
        **{
            name: tables[source].drop("loaded_at")
            for source, name in WAREHOUSE_TABLES.items()
        },
    }
    run_concurrently(
        spark, (partial(warehouse.fill, name, df) for name, df in table_dfs.items())
    )

    view_queries = {
        "vw_regional_forecast": views.QUARTERLY_PERFORMANCE_VIEW.format(
            bookings=warehouse.qualified("fact_daily_bookings")
        ),
        "vw_pipeline_risk": views.OPPORTUNITY_ROLLUP_VIEW.format(
            snapshots=warehouse.qualified("fact_pipeline_snapshot")
        ),
    }
    for name, query in view_queries.items():
        warehouse.define_view(name, query)

    kpi_inputs = map(
        warehouse.read, ("dim_account", "fact_product_usage", "vw_pipeline_risk")
    )
    warehouse.fill("mv_exec_kpis", views.executive_kpis(*kpi_inputs))

    objects_by_kind = {
        "table": table_dfs,
        "view": view_queries,
        "materialized": ["mv_exec_kpis"],
    }
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("object_kind"),
            F.count("*").alias("row_count"),
        )
        for kind, names in objects_by_kind.items()
        for name in names
    )


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load accounts and facts, quarantining rows that violate a warehouse constraint.

    Each table has a matching ``_quarantine`` table with the rejected rows and their ``status``.
    Returns the stored row count per source table and status.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = Database(spark, resolve_output_dir(spark, output_dir), database)
    warehouse.fill("dim_region", _add_missing_regions(tables.regions))
    parent_tables = {"dim_region": warehouse.read("dim_region")}

    def load_table(source: str) -> DataFrame:
        target = WAREHOUSE_TABLES[source]
        schema = without_load_time(tables[source].schema)
        validated = constraints.validate_rows(source, tables[source], parent_tables)
        warehouse.fill_and_quarantine(
            target, schema, validated, F.col("status") == LOADED
        )
        loaded = warehouse.read(target).select(F.lit(LOADED).alias("status"))
        rejected = warehouse.read(f"{target}_quarantine").select("status")
        return loaded.union(rejected).withColumn("table_name", F.lit(source))

    account_statuses = load_table("customer_contracts")
    parent_tables["customer_contracts"] = warehouse.read("dim_account")
    fact_statuses = run_concurrently(
        spark, (partial(load_table, source) for source in BUSINESS_DATE_COLUMNS)
    )
    statuses = union_all([account_statuses, *fact_statuses])
    return statuses.groupBy("table_name", "status").agg(F.count("*").alias("row_count"))


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source table violations of each of the warehouse's 46 integrity constraints."""
    tables = SourceTables(spark, data_dir)
    return constraints.audit_constraints({name: tables[name] for name in PRIMARY_KEYS})


def quarterly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attainment per region and quarter over the full history, latest quarter first."""
    performance = views.quarterly_performance(SourceTables(spark, data_dir).bookings)
    return performance.orderBy(F.desc("quarter_start"), "region_code")


def refresh_quarterly_performance(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh quarterly totals and flag those restated by loads since the current quarter began.

    Totals as of the quarter start are stored as a baseline, which is rewritten only when a new
    quarter begins or rows loaded before the cutoff are added or corrected. Each refresh adds all
    later loads to the baseline, so reruns never miss or double-count a row.
    """
    bookings = SourceTables(spark, data_dir).bookings
    output_root = resolve_output_dir(spark, output_dir)
    (cutoff,) = bookings.agg(quarter_start(F.max("booking_date"))).first()
    is_before_cutoff = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    baseline_increment = views.quarterly_increment(bookings.filter(is_before_cutoff))

    baseline_totals = materialize(views.merge_quarterly_totals(baseline_increment))
    baseline_table = OverwriteTable(
        spark, f"{output_root}/quarterly_figures_at_cut", baseline_totals.schema
    )
    baseline_table.replace(
        baseline_totals, label=f"{cutoff}-{fingerprint(baseline_totals)}"
    )
    increment = views.quarterly_increment(bookings.filter(~is_before_cutoff))
    refreshed = views.merge_quarterly_totals(
        baseline_table.read().unionByName(increment)
    )
    return views.report_quarterly_totals(
        overwrite_table(refreshed, f"{output_root}/quarterly_figures")
    )


def account_opportunity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pipeline, commit probability and slippage by region and account over all snapshots."""
    return views.account_opportunity_rollup(SourceTables(spark, data_dir).snapshots)


def high_slippage_accounts(
    spark: SparkSession, data_dir: str, *, limit: int = 25, by_severity: bool = False
) -> DataFrame:
    """Return the top accounts by weighted pipeline with high slippage risk in the rollup."""
    rollup = account_opportunity_rollup(spark, data_dir)
    return views.high_slippage_accounts(rollup, limit, by_severity)


def executive_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh the stored row of executive KPIs."""
    tables = SourceTables(spark, data_dir)
    rollup = views.account_opportunity_rollup(tables.snapshots)
    kpis = views.executive_kpis(tables.contracts, tables.usage, rollup, as_of)
    return overwrite_table(
        kpis, f"{resolve_output_dir(spark, output_dir)}/executive_kpis"
    )
