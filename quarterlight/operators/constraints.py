"""Audit and enforce the warehouse's integrity constraints, since Parquet enforces none."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.literals import struct_array_literal
from quarterlight.functions.numbers import coalesce_zero, total
from quarterlight.functions.text import first_matching_label
from quarterlight.operators.frames import sum_by_key, union_all
from quarterlight.operators.skew import find_hot_keys, salted_left_join, salt
from quarterlight.sources.schemas import PRIMARY_KEYS

LOADED = "loaded"

UNIQUE_KEYS = {"dim_region": ("region_code",)}


class ForeignKey(NamedTuple):
    """A column whose values must exist in ``parent``. Violating rows get the ``refusal`` status."""

    column: str
    parent: str
    refusal: str


_REGION_FK = ForeignKey("region_code", "dim_region", "unknown_region")
_ACCOUNT_FK = ForeignKey("account_id", "customer_contracts", "unknown_account")

FOREIGN_KEYS = {
    "dim_region": (),
    "customer_contracts": (_REGION_FK,),
    "daily_bookings": (_REGION_FK, _ACCOUNT_FK),
    "opportunity_snapshots": (_REGION_FK, _ACCOUNT_FK),
    "product_usage": (_ACCOUNT_FK,),
}


class Region(NamedTuple):
    """A sales region that has not been assigned an id yet."""

    region_code: str
    region_name: str
    planning_group: str


# Seed regions for every warehouse, in id assignment order.
STANDARD_REGIONS = (
    Region("NA", "North America", "AMER"),
    Region("EU", "Europe", "EMEA"),
    Region("AP", "Asia Pacific", "APAC"),
    Region("LA", "Latin America", "LATAM"),
    Region("ME", "Middle East", "EMEA"),
    Region("AF", "Africa", "EMEA"),
)


def missing_standard_regions(regions: DataFrame) -> DataFrame:
    """Return the standard regions missing from ``regions``, with ids following its maximum id."""
    code = F.col("region_code")
    is_standard = code.isin([region.region_code for region in STANDARD_REGIONS])
    missing = F.filter(
        struct_array_literal(STANDARD_REGIONS),
        lambda region: ~F.array_contains("present", region["region_code"]),
    )
    return (
        regions.agg(
            coalesce_zero(F.max("region_id")).alias("last_id"),
            F.collect_set(F.when(is_standard, code)).alias("present"),
        )
        .select("last_id", F.posexplode(missing).alias("position", "region"))
        .select(
            (F.col("last_id") + F.col("position") + 1).alias("region_id"), "region.*"
        )
    )


def _finding(
    table: str, constraint_type: str, column_names: str, violations: Column
) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(constraint_type).alias("constraint_type"),
        F.lit(column_names).alias("column_names"),
        violations.alias("violations"),
    )


def _audit_table(table: str, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Audit one table, returning single-row DataFrames that each hold a ``findings`` array."""
    df = tables[table]

    def aggregate_findings(counts_df: DataFrame, *check_exprs: Column) -> DataFrame:
        return counts_df.agg(F.array(*check_exprs).alias("findings"))

    required_cols = [name for name in df.columns if name != "loaded_at"]
    # Group by all foreign keys and compute the counts for the null checks in the same pass.
    counts = df.groupBy(*(fk.column for fk in FOREIGN_KEYS[table])).agg(
        F.count("*").alias("rows"),
        *(F.count(name).alias(f"with_{name}") for name in required_cols),
    )
    checks = [
        _finding(table, "not_null", name, total(F.col("rows") - F.col(f"with_{name}")))
        for name in required_cols
    ]
    # Join accounts first, so that only one row per region remains for the region join.
    for column, parent, reason in reversed(FOREIGN_KEYS[table]):
        parent_keys = tables[parent].select(column, F.lit(0).alias(reason)).distinct()
        joined = counts.join(parent_keys, column, "left").withColumn(
            reason, F.coalesce(reason, "rows")
        )
        pending_keys = [
            fk.column for fk in FOREIGN_KEYS[table] if fk.refusal not in joined.columns
        ]
        counts = sum_by_key(joined.drop(column), pending_keys)
        checks.append(_finding(table, "foreign_key", column, total(reason)))
    audits = [aggregate_findings(counts, *checks)]
    for key_type, keys in (("primary_key", PRIMARY_KEYS), ("unique", UNIQUE_KEYS)):
        if table in keys:
            key_check = _finding(
                table, key_type, ",".join(keys[table]), total(F.col("count") - 1)
            )
            audits.append(
                aggregate_findings(df.groupBy(*keys[table]).count(), key_check)
            )
    return audits


def audit_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's not-null, primary key, unique and foreign key constraint violations."""
    audits = union_all(
        audit for table in tables for audit in _audit_table(table, tables)
    )
    return audits.select(F.inline("findings"))


def _reject_duplicates(
    df: DataFrame, keys: list[str], tiebreakers: list[str]
) -> DataFrame:
    """Mark all but the earliest valid row per key as duplicates, preserving existing rejections."""
    is_rejected = F.col("status").isNotNull()
    row_num = F.row_number().over(
        Window.partitionBy(*keys).orderBy(is_rejected, "loaded_at", *tiebreakers)
    )
    return df.withColumn(
        "status", F.coalesce("status", F.when(row_num > 1, "duplicate_key"))
    )


def validate_rows(
    table: str, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``status`` to each source row: the first constraint it violates, or ``loaded``.

    ``parents`` holds the loaded rows of the tables referenced by the table's foreign keys.
    """
    validated = df
    violations = [(F.greatest(*(F.isnull(name) for name in df.columns)), "null_value")]
    for column, parent, reason in FOREIGN_KEYS[table]:
        parent_keys = parents[parent].select(column, F.lit(True).alias(f"in_{parent}"))
        validated = salted_left_join(validated, parent_keys, column, sized_by=df)
        violations.append((F.isnull(f"in_{parent}"), reason))
    validated = validated.select(
        *df.columns, first_matching_label(*violations).alias("status")
    )

    if "loaded_at" in df.columns:
        dedup_keys = list(PRIMARY_KEYS[table])
        is_hot = find_hot_keys(df, dedup_keys)
        if is_hot is not None:
            # To limit skew, deduplicate hot keys within salt buckets first, then across buckets.
            salted = validated.withColumn("heat", salt(df, is_hot))
            dedup_keys.append("heat")
            validated = _reject_duplicates(salted, dedup_keys, df.columns).withColumn(
                "heat", F.when(F.isnull("status"), 0).otherwise(F.col("heat"))
            )
        validated = _reject_duplicates(validated, dedup_keys, df.columns)
    return validated.select(
        *df.columns, F.coalesce("status", F.lit(LOADED)).alias("status")
    )
