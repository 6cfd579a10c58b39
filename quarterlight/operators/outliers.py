"""Per-account booking outlier detection using the exact median absolute deviation (MAD).

Amounts are converted to cents because doubles represent whole cents exactly, as well as the half
and quarter cents that the medians can produce.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.numbers import as_double, safe_divide
from quarterlight.operators.ordering import running_sums
from quarterlight.operators.skew import apply_by_group_size, salted_left_join
from quarterlight.sources.workspace import materialize


def _deviation_from_median() -> Column:
    return F.col("cents") - F.col("median")


def _add_median_stats_by_window(rows: DataFrame) -> DataFrame:
    """Add each account's row count (``size``), ``median`` and MAD (``spread``) using a window."""
    account_window = Window.partitionBy("account_id")
    with_median = rows.withColumns(
        {
            "size": F.count("*").over(account_window),
            "median": F.median("cents").over(account_window),
        }
    )
    return with_median.withColumn(
        "spread", F.median(F.abs(_deviation_from_median())).over(account_window)
    )


def _weighted_medians(
    histogram: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Compute the median of ``value`` from each account's histogram, keeping account-level columns."""
    midpoint_offset = 2 * F.col("reached") - F.col("size")
    lower = F.min(F.when(midpoint_offset >= 0, value))
    upper = F.min(F.when(midpoint_offset > 0, value))
    return (
        running_sums(histogram, ["account_id"], [value, "cents"], reached=F.col("rows"))
        .groupBy(*histogram.drop("cents", "rows").columns)
        .agg(((lower + upper) / 2).alias(output_col))
    )


def _add_median_stats_by_ranking(rows: DataFrame) -> DataFrame:
    """Add ``size``, ``median`` and ``spread`` by ranking each account's distinct amounts across tasks."""
    histogram = materialize(
        rows.groupBy("account_id", "cents").agg(F.count("*").alias("rows"))
    )
    stats = histogram.groupBy("account_id").agg(F.sum("rows").alias("size"))
    for name, value in (
        ("median", F.col("cents")),
        ("spread", F.abs(_deviation_from_median())),
    ):
        stats = _weighted_medians(
            salted_left_join(histogram, stats, "account_id"), value, name
        )
    return salted_left_join(rows, stats, "account_id")


def booking_outliers(
    bookings: DataFrame, min_rows: int = 8, mad_threshold: float = 6
) -> DataFrame:
    """Return bookings more than ``mad_threshold`` MADs from their account's median.

    Accounts with fewer than ``min_rows`` non-null amounts, or with a MAD of zero, are excluded.
    """
    amounts = bookings.filter(F.col("booking_amount_usd").isNotNull()).select(
        "account_id",
        "booking_date",
        "product_family",
        F.rint(as_double("booking_amount_usd") * 100).alias("cents"),
    )
    with_stats = apply_by_group_size(
        amounts,
        ["account_id"],
        _add_median_stats_by_window,
        _add_median_stats_by_ranking,
    )
    deviation = _deviation_from_median()
    mad = F.col("spread")
    has_baseline = (F.col("size") >= min_rows) & (mad > 0)
    return with_stats.filter(
        has_baseline & (F.abs(deviation) > mad * mad_threshold)
    ).select(
        "account_id",
        "booking_date",
        "product_family",
        (F.col("cents") / 100).alias("booking_amount_usd"),
        (F.col("median") / 100).alias("median_usd"),
        (mad / 100).alias("deviation_usd"),
        safe_divide(deviation, mad).alias("outlier_score"),
    )
