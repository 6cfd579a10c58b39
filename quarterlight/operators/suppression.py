"""Alert suppression: notify at most once per cooldown period for each account and severity.

Whether an alert is notified depends on the previous notification. For regular keys, alerts are
scanned sequentially. For hot keys, each timestamp instead points to the first one after its
cooldown, and the chain from the earliest is resolved by pointer jumping (Wyllie, 1979), which
takes O(log n) joins for a chain of length n.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import coalesce_false
from quarterlight.operators.frames import never_broadcast
from quarterlight.operators.ordering import running_sums
from quarterlight.operators.skew import apply_by_group_size, salted_left_join
from quarterlight.sources.workspace import Scratch, materialize

SUPPRESSION_KEY = ("account_id", "severity")
_NODE_KEY = [*SUPPRESSION_KEY, "place"]


def _group_by_timestamp(alerts: DataFrame) -> DataFrame:
    """Return the ``first`` alert and the alert count per suppression key and timestamp."""
    return alerts.groupBy(*SUPPRESSION_KEY, "sent_at").agg(
        F.min(F.struct("envelope_id", "alert_no")).alias("first"),
        F.count("*").alias("alerts"),
    )


def _suppress_sequentially(alert_groups: DataFrame, cooldown: Column) -> DataFrame:
    """Return the notified timestamps, each with the ``alerts`` count for its cooldown period."""
    groups = F.col("moments")
    start_indices = F.col("starts")

    def append_if_due(acc: Column, index: Column) -> Column:
        is_due = (
            groups[index]["sent_at"]
            >= groups[F.element_at(acc, -1)]["sent_at"] + cooldown
        )
        return F.when(is_due, F.concat(acc, F.array(index))).otherwise(acc)

    def with_alert_count(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(start_indices, index + 1), F.size(groups))
        counts = F.slice(groups, start + 1, end - start)["alerts"]
        alert_count = F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc + x)
        return groups[start].withField("alerts", alert_count)

    indices = F.sequence(F.lit(0), F.size(groups) - 1)
    return (
        alert_groups.groupBy(*SUPPRESSION_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("sent_at", "first", "alerts"))).alias(
                "moments"
            )
        )
        .withColumn("starts", F.aggregate(indices, F.lit([0]), append_if_due))
        .select(
            *SUPPRESSION_KEY, F.inline(F.transform(start_indices, with_alert_count))
        )
    )


def _add_next_pointers(alert_groups: DataFrame, cooldown: Column) -> DataFrame:
    """Link each timestamp's position (``place``) to the ``next`` position after its cooldown.

    ``alerts`` counts the alerts from ``place`` up to, but excluding, ``next``.
    """
    is_start = F.col("is_start")
    # A cooldown's end sorts before an alert at the same timestamp, so that alert is not suppressed.
    boundaries = alert_groups.withColumn(
        "is_start", F.explode(F.lit([True, False]))
    ).withColumn(
        "at", F.when(is_start, F.col("sent_at")).otherwise(F.col("sent_at") + cooldown)
    )
    running_counts = running_sums(
        boundaries,
        SUPPRESSION_KEY,
        ["at", "is_start"],
        moments_so_far=is_start.cast("int"),
        alerts_so_far=F.when(is_start, F.col("alerts")).otherwise(0),
    )
    return running_counts.groupBy(*SUPPRESSION_KEY, "sent_at", "first").agg(
        F.min("moments_so_far").alias("place"),
        (F.max("moments_so_far") + 1).alias("next"),
        (F.max("alerts") + F.max("alerts_so_far") - F.min("alerts_so_far")).alias(
            "alerts"
        ),
    )


def _double_pointers(nodes: DataFrame) -> DataFrame:
    """Propagate ``notified`` to each node's successor, then double every pointer's distance."""
    targets = nodes.groupBy(*SUPPRESSION_KEY, F.col("next").alias("place")).agg(
        F.max("notified").alias("by_notified")
    )
    candidates = (
        nodes.join(never_broadcast(targets), _NODE_KEY, "left")
        .filter(F.col("notified") | F.col("by_notified").isNotNull())
        .select(
            *_NODE_KEY,
            "next",
            (F.col("notified") | coalesce_false("by_notified")).alias("notified")
        )
    )
    successors = nodes.select(
        *SUPPRESSION_KEY, F.col("place").alias("next"), F.col("next").alias("beyond")
    )
    jumps = salted_left_join(
        candidates,
        never_broadcast(successors),
        *SUPPRESSION_KEY,
        "next",
        sized_by=nodes
    )
    return jumps.select(*_NODE_KEY, F.col("beyond").alias("next"), "notified")


def _suppress_by_pointer_jumping(
    alert_groups: DataFrame, cooldown: Column
) -> DataFrame:
    """Compute the ``_suppress_sequentially`` result without collecting a key's rows in one task."""
    linked = materialize(_add_next_pointers(alert_groups, cooldown))
    is_head = F.col("place") == 1
    with Scratch(alert_groups.sparkSession) as scratch:
        nodes = scratch.keep(
            linked.select(*_NODE_KEY, "next", is_head.alias("notified"))
        )
        while not nodes.filter(is_head & F.col("next").isNotNull()).isEmpty():
            nodes = scratch.keep(_double_pointers(nodes), instead_of=nodes)
        notified = never_broadcast(nodes.filter("notified"))
        return materialize(
            linked.join(notified, _NODE_KEY, "semi").drop("place", "next")
        )


def suppress_repeats(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Return the alerts to notify, each with the number suppressed during its ``cooldown``."""
    if cooldown <= timedelta(0):
        raise ValueError("The wait between notifications must be positive.")
    notified = apply_by_group_size(
        alerts,
        SUPPRESSION_KEY,
        in_one_task=lambda df: _suppress_sequentially(
            _group_by_timestamp(df), F.lit(cooldown)
        ),
        across_tasks=lambda df: _suppress_by_pointer_jumping(
            _group_by_timestamp(df), F.lit(cooldown)
        ),
    )
    return notified.select(
        "first.*",
        *SUPPRESSION_KEY,
        "sent_at",
        (F.col("alerts") - 1).alias("suppressed_count")
    )


def update_notified_alerts(
    notified: DataFrame,
    new_alerts: DataFrame,
    all_alerts: DataFrame,
    cooldown: timedelta,
) -> DataFrame:
    """Update a ``suppress_repeats`` result, recomputing only the rows affected by ``new_alerts``.

    ``all_alerts`` includes the new alerts and may contain duplicates. Like ``notified``, it only
    needs a lookback of one ``cooldown`` before the earliest new alert.
    """
    sent_at = F.col("sent_at")
    first_new_at = F.col("since")
    recompute_from = F.col("reopened_at")
    in_cooldown = (sent_at < first_new_at) & (first_new_at < sent_at + cooldown)
    affected_keys = materialize(
        new_alerts.groupBy(*SUPPRESSION_KEY)
        .agg(F.min(sent_at).alias("since"))
        .join(never_broadcast(notified), list(SUPPRESSION_KEY), "left")
        .groupBy(*SUPPRESSION_KEY)
        .agg(
            F.min(F.when(in_cooldown, sent_at).otherwise(first_new_at)).alias(
                "reopened_at"
            )
        )
    )
    affected_keys = never_broadcast(affected_keys)
    unchanged = notified.join(affected_keys, list(SUPPRESSION_KEY), "left").filter(
        ~coalesce_false(sent_at >= recompute_from)
    )
    to_recompute = (
        salted_left_join(all_alerts, affected_keys, *SUPPRESSION_KEY)
        .filter(sent_at >= recompute_from)
        .distinct()
    )
    return unchanged.drop("reopened_at").unionByName(
        suppress_repeats(materialize(to_recompute), cooldown)
    )
