"""Assign documents to shards by weighted rendezvous hashing over a region/rack/shard tree.

At each level, every child is scored as ``ln(u) / weight``, where ``u`` is hashed from the document
key and the child's name, and the highest score wins. This selects children in proportion to their
weights, and a child's score never depends on its siblings (Weil et al., "CRUSH", 2006). When
weights change, a document therefore moves only out of a subtree that lost weight or into one that
gained weight.
"""

import json
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.llm.columns import wrap_row, uniform, unwrap_row
from quarterlight.operators.ordering import running_sums

SHARDS_PER_RACK, RACKS_PER_REGION = 4, 3

_LEVELS = ("region", "rack", "shard")
_NODE_SCHEMA_TEMPLATE = "array<struct<name: int, weight: double{}>>"
_TREE_SCHEMA = _NODE_SCHEMA_TEMPLATE.format(
    ", children: "
    + _NODE_SCHEMA_TEMPLATE.format(", children: " + _NODE_SCHEMA_TEMPLATE.format(""))
)


class Shard(NamedTuple):
    """A leaf of the placement tree. A rack's or region's weight is the sum of its shard weights."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_layout(
    n_shards: int,
    shards_per_rack: int = SHARDS_PER_RACK,
    racks_per_region: int = RACKS_PER_REGION,
) -> list[Shard]:
    """Build equally weighted shards 0 to ``n_shards - 1``, filling racks and regions in order.

    If all regions are full, adding a shard creates a new region and moves rows only to that shard.
    """
    racks = (shard // shards_per_rack for shard in range(n_shards))
    return [
        Shard(rack // racks_per_region, rack, shard) for shard, rack in enumerate(racks)
    ]


def _build_subtrees(shards: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    nodes = []
    for name, group in groupby(sorted(shards), attrgetter(levels[0])):
        leaves = list(group)
        node = {"name": name, "weight": sum(shard.weight for shard in leaves)}
        nodes.append(
            node | {"children": _build_subtrees(leaves, levels[1:])}
            if levels[1:]
            else node
        )
    return nodes


def _select_child(key: Column, level: str, children: Column) -> Column:
    def score_child(child: Column) -> Column:
        score = F.log(uniform(F.lit(level), child["name"], key)) / child["weight"]
        return F.struct(score.alias("draw"), child.alias("child"))

    return F.array_max(F.transform(children, score_child))["child"]


def placement(key: Column, layout: Sequence[Shard]) -> Column:
    """Return a struct of the ``region``, ``rack`` and ``shard`` assigned to ``key``."""
    active_shards = [shard for shard in layout if shard.weight > 0]
    if not active_shards or len({shard.shard for shard in layout}) < len(layout):
        raise ValueError(
            "A layout needs distinct shard numbers and some positive weight."
        )
    tree = F.from_json(
        F.lit(json.dumps(_build_subtrees(active_shards, _LEVELS))), _TREE_SCHEMA
    )
    region = _select_child(key, "region", tree)
    rack = _select_child(key, "rack", region["children"])
    shard = _select_child(key, "shard", rack["children"])
    path = zip(_LEVELS, (region, rack, shard))
    return F.struct(*(node["name"].alias(level) for level, node in path))


def assign_shards(
    docs: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` columns to every row.

    These replace input columns of the same name. The shard depends only on ``key``, not the text;
    rows with equal keys share a shard, as do rows with null keys. Within a shard, slots are
    consecutive from 0 in key order, nulls first, and duplicate rows get separate slots. Slots are
    computed in slices, so no task holds a whole shard. Empty input returns an empty result.
    """
    assigned = wrap_row(
        docs,
        place=placement(F.col(key), layout),
        key=F.col(key),
        content=F.xxhash64(F.to_json(F.struct("*"))),
        # Tiebreaker that lets a long run of identical rows be split across slices.
        lane=F.spark_partition_id(),
    ).select("row", "place.*", "key", "content", "lane")
    ranked = running_sums(
        assigned, ["shard"], ["key", "content", "lane"], rank=F.lit(1)
    )
    return unwrap_row(ranked.withColumn("slot", F.col("rank") - 1), *_LEVELS, "slot")


def write_shards(
    docs: DataFrame, layout: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by ``region``, ``rack`` and ``shard``.

    Input columns with those names are replaced. Rows get the same shards as in ``assign_shards``.
    Empty input produces a directory with no partitions.
    """
    assigned = wrap_row(docs, place=placement(F.col(key), layout)).select(
        "row", "place.*"
    )
    rebalanced = unwrap_row(assigned, *_LEVELS).hint("rebalance", "shard")
    rebalanced.write.partitionBy(*_LEVELS).parquet(path)
