"""Find the links between duplicate classes in a bucket without materializing candidate pairs.

Members whose weights rule out a link to another class are pruned first. Most buckets then fit in
one task, where a matrix product bounds all pairwise overlaps at once, and only links that merge
two classes are verified and returned.

An oversized bucket, such as one of templated documents, is split by prefix filtering. Shingles
that occur in the same members are merged into one feature (the ``trait`` column), and features are
ordered rarest first. Two similar texts can differ by only a limited weight, so their first shared
feature lies in a short prefix of both (Bayardo et al., "Scaling Up All Pairs Similarity Search",
2007). Each prefix feature defines a sub-bucket, which is split by the next shared feature, and so
on. Where splitting would cost more than it saves, the bucket is divided into tiles instead.
Neither strategy misses a link.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.numbers import coalesce_zero, total
from quarterlight.llm.columns import left_join_lookup
from quarterlight.llm.text_arrays import flat_bytes
from quarterlight.llm.weighted_shingles import SimilarityConfig
from quarterlight.operators.frames import sum_by_key, union_all
from quarterlight.operators.skew import salted_left_join
from quarterlight.sources.workspace import Scratch

# Comparison capacity of one task. Members and shingles both count towards a full load of 1.
_MEMBERS_PER_TASK = 512
_SHINGLES_PER_TASK = 1 << 19
# A bucket is oversized if tiling would replicate each member more times than this.
_REPLICATION_THRESHOLD = 3
_COLUMNS_PER_BATCH = 4_096
_ROUNDING_ALLOWANCE = 1.001

_MEMBER_COLUMNS = ("node", "root", "total", "reach", "n_shingles")


def _is_outside_primary_class() -> Column:
    return F.col("root") != F.col("home")


def _member_load() -> Column:
    return F.least(
        1 / _MEMBERS_PER_TASK + F.col("n_shingles") / _SHINGLES_PER_TASK, F.lit(0.5)
    )


def _replication_factor() -> Column:
    """Estimate the tiles per member. Pairs within the primary class need no comparison."""
    return F.greatest(F.least("load", 2 * F.col("outside_load")), F.lit(1))


def _bucket_cost() -> Column:
    """Estimate a bucket's comparison cost.

    Replication is penalized superlinearly because each split makes the next one cheaper.
    """
    return F.sum(_member_load() * _replication_factor() ** 1.5)


def _membership_hash() -> Column:
    return F.bit_xor(F.xxhash64("node"))


def _overlap_bounds(tile: pa.Table) -> np.ndarray:
    """Return an upper bound on each pair's overlap: the summed geometric means of its weights."""
    hash_bytes, offsets = flat_bytes(tile["hashes"])
    sqrt_weights = np.sqrt(flat_bytes(tile["weights"])[0].view(np.float32))
    row_idx = np.arange(len(tile)).repeat(np.diff(offsets) // 8)
    shingles, col_idx = np.unique(hash_bytes.view(np.uint64), return_inverse=True)
    bounds = np.zeros((len(tile), len(tile)))
    for start in range(0, len(shingles), _COLUMNS_PER_BATCH):
        dense = np.zeros(
            (len(tile), min(_COLUMNS_PER_BATCH, len(shingles) - start)), np.float32
        )
        in_batch = (col_idx >= start) & (col_idx < start + _COLUMNS_PER_BATCH)
        dense[row_idx[in_batch], col_idx[in_batch] - start] = sqrt_weights[in_batch]
        bounds += dense @ dense.T
    return bounds * _ROUNDING_ALLOWANCE


def _find_spanning_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return verified links that form a spanning forest over the tile's classes."""
    totals = tile["total"].to_numpy()
    vectors = tile.to_pylist()
    is_candidate = similarity.is_reached(_overlap_bounds(tile), totals[:, None], totals)
    classes = (
        tile["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    edges = []
    for left, candidates in enumerate(np.tril(is_candidate, -1)):
        for right in np.flatnonzero(candidates & (classes != classes[left])):
            if classes[right] != classes[left] and similarity.links(
                vectors[left], vectors[right]
            ):
                classes[classes == classes[right]] = classes[left]
                edges.append((left, right))
    endpoints = np.array(edges, int).reshape(-1, 2).T
    return pa.table(
        [tile["node"].take(indices) for indices in endpoints], ["node", "other"]
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles so that every pair in a bucket shares a ``tile``.

    Pairs with both members in the primary class are not guaranteed to share one.
    """
    n_outside_groups = F.ceil(2 * F.col("outside_load"))
    n_primary_groups = F.greatest(
        F.ceil(2 * (F.col("load") - F.col("outside_load"))), F.lit(1)
    )
    node_hash = F.xxhash64("node")
    fits_one_task = F.col("load") <= 1
    group = F.when(
        _is_outside_primary_class(), F.pmod(node_hash, n_outside_groups)
    ).otherwise(n_outside_groups + F.pmod(node_hash, n_primary_groups))
    paired_groups = F.sequence(
        F.lit(0),
        n_outside_groups
        + F.when(_is_outside_primary_class(), n_primary_groups).otherwise(0)
        - 1,
    )
    other_group = F.explode_outer(
        F.when(~fits_one_task, F.array_remove(paired_groups, group))
    )
    group_pair = F.when(
        ~fits_one_task, F.array(F.least(group, "facing"), F.greatest(group, "facing"))
    )
    tile = F.xxhash64("bucket", group_pair).alias("tile")
    return members.withColumn("facing", other_group).select(tile, "node", "root")


def _explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hash_bytes, offsets = flat_bytes(batch["hashes"])
        member_keys = batch.select(["bucket", "node"]).take(
            np.arange(len(batch)).repeat(np.diff(offsets) // 8)
        )
        weights = flat_bytes(batch["weights"])[0].view(np.float32).astype(float)
        columns = [*member_keys.columns, hash_bytes.view(np.int64), weights]
        yield pa.record_batch(columns, ["bucket", "node", "trait", "weight"])


@dataclass(frozen=True)
class BucketJoin:
    """A similarity join over bucket members, each a stored ``vectors`` ``node`` in a ``bucket``.

    A member has its class's ``root``, its ``total`` weight, its ``n_shingles``, and its maximum
    possible overlap, ``reach``. ``home`` is the root of the bucket's primary class.
    """

    vectors: DataFrame
    similarity: SimilarityConfig
    scratch: Scratch

    def _contenders(self, members: DataFrame) -> DataFrame:
        """Return the members that could link to another class, with their bucket statistics."""
        members = self.scratch.keep(members)
        # A link requires an overlap of at least this fraction of the pair's combined weight.
        min_fraction = (
            self.similarity.threshold / (1 + self.similarity.threshold) - 1e-8
        )
        required = min_fraction * F.col("total")
        slack = F.col("reach") - min_fraction * F.col("total")

        def aggregate_bounds(condition: Column) -> Column:
            min_required = F.min(F.when(condition, required))
            max_slack = F.max(F.when(condition, slack))
            return F.struct(min_required.alias("needs"), max_slack.alias("spares"))

        bounds = members.groupBy("bucket").agg(
            aggregate_bounds(F.lit(True)).alias("anyone"),
            aggregate_bounds(_is_outside_primary_class()).alias("outsider"),
        )
        partner_bounds = F.when(_is_outside_primary_class(), F.col("anyone")).otherwise(
            F.col("outsider")
        )
        candidates = self.scratch.keep(
            salted_left_join(
                members, bounds.filter("outsider.needs IS NOT NULL"), "bucket"
            )
            .filter(
                (slack >= partner_bounds["needs"])
                & (partner_bounds["spares"] >= required)
            )
            .select(*members.columns)
        )
        bucket_stats = candidates.groupBy("bucket").agg(
            F.count("*").alias("members"),
            F.sum(_member_load()).alias("load"),
            total(_member_load(), _is_outside_primary_class()).alias("outside_load"),
            F.min("total").alias("lightest"),
            (F.min("root") != F.max("root")).alias("is_mixed"),
            _membership_hash().alias("holder_set"),
        )
        # Deduplicate small buckets that have identical members.
        dedup_key = F.when(F.col("load") <= 1, F.col("holder_set")).otherwise(
            F.col("bucket")
        )
        first_bucket = F.min(
            F.struct(*bucket_stats.drop("is_mixed", "holder_set").columns)
        ).alias("first")
        mixed_buckets = (
            bucket_stats.filter("is_mixed")
            .groupBy(dedup_key)
            .agg(first_bucket)
            .select("first.*")
        )
        return self.scratch.keep(
            salted_left_join(candidates, mixed_buckets, "bucket").filter(
                "members IS NOT NULL"
            )
        )

    def _pooled(self, oversized: DataFrame) -> DataFrame:
        """Merge oversized buckets that share members to avoid repeating a split for each band."""
        min_bucket = F.min(F.struct("bucket", "home")).over(Window.partitionBy("node"))
        pools = (
            oversized.withColumn("pool", min_bucket)
            .groupBy("bucket")
            .agg(F.min("pool").alias("pool"))
        )
        pooled = left_join_lookup(oversized, self.scratch.keep(pools), "bucket")
        return self._contenders(pooled.select("pool.*", *_MEMBER_COLUMNS).distinct())

    def _ordered_traits(self, members: DataFrame, held: DataFrame) -> DataFrame:
        """Rank each member's features by rarity (``place``), with the preceding weight (``lost``).

        Shingles common to all members form one final feature, covering pairs that share no other.
        """
        feature_stats = held.groupBy("bucket", "trait").agg(
            F.count("*").alias("holders"), _membership_hash().alias("holder_set")
        )
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("holders"), _membership_hash().alias("holder_set")
        )
        common_feature = salted_left_join(
            members.select("bucket", "node"), bucket_stats, "bucket"
        )
        features = union_all(
            [
                salted_left_join(held, feature_stats, "bucket", "trait").drop("trait"),
                common_feature,
            ]
        )
        by_rarity = Window.partitionBy("bucket", "node").orderBy(
            "holders", "holder_set"
        )
        preceding_weight = F.sum("weight").over(
            by_rarity.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.scratch.keep(
            sum_by_key(features, ["bucket", "node", "holders", "holder_set"]).select(
                F.col("bucket").alias("parent"),
                "node",
                F.col("holder_set").alias("trait"),
                "weight",
                F.row_number().over(by_rarity).alias("place"),
                coalesce_zero(preceding_weight).alias("lost"),
            )
        )

    def _split(self, members: DataFrame) -> Iterator[DataFrame]:
        """Split oversized buckets iteratively, yielding DataFrames of final bucket members."""
        packed_vectors = self.vectors.select("node", "hashes", "weights")
        schema = "bucket bigint, node binary, trait bigint, weight double"
        member_vectors = members.select("bucket", "node").join(packed_vectors, "node")
        features = member_vectors.mapInArrow(_explode_shingles, schema)
        may_link = self.similarity.is_reached(
            F.col("reach"), F.col("total"), F.col("lightest")
        )
        while not members.isEmpty():
            features = self.scratch.keep(features)
            ranked_features = self._ordered_traits(members, features)
            self.scratch.drop(features)
            parents = members.withColumn("parent", F.col("bucket"))
            children = self._contenders(
                parents.join(ranked_features, ["parent", "node"])
                .withColumn("reach", F.col("reach") - F.col("lost"))
                .filter(may_link)
                .withColumn("bucket", F.xxhash64("parent", "trait"))
                .select("bucket", "home", *_MEMBER_COLUMNS, "parent", "place")
            )
            unsplit_costs, split_costs = (
                df.groupBy("parent").agg(_bucket_cost().alias(name))
                for df, name in ((parents, "whole"), (children, "in_parts"))
            )
            should_split = (coalesce_zero("in_parts") < 0.9 * F.col("whole")).alias(
                "pays"
            )
            costs = unsplit_costs.join(split_costs, "parent", "left")
            split_decisions = self.scratch.keep(costs.select("parent", should_split))
            yield left_join_lookup(parents, split_decisions, "parent").filter(
                "NOT pays"
            )
            children = left_join_lookup(children, split_decisions, "parent").filter(
                "pays"
            )
            yield children.filter(_replication_factor() <= _REPLICATION_THRESHOLD)

            members = self.scratch.keep(
                children.filter(_replication_factor() > _REPLICATION_THRESHOLD).drop(
                    "pays"
                )
            )
            child_features = members.withColumnRenamed("place", "shared").join(
                ranked_features, ["parent", "node"]
            )
            features = child_features.filter("place > shared").select(
                "bucket", "node", "trait", "weight"
            )
            members = members.drop("place")

    def links(self, members: DataFrame) -> DataFrame:
        """Return (``node``, ``other``) edges connecting all classes linked within any bucket."""
        members = self._contenders(members)
        oversized = members.filter(_replication_factor() > _REPLICATION_THRESHOLD)
        final_members = [
            members.filter(_replication_factor() <= _REPLICATION_THRESHOLD)
        ]
        if not oversized.isEmpty():
            final_members += self._split(self._pooled(oversized))
        packed_vectors = self.vectors.select("node", "total", "hashes", "weights")
        tiles = (
            union_all(map(_assign_tiles, final_members))
            .join(packed_vectors, "node")
            .groupBy("tile")
        )
        find_edges = partial(_find_spanning_edges, self.similarity)
        return tiles.applyInArrow(
            lambda tile: find_edges(tile), "node binary, other binary"
        )
