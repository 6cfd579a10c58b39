"""Tests for shard assignment with hierarchical weighted rendezvous hashing."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarterlight.llm import jobs
from quarterlight.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    placement,
    write_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    hash_to_unit_interval,
    read_table_rows,
    with_colliding_columns,
)

NUM_KEYS = 24_000


def collect_placements(spark, *layouts):
    return (
        spark.range(NUM_KEYS)
        .select(*(placement(F.col("id"), layout) for layout in layouts))
        .collect()
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_every_document_gets_a_slot_and_rebalances_only_to_new_shard(spark, any_corpus):
    result = jobs.shard_assignment(spark, any_corpus).collect()
    source_rows = read_table_rows(any_corpus, "documents", "doc_id", "text")
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in source_rows]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "key")
        for doc_id, data in encoded_rows
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in result
    )
    assert_contiguous_slots(result)


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard(0, 0, 0, 1),
        Shard(0, 0, 1, 2),
        Shard(0, 1, 2, 3),
        Shard(1, 2, 3, 6),
    ]
    counts = Counter(
        location.shard
        for (location,) in collect_placements(spark, [*layout, Shard(1, 2, 4, 0)])
    )
    assert counts == pytest.approx({0: 2_000, 1: 4_000, 2: 6_000, 3: 12_000}, rel=0.07)


def test_adding_region_moves_only_its_proportional_share_of_keys(spark):
    placement_pairs = collect_placements(
        spark, build_uniform_layout(24), build_uniform_layout(25)
    )
    target_shards = [
        after.shard for before, after in placement_pairs if before != after
    ]
    assert set(target_shards) == {24}
    assert len(target_shards) == pytest.approx(NUM_KEYS / 25, rel=0.12)


def test_keys_move_only_to_subtree_with_increased_weight(spark):
    layout = build_uniform_layout(24)
    reweighted_layout = [
        shard._replace(weight=3.0) if shard.shard == 5 else shard for shard in layout
    ]
    moves = [
        (before, after)
        for before, after in collect_placements(spark, layout, reweighted_layout)
        if before != after
    ]
    assert moves
    for before, after in moves:
        level = next(level for level in range(3) if before[level] != after[level])
        assert after[level] == layout[5][level]


def test_slots_are_contiguous_with_hot_key_and_colliding_columns(spark, as_if_large):
    docs_df = with_colliding_columns(
        documents(spark, [(7, "same")] * 300 + EDGE_CASE_DOCUMENTS)
    )
    result = assign_shards(docs_df, build_uniform_layout(3)).collect()
    assert_contiguous_slots(result)
    passthrough_df = docs_df.drop("shard", "slot")
    assert_same_rows([row[:-4] for row in result], passthrough_df.collect())


def test_written_shards_contain_assigned_rows(spark, out):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    layout = build_uniform_layout(5)
    write_shards(docs_df, layout, out)
    column_names = "doc_id", "text", "region", "rack", "shard"
    assert_same_rows(
        spark.read.parquet(out).select(*column_names).collect(),
        assign_shards(docs_df, layout).select(*column_names).collect(),
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, 0, 0, 0)], [Shard(0, 0, 1), Shard(1, 1, 1)]]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        placement(F.lit(1), layout)


def reference_placement(key, shards):
    for level in ("region", "rack", "shard"):
        weights = Counter()
        for shard in shards:
            weights[getattr(shard, level)] += shard.weight
        log_hashes = {
            node_id: math.log(
                hash_to_unit_interval(
                    level.encode(), struct.pack("<i", node_id), struct.pack("<q", key)
                )
            )
            for node_id in weights
        }
        selected_id = max(
            weights, key=lambda node_id: log_hashes[node_id] / weights[node_id]
        )
        shards = [shard for shard in shards if getattr(shard, level) == selected_id]
    return shards[0][:3]


def test_placement_matches_reference_on_unbalanced_tree(spark):
    layout = [
        Shard(shard // 7, shard // 3, shard, 0.5 + shard % 4) for shard in range(19)
    ]
    actual = [tuple(location) for (location,) in collect_placements(spark, layout)]
    assert actual == [reference_placement(key, layout) for key in range(NUM_KEYS)]
