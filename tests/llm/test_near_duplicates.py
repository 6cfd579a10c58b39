"""Tests for near-duplicate clustering with weighted MinHash."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterlight.llm import jobs, mixed_buckets
from quarterlight.llm.components import connected_components
from quarterlight.llm.near_duplicates import (
    SimilarityConfig,
    WeightedSampler,
    drop_near_duplicates,
    near_duplicate_classes,
)
from quarterlight.sources.workspace import Scratch
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    prose,
    read_table_rows,
    with_colliding_columns,
)
from tests.measuring import rows_out_of


def tf_idf(texts):
    counts = {}
    for text in texts:
        words = re.findall(r"[a-z0-9\x80-\U0010FFFF]+", text.lower())
        starts = range(max(len(words) - 4, 1) if words else 0)
        counts[text] = Counter(tuple(words[i : i + 5]) for i in starts)
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + df))
        for shingle, df in doc_freq.items()
    }
    return {
        text: {
            shingle: (1 + math.log(tf)) * idf[shingle] ** 0.5
            for shingle, tf in shingles.items()
        }
        for text, shingles in counts.items()
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_duplicate_clusters(rows):
    vectors = tf_idf({text or "" for _, text in rows})
    totals = {text: sum(vector.values()) for text, vector in vectors.items()}

    def is_similar(left, right):
        common = vectors[left].keys() & vectors[right].keys()
        overlap = sum(
            min(vectors[left][shingle], vectors[right][shingle]) for shingle in common
        )
        return common and overlap >= 0.8 * (totals[left] + totals[right] - overlap)

    components = find_connected_components(
        vectors, (pair for pair in combinations(vectors, 2) if is_similar(*pair))
    )
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in components[text or ""]
        ]
        yield doc_id, min(
            (member_id for member_id in ids if member_id is not None), default=None
        ), len(ids)


def drifting_copies(count):
    """Generate texts by lightly editing earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(2)
    texts = [prose(150, "origin")]
    for i in range(count):
        positions = rng.sample(range(150), rng.randint(1, 3))
        texts.append(replace_words(rng.choice(texts), *positions, mark=i))
    return texts


def test_clusters_match_all_pairs_reference(spark, any_corpus):
    expected = reference_duplicate_clusters(
        read_table_rows(any_corpus, "documents", "doc_id", "text")
    )
    assert_same_rows(jobs.duplicate_classes(spark, any_corpus).collect(), expected)


@pytest.mark.parametrize("bands", [{}, {"bands": 8, "band_samples": 1}])
def test_no_edges_are_lost_in_buckets_with_multiple_clusters(spark, as_if_large, bands):
    rows = list(enumerate(drifting_copies(400)))
    expected = list(reference_duplicate_clusters(rows))
    assert 20 < len({class_id for _, class_id, _ in expected}) < 380
    result = near_duplicate_classes(documents(spark, rows), SimilarityConfig(**bands))
    assert_same_rows(result.collect(), expected)


def form_letters(count):
    """Yield texts from a 300-word template with 17 four-valued fields. Some are near-duplicates."""
    rng = random.Random(11)
    words = prose(300, "form").split()
    previous_values = []
    for _ in range(count):
        values = rng.choices(range(4), k=17)
        if previous_values and rng.random() < 0.1:
            copied_fields = rng.sample(range(17), rng.randint(9, 13))
            base_values = rng.choice(previous_values)
            values = [
                base_values[i] if i in copied_fields else value
                for i, value in enumerate(values)
            ]
        previous_values.append(values)
        words[8:297:17] = [f"field{i}is{value}" for i, value in enumerate(values)]
        yield " ".join(words)


def test_join_output_scales_linearly_for_templated_documents(spark):
    def cluster_and_count_join_rows(count):
        rows = list(enumerate(form_letters(count)))
        with rows_out_of(spark, "Join") as join_row_counts:
            result = near_duplicate_classes(documents(spark, rows)).collect()
        return rows, result, sum(join_row_counts)

    (rows, result, small_total), (_, _, large_total) = cluster_and_count_join_rows(
        300
    ), cluster_and_count_join_rows(1_200)
    assert_same_rows(result, reference_duplicate_clusters(rows))
    assert large_total < 6 * small_total and large_total < 200 * 1_200


@pytest.mark.parametrize("texts", [form_letters, drifting_copies])
def test_oversized_buckets_are_split_without_losing_edges(
    spark, monkeypatch, tiny_blocks, texts
):
    monkeypatch.setattr(mixed_buckets, "_MEMBERS_PER_TASK", 6)
    rows = list(enumerate(texts(250)))
    result = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(bands=8, band_samples=1)
    )
    assert_same_rows(result.collect(), reference_duplicate_clusters(rows))


def test_large_group_of_near_duplicates_forms_one_cluster(spark):
    text = prose(300, "popular")
    duplicates = [
        (doc_id, replace_words(text, doc_id % 300, mark=doc_id))
        for doc_id in range(600)
    ]
    unrelated = [(doc_id, prose(30, doc_id)) for doc_id in range(600, 1_800)]
    clusters = near_duplicate_classes(
        documents(spark, duplicates + unrelated)
    ).collect()
    assert all(
        row.class_id == (0 if row.doc_id < 600 else row.doc_id) for row in clusters
    )


@pytest.mark.parametrize("size", [3, 40, 1_000])
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(2**64, size=size, dtype=np.uint64)
    weights_a, weights_b = rng.uniform(0.5, 12, (2, size)).astype(np.float32)
    sampler = WeightedSampler(4_000)
    collision_rate = np.mean(
        sampler.sample(hashes, weights_a)
        == sampler.sample(hashes[::-1], weights_b[::-1])
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.025)


def test_connected_components_handles_long_chain_hub_and_self_loop(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Scratch(spark) as scratch:
        roots = connected_components(spark.createDataFrame(edges), scratch).collect()
    assert_same_rows(
        roots,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_hub_edges_do_not_skew_to_a_single_task(spark, as_if_large):
    task_row_counts = []

    class RowCountingScratch(Scratch):
        def keep(self, df):
            table = super().keep(df)
            task_row_counts.extend(
                n for _, n in table.groupBy(F.input_file_name()).count().collect()
            )
            return table

    with RowCountingScratch(spark) as scratch:
        edges = spark.range(2_000).withColumn("hub", F.lit(1))
        roots = connected_components(edges, scratch).collect()
    assert_same_rows(roots, [(node, 0) for node in range(1, 2_000)])
    assert max(task_row_counts) < 1_200


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    text = prose(300, "copied")
    unique_text = prose(300, "lone")
    rows = [
        (7, text),
        (3, replace_words(text, 9)),
        (3, replace_words(text, 9)),
        (None, text.upper()),
    ]
    docs = with_colliding_columns(
        documents(spark, [*rows, (3, unique_text), (None, "x"), (8, None), (9, "")])
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect())
    assert_same_rows(
        [row[:2] for row in deduplicated],
        [rows[1], (3, unique_text), (None, "x"), (8, None)],
    )
