"""Tests for resampling sources to target mixture weights."""

import math
import re
import struct
from collections import Counter

import pytest

from quarterlight.llm import jobs
from quarterlight.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_copies,
    compute_sampling_rates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    hash_to_unit_interval,
    prose,
    read_table_rows,
    with_colliding_columns,
)


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_mixing_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while uncapped_weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            name
            for name, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: weight * scale for name, weight in uncapped_weights.items()
            }
        for name in over_cap:
            targets[name] = 3.0 * sizes[name]
            del uncapped_weights[name]
    return targets


def test_sizes_and_targets_match_iterative_redistribution(spark, any_corpus):
    rows = read_table_rows(any_corpus, "documents", "doc_id", "text", "source")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    targets = reference_mixing_targets(sizes)
    result = jobs.source_mix(spark, any_corpus).collect()
    expected = [
        (doc_id, count_words(text), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for row in result:
        rate = row.target / row.source_size if row.source_size else 0
        assert row.copies in (math.floor(rate), math.ceil(rate))
        assert row.taken == row.size * row.copies <= 3 * row.size


def test_redistribution_can_cap_successive_sources(spark):
    sizes = {"a": 86, "b": 13, "c": 1}
    docs = documents(
        spark, [(size, prose(size, name), name) for name, size in sizes.items()]
    )
    # c is capped immediately; b would get 2/3 of the remaining 97 words, so it is capped too.
    assert_same_rows(
        compute_sampling_rates(docs).select("source", "target").collect(),
        [("a", 58.0), ("b", 39.0), ("c", 3.0)],
    )


def test_downsamples_large_source_and_upsamples_small_source_to_target(
    spark, without_broadcasts
):
    sources = ["hot"] * 3_000 + [None] * 1_000 + ["unwanted"] * 10
    docs = documents(
        spark, [(i, "two words", source) for i, source in enumerate(sources)]
    )
    config = MixConfig({"hot": 2, None: 3})
    mixed = mix_sources(docs, config).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"hot": 1604, None: 2406}, rel=0.05
    )
    assert_same_rows(mix_sources(docs.repartition(5), config).collect(), mixed)


def test_mix_replicates_rows_unchanged_despite_colliding_column_names(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) <= set(docs.collect())
    assert mixed.count() == sum(row.copies for row in plan_copies(docs).collect())


@pytest.mark.parametrize(
    "mistake", [{"weights": ()}, {"weights": {"a": -1}}, {"budget": -1}]
)
def test_rejects_invalid_mix_config(mistake):
    with pytest.raises(ValueError):
        MixConfig(**mistake)


def test_copy_count_is_rate_with_hash_based_stochastic_rounding(spark):
    rows = [(i, prose(1 + i % 9, i), "aaaaaabbc"[i % 9]) for i in range(600)]
    planned = plan_copies(documents(spark, rows), MixConfig(seed=7)).collect()
    for row in planned:
        uniform = hash_to_unit_interval(
            struct.pack("<i", 7), struct.pack("<q", row.doc_id), row.text.encode()
        )
        assert row.copies == math.floor(row.rate) + (uniform < row.rate % 1)
    assert {row.copies for row in planned} == {0, 1, 2, 3}
