"""Tests for partial aggregation of counts using packed Arrow tables."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from quarterlight.llm.combining import pack_table, partial_totals, unpack_table

COUNTS_SCHEMA = "lang string, term string, count bigint"


def test_pack_table_round_trips_sliced_table():
    table = pa.table(
        {"term": ["a", "", "é" * 70_000, "z"], "count": [1, 0, 2**62, 4]}
    )[1:3]
    assert unpack_table(pa.scalar(pack_table(table))).equals(table)


@pytest.mark.parametrize("team_size, teams", [(2, 3), (64, 1)])
def test_preserves_totals_with_one_row_per_key_and_task_group(spark, team_size, teams):
    rng = random.Random(3)
    terms = ["", "é", *["hot"] * 10, *map(str, range(20))]
    rows = [
        (rng.choice(["en", None]), rng.choice(terms), rng.randint(0, 9))
        for _ in range(600)
    ]

    def split_into_tables(batches):
        for batch in batches:
            yield from (pa.table(part) for part in (batch[:7], batch[:0], batch[7:]))

    counts = spark.createDataFrame(rows, COUNTS_SCHEMA).repartition(6)
    actual = partial_totals(
        counts, split_into_tables, COUNTS_SCHEMA, "term", team_size
    ).collect()

    def sum_by_key(count_rows):
        return sum(
            (Counter({(lang, term): count}) for lang, term, count in count_rows),
            Counter(),
        )

    assert sum_by_key(actual) == sum_by_key(rows)
    assert max(Counter(row[:2] for row in actual).values()) == teams
