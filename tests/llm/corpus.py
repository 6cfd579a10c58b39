"""Builders for small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

from quarterlight.llm.tables import CORPUS_SCHEMAS

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zä ké".split()

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    row size salt key piece data digest leader document words rate copies col rank lane suffix
    features label probability block host order_slice carry odd.name shard slot score kept
    kept_bytes verdict n_words kept_text removed_spans text_hash count term phrase value
""".split()


def prose(num_words: int, seed: object) -> str:
    """Generate synthetic text, deterministic per seed, in which every fifth word is a stop word."""
    rng = random.Random(str(seed))
    return " ".join(
        "the" if index % 5 == 4 else "".join(rng.choices(_SYLLABLES, k=3))
        for index in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    return " ".join(
        f"edit{mark}x{index}" if index in positions else word
        for index, word in enumerate(words)
    )


def hash_to_unit_interval(*values: bytes) -> float:
    """Reproduce Spark's chained ``xxhash64`` of the values and map it to the interval (0, 1)."""
    digest = 42
    for value in values:
        digest = xxh64_intdigest(value, digest)
    return ((digest >> 12) + 0.5) / 2**52


# Nulls in each column, empty, blank and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (None, prose(30, "no id"), "b"),
    (None, None, None),
    (4, prose(120, "twice"), "b"),
    (4, prose(120, "twice"), "b"),
    (5, prose(40, "first of id"), "é"),
    (5, prose(40, "second of id"), None),
    (-6, "Ünï\u00a0çödé 漢字 😀 nul\x00byte\u2028line", "Z"),
    (2**40, prose(30_000, "long"), "a"),
]


def _build_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = (field.split() for field in CORPUS_SCHEMAS[name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _documents(rows: list[tuple]) -> pa.Table:
    """Build an Arrow documents table from ``(doc_id, text[, source])`` tuples."""
    full_rows = [
        (doc_id, text, "en", source[0] if source else "web", len(text or ""))
        for doc_id, text, *source in rows
    ]
    return _build_arrow_table("documents", full_rows)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    return spark.createDataFrame(_documents(list(rows)))


def with_colliding_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    )


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in CORPUS_SCHEMAS:
        rows = list(tables.get(name, []))
        table = (
            _documents(rows) if name == "documents" else _build_arrow_table(name, rows)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
