"""Column expressions and join helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import ColumnOrName, total
from quarterlight.operators.frames import sum_by_key
from quarterlight.operators.skew import salted_left_join

# Matches a word delimited by ASCII whitespace.
SPACED_WORD = r"[^\x20\x09-\x0D]+"

# Session config for the broadcast threshold, compared with the table's size serialized as JSON.
BROADCAST_BYTES_SETTING = "spark.quarterlight.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return F.transform(F.array(value), body)[0]


def coalesce_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def readable(text: ColumnOrName) -> Column:
    """Sanitize text for Python workers: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(coalesce_empty(text))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(content: ColumnOrName) -> Column:
    """Return the first 16 bytes of the SHA-256 digest of a string or binary column."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def document_key() -> Column:
    """Build a join key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def uniform(*values: ColumnOrName) -> Column:
    """Hash the values to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / float(1 << 52)


def wrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so ``columns`` can be added without collisions."""
    aliased_cols = (value.alias(name) for name, value in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *extra_cols)


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a materialized table and return whether it is within the broadcast threshold."""
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    (size_bytes,) = df.agg(total(F.octet_length(F.to_json(F.struct("*"))))).first()
    return size_bytes <= int(max_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the broadcast threshold."""
    return F.broadcast(df) if fits_broadcast(df) else df


def left_join_lookup(facts: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Left-join a materialized lookup with unique keys: broadcast if small, otherwise salted."""
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), "left")
    return salted_left_join(facts, lookup, *keys)


def sum_matching_by_key(
    facts: DataFrame, keys: Sequence[str], lookup: DataFrame
) -> DataFrame:
    """Sum by ``keys`` the facts that match a row of the materialized ``lookup`` table.

    A small lookup is broadcast to filter the facts before the shuffle. Otherwise the semi join
    runs after aggregation, when there are no hot keys left.
    """
    if fits_broadcast(lookup):
        return sum_by_key(facts.join(F.broadcast(lookup), lookup.columns, "semi"), keys)
    return sum_by_key(facts, keys).join(lookup, lookup.columns, "semi")
