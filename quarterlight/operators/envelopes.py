"""JSON envelope parsing for both batch and streaming DataFrames."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false"}
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def parse_envelopes(
    envelopes: DataFrame, array_field: str, fields: Sequence[str]
) -> DataFrame:
    """Add a ``readable`` flag and parse ``array_field`` into ``items`` with string ``fields``.

    A payload is readable if it is a single well-formed JSON object. ``items`` is null if the
    payload is unreadable or lacks the array. Non-object elements are treated as having no fields.
    """
    item_schema = f"struct<{', '.join(f'{name} string' for name in fields)}>"
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the
    # payload in an array whose second and last element must be a sentinel no sender can guess.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), "payload", F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{array_field} array<{item_schema}>, {_SENTINEL} boolean>>"
    parsed = F.from_json(wrapped, schema, _STRICT_JSON)[_SENTINEL]
    body = F.get("parsed", 0)
    sentinel = F.get("parsed", 1)[_SENTINEL]
    is_readable = (
        body.isNotNull() & sentinel.isNotNull() & (F.array_size("parsed") == 2)
    )
    # One element of the wrong type nulls the whole array, so fall back to per-element parsing.
    elements = F.from_json("payload", f"{array_field} array<string>", _STRICT_JSON)[
        array_field
    ]
    fallback_items = F.transform(
        elements, lambda raw: F.from_json(raw, item_schema, _STRICT_JSON)
    )
    items = F.when(is_readable, F.coalesce(body[array_field], fallback_items))
    parsed_df = envelopes.withColumn("parsed", parsed)
    return parsed_df.withColumns({"readable": is_readable, "items": items}).drop(
        "parsed"
    )


def explode_items(parsed_df: DataFrame, position_col: str) -> DataFrame:
    """Explode parsed envelopes to one row per ``item``, numbered from 1 in ``position_col``."""
    # With a plain posexplode, Spark adds a filter on the array that parses each payload again.
    return (
        parsed_df.select("*", F.posexplode_outer("items").alias(position_col, "item"))
        .filter(F.col(position_col).isNotNull())
        .withColumn(position_col, F.col(position_col) + 1)
        .drop("payload", "readable", "items")
    )
