"""Literal column expressions for short lists of parameters."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def struct_array_literal(records: Iterable[NamedTuple]) -> Column:
    """Build a literal array of structs that can be exploded for each report row without a join."""
    return F.array(
        *(
            F.struct(
                *(F.lit(value).alias(name) for name, value in record._asdict().items())
            )
            for record in records
        )
    )
