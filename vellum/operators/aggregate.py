"""Grouped aggregation.

``group_aggregate`` groups by named fields and computes several named
aggregates in one pass. Spark plans it as a partial aggregate before the
shuffle and a final one after, so only one row per key and map task crosses
the network; sums and means are algebraic and a hot key costs no more than
any other on the map side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.columns import as_column
from vellum.functions.validation import checked_int

Aggregator = Callable[[Column], Column]


def group_sum(col, bits: int = 32) -> Column:
    """Sum of an integer field. With ``bits=32`` the result is a 32-bit
    integer and the job fails if it overflows; ``bits=64`` keeps Spark's
    64-bit sum. Nulls are skipped; an all-null group sums to null."""
    total = F.sum(as_column(col))
    if bits == 32:
        return checked_int(total, "32-bit sum overflow")
    if bits == 64:
        return total
    raise ValueError("bits must be 32 or 64")


def group_sum64(col) -> Column:
    """64-bit sum of an integer field."""
    return group_sum(col, bits=64)


def group_mean(col) -> Column:
    """Arithmetic mean of a numeric field as a double; nulls are skipped."""
    return F.avg(as_column(col))


def group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[tuple[str, Aggregator, str]],
    nested: bool = True,
) -> DataFrame:
    """Group ``df`` by ``keys`` and compute ``(field, aggregator, out_name)``
    aggregates together.

    With ``nested=True`` each output row is ``{key: struct<keys>, value:
    struct<out_names>}``; neither struct is ever null, a null key value
    appears as a struct with a null field. With ``nested=False`` the same
    fields are returned flat.
    """
    if not keys:
        raise ValueError("at least one grouping key is needed")
    names = [out for _, _, out in aggregates]
    if len(set(n.lower() for n in list(keys) + names)) != len(keys) + len(names):
        raise ValueError("duplicate output names in grouping")
    grouped = df.groupBy(*[as_column(k) for k in keys]).agg(
        *[fn(as_column(field)).alias(out) for field, fn, out in aggregates]
    )
    if not nested:
        return grouped
    return grouped.select(
        F.struct(*[as_column(k) for k in keys]).alias("key"),
        F.struct(*[as_column(n) for n in names]).alias("value"),
    )
