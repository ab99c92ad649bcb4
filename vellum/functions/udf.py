"""Caller-supplied Python functions as field predicates and converters.

Built-in column expressions are always preferred. When a caller has a plain
Python function, it is wrapped as an Arrow-batched UDF and marked
non-deterministic: Catalyst then keeps it where the caller put it instead of
moving later filters (for example a cast that would fail on rows this
predicate drops) below it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType


def udf_filter(fn: Callable[[object], bool]) -> Callable[[Column], Column]:
    """Wrap ``fn(value) -> bool`` as a predicate usable with ``filter_fields``.

    A null or raising result is treated by the caller's function itself; a
    ``None`` return counts as false.
    """
    wrapped = F.udf(fn, BooleanType(), useArrow=True).asNondeterministic()

    def predicate(col: Column) -> Column:
        return F.coalesce(wrapped(col), F.lit(False))

    return predicate


def udf_cast(fn: Callable[[object], object], return_type: DataType | str) -> Callable[[Column], Column]:
    """Wrap ``fn(value) -> value`` as a converter usable with ``cast_fields``.

    The function is called on nulls too, as a per-field converter would be.
    """
    wrapped = F.udf(fn, return_type, useArrow=True).asNondeterministic()

    def converter(col: Column) -> Column:
        return wrapped(col)

    return converter
