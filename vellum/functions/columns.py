"""Small helpers for naming and quoting columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a field name so dots and odd characters are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(col) -> Column:
    """Accept a ``Column`` or a plain field name (dots are not nesting)."""
    if isinstance(col, Column):
        return col
    return F.col(quote(col))
