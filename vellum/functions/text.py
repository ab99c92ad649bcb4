"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.columns import as_column

# Leading or trailing white space by Unicode rules.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(as_column(col), _EDGE_SPACE, "")


def fold_text(col) -> Column:
    """Strip white space at both ends and lower-case by Unicode rules."""
    return F.lower(strip_space(col))


def fold_code(col) -> Column:
    """Strip white space at both ends and upper-case: for short codes like ``' u'``."""
    return F.upper(strip_space(col))
