"""Column expressions that validate, parse and convert review fields.

Everything here returns a ``Column`` so it runs inside the JVM, takes part in
whole-stage code generation and, where the expression allows it, is pushed
down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.columns import as_column

# The one-character texts a star rating may take. Anything else (white space,
# a newline, a sign, a leading zero, a decimal point, a full-width digit, null)
# makes the rating invalid.
VALID_RATINGS = ("1", "2", "3", "4", "5")

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def filter_full_match(col, pattern: str) -> Column:
    """True when ``col`` is not null and the *whole* string matches ``pattern``.

    ``rlike`` alone searches, and ``^...$`` lets a trailing newline through,
    so the pattern is anchored with ``\\A`` and ``\\z``.
    """
    c = as_column(col)
    return c.isNotNull() & c.rlike(r"\A(?:" + pattern + r")\z")


def valid_rating(col="star_rating") -> Column:
    """True when the rating text is exactly one of ``1`` to ``5``.

    Written as ``isin`` so that Catalyst pushes it into the Parquet scan as an
    ``In`` filter; it is equivalent to a full match of ``[12345]``.
    """
    return as_column(col).isin(*VALID_RATINGS)


def filter_positive(col) -> Column:
    """True when ``col`` is not null and greater than zero."""
    c = as_column(col)
    return c.isNotNull() & (c > 0)


def valid_review(rating="star_rating", votes="total_votes") -> Column:
    """The validity rule of the product summary: a valid rating and votes above 0."""
    return valid_rating(rating) & filter_positive(votes)


def rejection_reason(rating="star_rating", votes="total_votes") -> Column:
    """``'bad_rating'``, else ``'no_votes'``, else null for a valid review."""
    return (
        F.when(~F.coalesce(valid_rating(rating), F.lit(False)), F.lit("bad_rating"))
        .when(~F.coalesce(filter_positive(votes), F.lit(False)), F.lit("no_votes"))
    )


def cast_to_string(col) -> Column:
    """Any value to its text form; null stays null."""
    return as_column(col).cast("string")


def parse_int_default(col, message: str = "not a base-10 32-bit integer") -> Column:
    """Strict base-10 parse of text to a 32-bit integer.

    Null gives 0. Otherwise the text must be an optional sign followed by
    ASCII digits with no white space anywhere and must fit in 32 bits; any
    other text raises an error, whatever the session's ANSI setting.
    """
    c = as_column(col).cast("string")
    return (
        F.when(c.isNull(), F.lit(0))
        .when(parse_int_ok(c), c.try_cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(message + ": "), c)))
    )


def parse_int_ok(col) -> Column:
    """True when :func:`parse_int_default` succeeds on a non-null text."""
    c = as_column(col).cast("string")
    return c.rlike(r"\A[+-]?[0-9]+\z") & c.try_cast("int").isNotNull()


def parse_int_or_null(col) -> Column:
    """The strict parse without failing: null gives 0, bad text gives null."""
    c = as_column(col).cast("string")
    return F.when(c.isNull(), F.lit(0)).when(parse_int_ok(c), c.try_cast("int"))


def rating_value(col="star_rating") -> Column:
    """The integer rating when the text is valid, else null. Never raises."""
    c = as_column(col)
    return F.when(valid_rating(c), c.try_cast("int"))


def guarded_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` in double precision, null when the
    denominator is 0 or either side is null. The result is not clamped."""
    n = as_column(numerator)
    d = as_column(denominator)
    return F.when(d != 0, n / d.cast("double"))


def checked_int(col, message: str = "integer overflow") -> Column:
    """Narrow a 64-bit value to a 32-bit integer, raising when it does not fit.

    Works the same with ANSI mode on or off, unlike a plain cast.
    """
    c = as_column(col)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c.between(INT_MIN, INT_MAX), c.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(message + ": "), c.cast("string"))))
    )
