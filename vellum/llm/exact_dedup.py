"""Exact duplicate texts, with very frequent texts handled apart.

A Misra-Gries summary finds every digest that makes up more than a set share
of the rows. Counting those candidates exactly gives, for each, the row that
stays. That table has a bounded number of rows, so it is broadcast and settles
the frequent texts where they lie; all others meet by an ordinary shuffle in
groups of bounded share.

Null texts count as empty. Texts are equal when they are identical after each
run of ASCII white space became one space. The smallest id of a group stays;
of rows that repeat that id and text, all count as staying. A null id is larger
than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Texts with more than this share of all rows are settled by broadcast, so at most 1 / share are.
FREQUENT_SHARE = 0.005

#: White space that is not a single space already.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.coalesce(F.regexp_replace(text, _UNEVEN_SPACE, " "), F.lit(""))


def text_digest(text: Column) -> Column:
    """Equal for equal texts only."""
    return F.unhex(F.sha2(normalised(text), 256))


def frequent_digests(digests: DataFrame) -> DataFrame:
    """``digest, keep_id, group_size`` of each digest with more than
    ``FREQUENT_SHARE`` of the rows, and perhaps of some rarer ones. At most
    1 / ``FREQUENT_SHARE`` rows, by the summary's own size."""
    # As text, since the summary tells binary values apart that are equal.
    named = digests.select(F.hex("digest").alias("name"))
    candidates = named.stat.freqItems(["name"], FREQUENT_SHARE).select(F.explode("name_freqItems").alias("name"))
    found = digests.join(F.broadcast(candidates.select(F.unhex("name").alias("digest"))), "digest", "left_semi")
    return found.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of
    ``docs`` (``doc_id``, ``text``)."""
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest")).checkpoint()
    winners = frequent_digests(digests).checkpoint()
    frequent = digests.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    others = digests.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest", "doc_id", F.min("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    return frequent.unionByName(others).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
