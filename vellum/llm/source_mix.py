"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Dividing it by the words the source
has gives the copies expected of each document. The whole part is allocated for
certain; the rest is the chance of one more copy. Documents rank by the odds of
a random number divided by the odds of their chance, and a source takes the
lowest-ranked until its target is met. Where one does not fit and leaves a gap
that matters, it is passed over, and those after it that fit are taken in turn.
One last document, of the size that fits best, closes the gap. The random numbers are hashes of document ids, so a rerun
draws the same sample.

A hot source never meets in one task: words are first added up over fixed bins
of the rank, and only the bin that a source's target falls into is ordered.

A null or blank text has size zero and adds nothing. A source without words has
target zero. Null is a source of its own, after all others. Rows that repeat an
id are taken or left together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.operators.joins import broadcast_if_small

#: Bins of the rank; the larger their number, the less of a source is sorted.
BINS = 4_096
#: A gap up to this share of the target is left to the last document.
SMALL_GAP = 0.0001


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's
    words, and the excess goes to the others by weight until none is above.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    weighed = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(most)).alias("limit"))
    # Sources reach their limits in the order of limit by weight. What is left for the rest, by
    # weight, grows as long as full sources are set aside and falls after that: the top is the level.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    words = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        weighed.withColumn("part", words / weights_left)
        .withColumn("level", F.max("part").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _rank(doc_id: Column, chance: Column, seed: int) -> Column:
    """The odds of the document's random number by the odds of its chance,
    brought into 0 to 1; 1 if there is no chance."""
    draw = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    ratio = draw / (1 - draw) * (1 - chance) / chance
    return F.when(chance > 0, ratio / (1 + ratio)).otherwise(1.0)


def _by_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    named = broadcast_if_small(table.withColumnRenamed("source", "of"))
    return rows.join(named, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def _fill(rows: DataFrame) -> DataFrame:
    """``source, upto, gap``: the rank up to which all documents of a source fit
    into its ``room``, and the room then left, from ``source, size, rank, bin, room``."""
    upto = Window.partitionBy("source").orderBy("bin")
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("room").alias("room"))
    bins = bins.withColumn("room", F.col("room") - F.sum("words").over(upto) + F.col("words")).checkpoint()
    last = (
        bins.where((F.col("room") >= 0) & (F.col("room") < F.col("words")))
        .groupBy("source")
        .agg(F.min("bin").alias("last_bin"), F.max("room").alias("room"))
        .checkpoint()
    )
    inside = _by_source(rows.drop("room"), last).where(F.col("bin") == F.col("last_bin"))
    filled = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    fits = F.col("filled") <= F.col("room")
    part = (
        inside.withColumn("filled", filled)
        .groupBy("source")
        .agg(
            F.coalesce(F.max(F.when(fits, F.col("rank"))), F.first("last_bin") / BINS).alias("upto"),
            (F.first("room") - F.coalesce(F.max(F.when(fits, F.col("filled"))), F.lit(0))).alias("gap"),
        )
    )
    left = F.min(F.col("room") - F.col("words"))
    whole = bins.groupBy("source").agg(F.lit(1.0).alias("upto"), left.alias("gap")).where("gap >= 0")
    return part.unionByName(whole).checkpoint()


def _taken_later(size: Column, rank: Column, fills: Column) -> Column:
    """Whether a document is among those taken after one that did not fit."""
    return F.exists(fills, lambda f: (rank > f["after"]) & (rank <= f["upto"]) & (size > 0) & (size <= f["room"]))


def sampling_plan(sizes: DataFrame, weights: Sequence[float], share: float, most: float, seed: int = 0) -> DataFrame:
    """One row for each source of ``sizes`` (``doc_id, source, size``): its
    target and what ``with_copies`` needs to tell which documents to take."""
    sizes = sizes.select("doc_id", "source", "size")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (
        source_targets(totals, weights, share, most)
        .withColumn("whole", F.floor(ratio + 1e-9))
        .withColumn("chance", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
        .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
        .checkpoint()
    )
    ranked = _by_source(sizes, targets.select("source", "chance", "wanted")).where("chance > 0").select(
        "doc_id", "source", "size", "wanted", _rank(F.col("doc_id"), F.col("chance"), seed).alias("rank")
    )
    ranked = ranked.withColumn("bin", F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1)))

    cut = _fill(ranked.withColumnRenamed("wanted", "room")).withColumnRenamed("upto", "cut")
    fills = F.array().cast("array<struct<after double, upto double, room double>>")
    cut = cut.withColumn("after", F.col("cut")).withColumn("fills", fills)
    # Ranks don't depend on sizes, so each turn is expected to rule out a constant share of what still fits.
    while True:
        fits = (F.col("rank") > F.col("after")) & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
        rest = _by_source(ranked, cut).where(fits & (F.col("gap") > SMALL_GAP * F.col("wanted")))
        if rest.isEmpty():
            break
        more = _fill(rest.select("source", "size", "rank", "bin", F.col("gap").alias("room"))).withColumnRenamed("gap", "new_gap")
        fill = F.array(F.struct("after", "upto", F.col("gap").alias("room")))
        cut = (
            _by_source(cut, more)
            .select(
                "source",
                "cut",
                F.coalesce("new_gap", "gap").alias("gap"),
                F.coalesce("upto", "after").alias("after"),
                F.when(F.col("upto").isNull(), F.col("fills")).otherwise(F.concat("fills", fill)).alias("fills"),
            )
            .checkpoint()
        )
    misfit = F.abs(F.col("size") - F.col("gap"))
    free = (F.col("rank") > F.col("cut")) & ~_taken_later(F.col("size"), F.col("rank"), F.col("fills"))
    closing = (
        _by_source(ranked, cut)
        .where(free & (misfit < F.col("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(misfit, "rank")).getField("rank").alias("closing"))
        .checkpoint()
    )
    return _by_source(_by_source(targets, cut.drop("gap", "after")), closing).drop("wanted").checkpoint()


def with_copies(docs: DataFrame, plan: DataFrame, size: Column, seed: int = 0) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, and ``size`` made of its columns) with its source's ``source_size`` and
    ``target``, and ``copies``, the times that the mix takes the document. They
    replace columns of these names."""
    kept = docs.drop("source_size", "target", "copies")
    mix = broadcast_if_small(plan.select(F.struct("*").alias("_mix")))
    rank = _rank(F.col("doc_id"), F.col("_mix.chance"), seed)
    taken = (rank <= F.col("_mix.cut")) | F.coalesce(rank == F.col("_mix.closing"), F.lit(False))
    taken = taken | F.coalesce(_taken_later(size, rank, F.col("_mix.fills")), F.lit(False))
    more = F.coalesce((F.col("_mix.chance") > 0) & taken, F.lit(False))
    return kept.join(mix, F.col("source").eqNullSafe(F.col("_mix.source")), "left").select(
        *kept.columns, "_mix.source_size", "_mix.target", (F.col("_mix.whole") + more.cast("long")).alias("copies")
    )
