"""How far a language's sources differ in the words they use.

A language keeps the terms that occur in enough of its documents. Every source
gives each kept term a price, its smoothed share of the source's terms in
billionths. Two sources differ by the prices' differences, summed over all kept
terms. The same prices show which terms a source uses more than its language does.

Each pair of sources is a task of its own. It gets both sources' terms as lists
sorted by term, finds the common ones by galloping through the longer list, and
prices common, one-sided and absent terms. A pair counts for both of its sources.
Long lists are cut by term into slices of bounded length, which are priced apart
and added up, so no task holds a whole vocabulary.

Null texts, languages and sources count as empty. A source without kept terms
takes part with prices for absent terms. A language without kept terms has
distances of 0. Repeated rows count each. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.byte_words import LETTERS, words_of
from vellum.llm.word_runs import slices
from vellum.operators.pairs import pairs_within

#: Added to every count, so that absent terms have a price.
SMOOTHING = 5
BILLION = 1_000_000_000
#: Terms in one slice of a source's list, about.
SLICE_TERMS = 1 << 18
_TEXT_BYTES = 4 << 20


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text", _TEXT_BYTES)):
        terms, term, row = words_of(batch["text"], LETTERS, lower=True)
        source = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"])
        names: dict[tuple, int] = {}
        group = np.array([names.setdefault(tuple(s.values()), len(names)) for s in source.to_pylist()], np.int64)
        in_row, n = np.unique(row * len(terms) + term, return_counts=True)
        row, term = np.divmod(in_row, max(len(terms), 1))
        found, place = np.unique(group[row] * len(terms) + term, return_inverse=True)
        group, term = np.divmod(found, max(len(terms), 1))
        langs, sources = (pa.array([name[k] for name in names], pa.string()) for k in range(2))
        yield pa.RecordBatch.from_pydict({
            "lang": langs.take(pa.array(group)),
            "source": sources.take(pa.array(group)),
            "term": terms.take(pa.array(term)).cast(pa.large_string()).cast(pa.string()),
            "n": np.bincount(place, n, len(found)).astype(np.int64),
            "docs": np.bincount(place, minlength=len(found)),
        })


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: how often a source has a term, and in how many documents."""
    counted = docs.select("lang", "source", "text").mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def price(n: str, total: str, terms: str) -> Column:
    """The price of a term with ``n`` of ``total`` occurrences over ``terms`` terms, in exact integers."""
    share = f"({n} + {SMOOTHING}) * cast({BILLION} as decimal(20, 0)) div (cast({total} as decimal(20, 0)) + {SMOOTHING} * {terms})"
    return F.expr(f"1 + {share}")


def common_places(short: np.ndarray, long: np.ndarray, stride: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Where the values common to two sorted lists stand in each. Each stretch of
    the short list gallops on from where the last one ended in the long list."""
    ours, theirs, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for start in range(0, len(short), stride):
        part, leap = short[start : start + stride], stride
        while at + leap < len(long) and long[at + leap] < part[-1]:
            leap *= 2
        window = long[at : at + leap + 1]
        place = np.searchsorted(window, part)
        hit = np.flatnonzero(place < len(window))
        hit = hit[window[place[hit]] == part[hit]]
        ours.append(hit + start)
        theirs.append(place[hit] + at)
        at += int(place[-1])
    return np.concatenate(ours), np.concatenate(theirs)


def _pair_distance(ours: pa.Table, theirs: pa.Table) -> pa.Table:
    """The distance of two sources over one slice, each given as a row."""
    one, other = (side.drop_columns(["list"]).to_pylist()[0] for side in (ours, theirs))
    lists = [side["list"].combine_chunks().flatten() for side in (ours, theirs)]
    (ids, prices), (other_ids, other_prices) = ([column.to_numpy() for column in part.flatten()] for part in lists)
    if len(ids) > len(other_ids):
        place, other_place = common_places(other_ids, ids)[::-1]
    else:
        place, other_place = common_places(ids, other_ids)
    both = np.abs(prices[place] - other_prices[other_place]).sum()
    one_sided = np.abs(np.delete(prices, place) - other["none"]).sum() + np.abs(np.delete(other_prices, other_place) - one["none"]).sum()
    absent = one["terms"] - len(ids) - len(other_ids) + len(place)
    value = int(both + one_sided) + absent * abs(one["none"] - other["none"])
    return pa.table({"lang": [one["lang"]], "a": [one["source"]], "b": [other["source"]], "value": [value]})


def source_divergence(docs: DataFrame, least_docs: int, top_terms: int) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of ``docs``
    (``lang``, ``source``, ``text``). In part ``pair`` the items are the
    language's other sources by their distance, in part ``term`` the
    ``top_terms`` terms by how far their price exceeds the language's. A
    language keeps the terms of at least ``least_docs`` documents."""
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = term_counts(docs).checkpoint()
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("of_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    # Ids are read back from the checkpoint, so they stay the same.
    kept = kept.select("lang", "term", "of_lang", F.monotonically_increasing_id().alias("id")).checkpoint()
    used = counts.drop("docs").join(kept, ["lang", "term"]).checkpoint()

    langs = kept.groupBy("lang").agg(F.sum("of_lang").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.na.fill(0, ["total", "lang_total", "terms"]).checkpoint()
    priced = used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "id", price("n", "total", "terms").alias("price"), price("of_lang", "lang_total", "terms").alias("lang_price")
    )

    own = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    over = priced.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("price") - F.col("lang_price")).alias("value"))
    typical = over.where("value > 0").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= top_terms)

    most = sources.agg(F.max("terms")).first()[0] or 0
    parts = -(-most // SLICE_TERMS) or 1
    place = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    lists = priced.groupBy("lang", "source", place.alias("slice")).agg(F.array_sort(F.collect_list(F.struct("id", "price"))).alias("list"))
    sizes = kept.groupBy("lang", place.alias("slice")).agg(F.count(F.lit(1)).alias("terms"))
    every = sources.select("lang", "source", F.when(F.col("terms") > 0, price("0", "total", "greatest(terms, 1)")).otherwise(0).alias("none"))
    every = every.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("slice")).join(sizes, ["lang", "slice"], "left").na.fill(0, ["terms"])
    sides = every.join(lists, ["lang", "source", "slice"], "left").withColumn("list", F.coalesce("list", F.array().cast("array<struct<id:long,price:long>>")))

    group = F.struct("lang", "source")
    pairs = pairs_within(sources.select("lang", group.alias("of")), "lang", "of").select("a.lang", F.col("a.source").alias("a"), F.col("b.source").alias("b"))
    first, second = (sides.join(pairs.withColumn("source", F.col(side)), ["lang", "source"]) for side in "ab")
    keys = ["lang", "a", "b", "slice"]
    distance = first.groupBy(*keys).cogroup(second.toDF(*second.columns).groupBy(*keys)).applyInArrow(_pair_distance, "lang string, a string, b string, value long")
    summed = distance.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.array(*(F.struct(F.col(x).alias("source"), F.lit("pair").alias("part"), F.col(y).alias("item")) for x, y in ("ab", "ba")))
    apart = summed.select("lang", F.inline(ways), "value").withColumn("rank", F.row_number().over(own))
    return apart.unionByName(typical).select("lang", "source", "part", "item", "value", "rank")
