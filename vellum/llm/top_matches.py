"""Exact top-k search by inner product with a three-phase uniform threshold.

A vector's score is the sum of its local scores on a few slices of the
components, so each slice gives every query a list of local scores. The search
runs in three phases:

1. Each task takes the best entries of every list and adds up their totals. The
   k-th best total of all tasks bounds the true k-th best from below.
2. That bound, shared out evenly over the slices, is the cutoff sent to all
   tasks. A vector below it on every slice cannot reach the bound.
3. Only vectors that clear the cutoff on some slice have their totals resolved,
   and each task returns its k best of those that reach the bound.

The lists are as large as all pairs of queries and vectors, so they are computed
in both phases rather than stored; what the cutoff saves is adding up, sorting
and sending. Queries and vectors meet in blocks of bounded size, so no task holds
all of either, and no pair of rows is ever shuffled.

Vectors that are null or hold a null or non-finite component take no part, nor
do rows without an id. Shorter vectors count as ending in zeros. Equal scores
rank by smaller id. A query is not compared with rows of its own id. An id with
several vectors is found once, by the one that scores best; as a query it is
answered once, for the vector that sorts first. With fewer than k candidates,
all return. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Two slices: with more, a high total needs less on each, and more vectors clear the cutoff.
SLICES = 2
#: Entries taken from each list, as a multiple of k. Deeper lists hold more of the best totals, which raises the bound.
LIST_DEPTH = 10
#: Rows in a block of vectors and of queries, and queries scored at a time; they bound a task's memory.
BLOCK_ROWS, QUERY_BLOCK_ROWS, QUERIES_AT_ONCE = 8_192, 16_384, 256
#: Below this, sums of products are exact in double precision.
_EXACT = 2.0**53
_LEAST = np.iinfo(np.int64).min // 2
_NOTHING = pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})


def usable(vector: Column) -> Column:
    """True for vectors whose components are all present and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def scaled(vector: Column, factor: int) -> Column:
    """Each component times ``factor``, rounded down to an integer."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    rows, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < rows[:, None]] = values
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < _EXACT:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _local_scores(queries: pa.Table, vectors: pa.Table, width: int) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Some queries at a time, with their scores by slice, query and vector, and
    marks for vectors of other ids than the query's own."""
    v, ids = _matrix(vectors["v"], width), vectors["vec_id"].to_numpy()
    parts = np.array_split(np.arange(width), SLICES)
    for start in range(0, len(queries) if len(ids) else 0, QUERIES_AT_ONCE):
        some = queries.slice(start, QUERIES_AT_ONCE)
        q = _matrix(some["query"], width)
        yield some, np.stack([_products(q[:, p], v[:, p]) for p in parts]), some["query_id"].to_numpy()[:, None] != ids


def listed(scores: np.ndarray, others: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and vector positions of the ``k * LIST_DEPTH`` best entries of each slice's list."""
    picked = np.zeros(others.shape, bool)
    depth = min(k * LIST_DEPTH, others.shape[1])
    for local in scores:
        best = np.argpartition(np.where(others, -local, -_LEAST), depth - 1, axis=1)[:, :depth]
        np.put_along_axis(picked, best, True, axis=1)
    return np.nonzero(picked & others)


def clearing(scores: np.ndarray, others: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Query and vector positions that reach an even share of the query's bound on some slice."""
    cutoff = -(-bound // SLICES)[:, None]
    return np.nonzero((scores >= cutoff).any(axis=0) & others)


def _best(queries: pa.Table, vectors: pa.Table, row: np.ndarray, column: np.ndarray, total: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best ids of each query among the given positions."""
    ids = vectors["vec_id"].to_numpy()[column]
    order = np.lexsort((-total, ids, row))
    row, ids, total = row[order], ids[order], total[order]
    # All vectors of an id are in one block; the best speaks for the id.
    first = np.append(True, (row[1:] != row[:-1]) | (ids[1:] != ids[:-1]))[: len(row)]
    row, ids, total = row[first], ids[first], total[first]
    order = np.lexsort((ids, -total, row))
    kept = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
    return pa.table({"query_id": queries["query_id"].to_numpy()[row[kept]], "vec_id": ids[kept], "score": total[kept]})


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows of ``vectors``
    (``vec_id``, integer array ``v``) for each row of ``queries`` (the same)."""
    # Equal rows would crowd others out of the lists.
    vectors = vectors.where("vec_id is not null").select("vec_id", "v").distinct()
    queries = queries.where("vec_id is not null").groupBy("vec_id").agg(F.min("v").alias("query"))
    n_vectors, longest = vectors.agg(F.count("v"), F.max(F.size("v"))).first()
    blocks, query_blocks = -(-n_vectors // BLOCK_ROWS) or 1, -(-queries.count() // QUERY_BLOCK_ROWS) or 1
    width = max(longest or 0, SLICES)
    found = "query_id long, vec_id long, score long"

    def block(of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    def meet(asked: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        """``answer`` of every block of queries with every block of vectors."""
        asked = asked.select("*", every(blocks).alias("b")).groupBy("q", "b")
        return asked.cogroup(dealt.groupBy("q", "b")).applyInArrow(answer, found)

    dealt = vectors.select("vec_id", "v", block(blocks).alias("b")).select("*", every(query_blocks).alias("q"))
    asked = queries.select(F.col("vec_id").alias("query_id"), "query", block(query_blocks).alias("q"))

    def best_listed(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        parts = [_NOTHING]
        for some, scores, others in _local_scores(queries, vectors, width):
            row, column = listed(scores, others, k)
            parts.append(_best(some, vectors, row, column, scores[:, row, column].sum(axis=0), k))
        return pa.concat_tables(parts)

    def best_clearing(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        parts = [_NOTHING]
        for some, scores, others in _local_scores(queries, vectors, width):
            bound = some["bound"].to_numpy()
            row, column = clearing(scores, others, bound)
            total = scores[:, row, column].sum(axis=0)
            enough = total >= bound[row]
            parts.append(_best(some, vectors, row[enough], column[enough], total[enough], k))
        return pa.concat_tables(parts)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    lists = meet(asked, best_listed).withColumn("rank", F.row_number().over(ranked))
    bounds = lists.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    # With fewer than k candidates there is no bound, and all of them count.
    bounded = asked.join(bounds, "query_id", "left").fillna(int(_LEAST), ["bound"])
    return (
        meet(bounded, best_clearing)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
