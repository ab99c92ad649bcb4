"""Near-duplicate text pairs by MinHash with banding, verified exactly.

1. A text's shingles are its distinct runs of ``k`` consecutive words, kept as
   64-bit hashes (``xxhash64``, in the JVM).
2. Texts with the *same* shingle set are grouped first; every pair inside
   such a group has similarity 1. Only one representative per group goes
   through the candidate search, so a text copied many times does not flood
   the banding step.
3. Each representative gets ``bands * rows`` MinHash values from universal
   hashes ``(a * x + b) mod p`` of its shingles, computed with numpy in an
   Arrow-batched UDF. A pair is a candidate when all ``rows`` values of some
   band agree; with 20 bands of 5 rows, a pair at Jaccard 0.8 is a candidate
   with probability 0.9996.
4. Candidates are verified with their exact Jaccard index from the shingle
   sets; verified group pairs are expanded to their member texts.

Groups of any size are paired in blocks, so that the pairs of a text copied
thousands of times, or of a crowded bucket, are formed by many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.operators.joins import broadcast_if_small
from vellum.operators.pairs import pairs_within
from vellum.sources.workspace import ensure_checkpoint_dir

DEFAULT_BANDS = 20
DEFAULT_ROWS = 5


def words_of(text: Column) -> Column:
    """Lower-cased text split on Unicode white space (empty for null)."""
    return F.coalesce(F.array_remove(F.split(F.lower(text), r"(?U)\s+"), ""), F.array().cast("array<string>"))


def with_shingles(docs: DataFrame, text_col: str, k: int = 3, out: str = "sh") -> DataFrame:
    """Add the hashes of the distinct runs of ``k`` words of ``text_col``
    (compiled n-gram transformer, no per-row Python)."""
    from pyspark.ml.feature import NGram

    worded = docs.withColumn("_words", words_of(F.col(text_col)))
    grams = NGram(n=k, inputCol="_words", outputCol="_grams").transform(worded)
    return grams.withColumn(out, F.array_distinct(F.transform("_grams", lambda gram: F.xxhash64(gram)))).drop("_words", "_grams")


# Universal hashing modulo a prime just above 2**32; coefficients are drawn
# once from a fixed seed so signatures are reproducible.
MINHASH_PRIME = 4294967311
MINHASH_SEED = 20240611


def minhash_udf(n: int):
    """Arrow-batched UDF: shingle hashes to ``n`` MinHash values.
    ``(a * x + b) mod p`` is applied to all hashes of a text at once with numpy
    and minimised per coefficient pair."""
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(MINHASH_SEED)
    a = rng.integers(1, 2**32 - 1, size=n, dtype=np.uint64)
    b = rng.integers(0, MINHASH_PRIME, size=n, dtype=np.uint64)

    def signatures(shingle_sets: pd.Series) -> pd.Series:
        import numpy as np

        out = []
        for shingles in shingle_sets:
            if shingles is None or len(shingles) == 0:
                out.append(np.full(len(a), -1, dtype=np.int64))
                continue
            x = (np.asarray(shingles, np.int64).view(np.uint64) & np.uint64(0xFFFFFFFF))[None, :]
            values = (a[:, None] * x + b[:, None]) % np.uint64(MINHASH_PRIME)
            out.append(values.min(axis=1).astype(np.int64))
        return pd.Series(out)

    return F.pandas_udf(signatures, "array<bigint>")


def minhash_signature(shingles: Column, n: int) -> Column:
    """``n`` MinHash values of a shingle set."""
    return minhash_udf(n)(shingles)


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard index of two arrays of distinct values."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_pairs(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float = 0.8,
    k: int = 3,
    min_words: int = 10,
    bands: int = DEFAULT_BANDS,
    rows: int = DEFAULT_ROWS,
) -> DataFrame:
    """Pairs ``(id_a < id_b, similarity)`` of texts whose shingle sets have a
    Jaccard index of at least ``threshold``; texts under ``min_words`` words
    are skipped."""
    text = F.col(text_col)
    kept = docs.where(text.isNotNull() & (F.size(words_of(text)) >= min_words)).select(
        F.col(id_col).alias("id"), text.alias("text")
    )
    spark = docs.sparkSession
    kept = kept.repartition("id")
    shingled = with_shingles(kept, "text", k).select("id", "sh")
    # The shingle sets feed the grouping, the signatures and the exact check;
    # they are checkpointed once so the texts are split and hashed once.
    ensure_checkpoint_dir(spark)
    sorted_hashes = F.array_join(F.array_sort("sh").cast("array<string>"), " ")
    keyed = shingled.withColumn("set_key", F.unhex(F.sha2(sorted_hashes, 256))).checkpoint()
    members = keyed.select("set_key", "id")
    reps = keyed.groupBy("set_key").agg(F.first("sh").alias("sh"))

    signed = reps.select("set_key", minhash_signature(F.col("sh"), bands * rows).alias("sig"))
    band_keys = F.array(*(F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)) for b in range(bands)))
    banded = signed.select("set_key", band_keys.alias("buckets")).checkpoint()
    buckets = banded.select("set_key", F.explode("buckets").alias("bucket"))
    # Most buckets hold one text. Those go before any text's key is shuffled by bucket.
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket").checkpoint()
    met = buckets.join(broadcast_if_small(shared), "bucket").checkpoint()
    candidates = pairs_within(met, "bucket", "set_key").distinct()
    ra, rb = reps.toDF("a", "sh_a"), reps.toDF("b", "sh_b")
    verified = (
        candidates.join(ra, "a").join(rb, "b").select("a", "b", jaccard(F.col("sh_a"), F.col("sh_b")).alias("similarity"))
    ).where(F.col("similarity") >= threshold)
    across = verified.join(members.toDF("a", "x"), "a").join(members.toDF("b", "y"), "b").where("x != y")
    same = pairs_within(members, "set_key", "id").withColumn("similarity", F.lit(1.0))
    return (
        across.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "similarity")
        .unionByName(same)
        .toDF(f"{id_col}_a", f"{id_col}_b", "similarity")
    )
