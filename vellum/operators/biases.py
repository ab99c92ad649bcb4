"""Ridge-regularised additive biases: rating ≈ mu + b_item + b_user.

The objective is the sum of squared residuals plus ``lam`` times the sum of all
squared biases (mu is not penalised). It is strictly convex. For given item biases
the best mu and user biases have a closed form, so only the item biases are searched
for, by conjugate gradients:

    y_user   = sum of what the items leave of the user's ratings
    mu       = sum of lam * y_user / (n_user + lam) over the sum of lam * n_user / (n_user + lam)
    b_user   = (y_user - n_user * mu) / (n_user + lam)
    residual = for each item, the sum of what is left of its ratings, less lam * b_item

The matrix of that search is ``lam`` times the identity plus a positive one. So the
item biases are off by at most the residual's length over ``lam``, whatever the data,
and the search ends by that bound. Busy reviewers of busy products, which tie many
biases together, cost a few more rounds and no accuracy.

Each round joins the ratings once with a table of items and once with one of users,
and sums by group. Its small tables are checkpointed to the shared folder, which
keeps the lineage a lost executor would replay to one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.sources.workspace import ensure_checkpoint_dir


class _Ratings:
    """The ratings by item and user, ready to have mu and the user biases solved for."""

    def __init__(self, ratings: DataFrame, lam: float):
        self.lam = lam
        self.pairs = ratings.groupBy("i", "u").agg(F.count("r").alias("k"), F.sum("r").alias("r")).checkpoint()
        counted = self.pairs.groupBy("u").agg(F.sum("k").alias("n"))
        self.weight = counted.agg(F.sum(lam * F.col("n") / (F.col("n") + lam))).first()[0] or 1.0
        self.items = self.pairs.groupBy("i").agg(F.sum("k").alias("n")).checkpoint()

    def fit_users(self, value: Column, by_item: DataFrame | None = None) -> tuple[float, DataFrame]:
        """The best mu, and ``u, n, b`` with the best user biases, for ``value``, a
        pair's sum. ``value`` may use the columns of ``by_item``."""
        pairs = self.pairs if by_item is None else self.pairs.join(by_item, "i")
        users = pairs.groupBy("u").agg(F.sum("k").alias("n"), F.sum(value).alias("y")).checkpoint()
        mu = (users.agg(F.sum(self.lam * F.col("y") / (F.col("n") + self.lam))).first()[0] or 0.0) / self.weight
        return mu, users.select("u", "n", ((F.col("y") - F.col("n") * mu) / (F.col("n") + self.lam)).alias("b"))

    def left(self, own: Column, mu: float, users: DataFrame) -> DataFrame:
        """``i, left``: each item's sum of ``own`` without mu and the user biases."""
        rest = own - F.col("k") * (F.lit(mu) + F.col("b"))
        return self.pairs.join(users.select("u", "b"), "u").groupBy("i").agg(F.sum(rest).alias("left"))


def fit_biases(
    ratings: DataFrame, item: str, user: str, rating: str, lam: float = 10.0, tolerance: float = 1e-5
) -> tuple[float, DataFrame, DataFrame]:
    """``(mu, item_biases, user_biases)``; the bias tables have columns
    ``item, n, bias`` and ``user, n, bias``. No item bias is off by more than
    ``tolerance``. Without ratings, mu is 0."""
    ensure_checkpoint_dir(ratings.sparkSession)
    data = _Ratings(ratings.select(F.col(item).alias("i"), F.col(user).alias("u"), F.col(rating).cast("double").alias("r")), lam)
    scale = F.col("n") + lam
    state = data.items.join(data.left(F.col("r"), *data.fit_users(F.col("r"))), "i")
    state = state.select("i", "n", F.lit(0.0).alias("x"), F.col("left").alias("res"), (F.col("left") / scale).alias("way")).checkpoint()

    def sums(*values: Column) -> list[float]:
        return [total or 0.0 for total in state.agg(*(F.sum(v) for v in values)).first()]

    length, size = sums(F.col("res") ** 2, F.col("res") ** 2 / scale)
    while length**0.5 > tolerance * lam:
        step = F.col("k") * F.col("way")
        mu, users = data.fit_users(step, state.select("i", "way"))
        pulled = data.left(F.lit(0.0), mu, users)
        state = state.join(pulled, "i").withColumn("bent", F.col("left") + scale * F.col("way")).drop("left").checkpoint()
        far = size / sums(F.col("way") * F.col("bent"))[0]
        res = F.col("res") - far * F.col("bent")
        before = size
        length, size = sums(res**2, res**2 / scale)
        state = state.select("i", "n", (F.col("x") + far * F.col("way")).alias("x"), res.alias("res"), (res / scale + size / before * F.col("way")).alias("way"))
    mu, users = data.fit_users(F.col("r") - F.col("k") * F.col("x"), state.select("i", "x"))
    return (
        mu,
        state.select(F.col("i").alias(item), "n", F.col("x").alias("bias")),
        users.select(F.col("u").alias(user), "n", F.col("b").alias("bias")),
    )
