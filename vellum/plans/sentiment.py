"""A text classifier for review sentiment, trained on star ratings.

Features are hashed word tokens plus character bigrams of runs of Chinese
or Japanese script (which has no spaces between words), weighted by inverse
document frequency; the model is a class-weighted logistic regression. Both
training and scoring are Spark ML stages: feature hashing needs no
vocabulary pass, and the regression aggregates gradients across executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.dedup import latest_snapshots
from vellum.sources.tables import read_table

HASH_FEATURES = 1 << 18
POSITIVE_RATINGS = ("4", "5")
NEGATIVE_RATINGS = ("1", "2")
HELD_OUT_ENDINGS = ("0", "1", "2")
_CJK = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]"


def text_tokens(text: Column) -> Column:
    """Lower-cased word tokens, plus character bigrams of CJK script."""
    lowered = F.lower(text)
    words = F.array_remove(F.split(lowered, r"[^\p{L}\p{N}]+"), "")
    cjk = F.regexp_replace(lowered, r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]+", " ")
    runs = F.array_remove(F.split(cjk, " "), "")
    bigrams = F.flatten(
        F.transform(
            runs,
            lambda run: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(run) - 1, F.lit(1))),
                lambda i: F.substring(run, i, 2),
            ),
        )
    )
    return F.concat(words, bigrams)


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Latest snapshots with a clear sentiment label and some text."""
    latest = latest_snapshots(reviews.select("review_id", "ingested_at", "star_rating", "review_body"))
    kept = latest.where(
        F.col("star_rating").isin(*POSITIVE_RATINGS, *NEGATIVE_RATINGS)
        & F.col("review_body").isNotNull()
        & (F.col("review_body") != "")
    )
    return kept.select(
        "review_id",
        text_tokens(F.col("review_body")).alias("tokens"),
        F.col("star_rating").isin(*POSITIVE_RATINGS).cast("double").alias("label"),
    )


def train_sentiment_model(train: DataFrame):
    """Fit hashing, IDF and a class-balanced logistic regression."""
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    total = float(sum(counts.values()))
    weight = F.when(F.col("label") == 1.0, total / (2 * counts.get(1.0, 1))).otherwise(total / (2 * counts.get(0.0, 1)))
    weighted = train.withColumn("weight", weight)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.001),
        ]
    )
    return pipeline.fit(weighted)


def score_reviews(model, docs: DataFrame) -> DataFrame:
    """Score texts with a fitted model: probability of the positive class, and whether it is at least 0.5."""
    scored = model.transform(docs)
    score = vector_to_array(F.col("probability"))[1]
    return scored.select("review_id", score.alias("score"), (score >= 0.5).alias("positive"))


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled reviews whose id does not end in 0, 1 or 2; score the rest."""
    labelled = labelled_reviews(read_table(spark, data_dir, "reviews"))
    held_out = F.substring(F.col("review_id"), -1, 1).isin(*HELD_OUT_ENDINGS)
    model = train_sentiment_model(labelled.where(~held_out))
    return score_reviews(model, labelled.where(held_out))
