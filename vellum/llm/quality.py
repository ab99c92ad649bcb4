"""Scores the quality of texts from labelled examples.

Word vectors come from random indexing. Every word has a fixed sparse vector of a
few ones and minus ones, drawn from its hash. A word's own vector is the sum of
those of its neighbours in the whole corpus, so words used alike get like
vectors, also words that no labelled text holds. Tasks add up their texts' sums
in a table of fixed size, and the tables are added up by row.

A document is the mean of its words' vectors and the mean's length, which grows
when few words recur. A two-layer network turns that into a score. The network learns from a bounded sample of labelled documents. A part of
them is kept aside to set the temperature that makes its scores probabilities.

Words are runs of letters, of digits or of other marks; case counts. A null text
counts as empty. Texts without words share one score, which comes from the
labelled texts without words if there are any. Repeated rows are judged alike.
With no labels, every score is 0.5; with one label only, scores still lie between
0 and 1 but say little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.byte_words import LETTERS, words_of
from vellum.llm.word_runs import slices

#: Rows of the table of word vectors, which words share by their hash; the vectors' size; ones in a word's fixed vector.
ROWS, SIZE, ONES = 1 << 14, 32, 4
#: Values of a document: the mean vector, its length, and a mark for texts without words.
VALUES = SIZE + 2
#: Neighbours to each side that count.
REACH = 2
#: Labelled documents that the network learns from at most.
SAMPLE_ROWS = 20_000
HIDDEN, PASSES, BATCH, RATE, DECAY = 32, 40, 64, 0.003, 1e-4
_TEXT_BYTES = 1 << 20

KINDS = np.where(LETTERS, 1, 3).astype(np.uint8)
KINDS[[0x20, *range(0x09, 0x0E)]] = 0
KINDS[0x30:0x3A] = 2


def _fixed_vectors() -> np.ndarray:
    draw, table = np.random.default_rng(0), np.zeros((ROWS, SIZE), np.int32)
    places = draw.permuted(np.tile(np.arange(SIZE), (ROWS, 1)), axis=1)[:, :ONES]
    np.put_along_axis(table, places, draw.choice([-1, 1], (ROWS, ONES)).astype(np.int32), axis=1)
    return table


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's row in the table, and the text that it stands in."""
    import xxhash

    words, word, row = words_of(texts, KINDS)
    hashed = np.fromiter((xxhash.xxh64_intdigest(w) % ROWS for w in words.to_pylist()), np.int64, len(words))
    return hashed[word] if len(word) else word, row


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors over all of ``docs`` (``text``), each of length one."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed, table = _fixed_vectors(), np.zeros((ROWS, SIZE), np.int64)
        for batch in (part for whole in batches for part in slices(whole, "text", _TEXT_BYTES)):
            word, row = _words(batch["text"])
            around = np.zeros((len(word), SIZE), np.int32)
            for step in range(1, REACH + 1):
                together = (row[step:] == row[:-step])[:, None]
                around[step:] += fixed[word[:-step]] * together
                around[:-step] += fixed[word[step:]] * together
            if len(word):
                order = np.argsort(word, kind="stable")
                used, first = np.unique(word[order], return_index=True)
                table[used] += np.add.reduceat(around[order], first, axis=0)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, k]) for k in range(SIZE))], ["word", *(f"v{k}" for k in range(SIZE))])

    columns = [f"v{k}" for k in range(SIZE)]
    parts = docs.select("text").mapInArrow(add_up, "word long, " + ", ".join(f"{c} long" for c in columns))
    # At most ROWS rows.
    summed = parts.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    table = np.zeros((ROWS, SIZE))
    table[summed["word"].to_numpy()] = summed[columns].to_numpy()
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The ``VALUES`` of each text."""
    word, row = _words(texts)
    out = np.zeros((len(texts), VALUES), np.float32)
    if len(word):
        rows, first = np.unique(row, return_index=True)
        count = np.diff(np.append(first, len(word)))
        out[rows, :SIZE] = np.add.reduceat(vectors[word], first, axis=0) / count[:, None]
    out[:, SIZE] = np.linalg.norm(out[:, :SIZE], axis=1)
    out[:, SIZE + 1] = np.bincount(row, minlength=len(texts)) == 0
    return out


@dataclass
class QualityModel:
    """Word vectors, the scale of document vectors, and the network with its temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, documents: np.ndarray) -> np.ndarray:
        hidden, hidden_bias, out, out_bias = self.weights
        return np.maximum((documents - self.mean) / self.spread @ hidden + hidden_bias, 0) @ out + out_bias

    def scores(self, documents: np.ndarray) -> np.ndarray:
        return _chance(self.logits(documents) / self.temperature)


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _train(model: QualityModel, documents: np.ndarray, labels: np.ndarray) -> None:
    """Adam over the network's weights."""
    draw, x = np.random.default_rng(0), (documents - model.mean) / model.spread
    means, squares, step = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights], 0
    for _ in range(PASSES):
        for part in np.array_split(draw.permutation(len(x)), -(-len(x) // BATCH)):
            hidden, hidden_bias, out, out_bias = model.weights
            inner = np.maximum(x[part] @ hidden + hidden_bias, 0)
            miss = (_chance(inner @ out + out_bias) - labels[part]) / len(part)
            back = np.outer(miss, out) * (inner > 0)
            slopes = [x[part].T @ back + DECAY * hidden, back.sum(axis=0), inner.T @ miss + DECAY * out, miss.sum(keepdims=True)]
            step += 1
            for k, slope in enumerate(slopes):
                means[k] += 0.1 * (slope - means[k])
                squares[k] += 0.001 * (slope**2 - squares[k])
                model.weights[k] = model.weights[k] - RATE * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)


def _best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the scores fit ``labels`` best."""
    choices = np.geomspace(0.25, 8, 61)
    signed = np.where(labels > 0, -logits, logits)
    return float(min(choices, key=lambda t: np.logaddexp(0, signed / t).mean()))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from the texts of all ``docs`` (``doc_id``, ``text``) and from at most
    ``sample_rows`` of ``labels`` (``doc_id``, ``label`` 0 or 1; rows with another
    label or none are passed over), picked by a hash of the id."""
    vectors = word_vectors(docs)
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", _TEXT_BYTES)):
            rows = pooled(batch["text"], vectors)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(rows), pa.list_(pa.float32()))], ["label", "document"])

    rows = labelled.mapInArrow(pool, "label double, document array<float>").toPandas()
    documents = np.array(rows["document"].tolist(), np.float32).reshape(-1, VALUES)
    # The order of rows depends on the cluster, the model must not.
    order = np.lexsort((rows["label"].to_numpy(), *documents.T))
    documents, labels = documents[order], rows["label"].to_numpy()[order]
    draw = np.random.default_rng(0)
    weights = [draw.normal(0, (2 / VALUES) ** 0.5, (VALUES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if not len(labels):
        return QualityModel(vectors, np.zeros(VALUES), np.ones(VALUES), weights)
    model = QualityModel(vectors, documents.mean(axis=0), documents.std(axis=0) + 1e-3, weights)
    aside = draw.random(len(labels)) < 0.2
    if aside.all() or not aside.any():
        aside = np.zeros(len(labels), bool)
    _train(model, documents[~aside], labels[~aside])
    if aside.any():
        model.temperature = _best_temperature(model.logits(documents[aside]), labels[aside])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the ``score`` of ``text``, which replaces a column of that name."""
    docs = docs.drop("score")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", _TEXT_BYTES)):
            scores = model.scores(pooled(batch["text"], model.vectors))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(judge, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
