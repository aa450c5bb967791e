"""A document quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector. The vector of a word is the
sum of the index vectors of its neighbours over the whole corpus, so words used
alike get like vectors. Words are folded into 8,192 buckets by a hash, and those
of a bucket share both vectors. Each token counts twice, as a word and as a shape (how
letters, digits and marks follow one another), for rare words say little by
themselves. The pooled vectors of a document go through a small network with
one hidden layer, whose probabilities are calibrated with a temperature.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_lake.llm.labelled import WordTable, labelled_texts, sigmoid

BUCKETS = 1 << 13
SIZE = 32
SPIKES = 2
HIDDEN = 32
STEPS = 400
SEED = 7
DOCS = 200
SHAPES = ((re.compile(r"[^\W\d_A-ZÀ-Þ]+"), "a"), (re.compile("[A-ZÀ-Þ]+"), "A"), (re.compile(r"\d+"), "0"))


def _buckets(words: list[str]) -> np.ndarray:
    """Two table rows per token: one for the word, one for its shape."""
    found = np.empty((len(words), 2), np.int64)
    for at, word in enumerate(words):
        shape = word
        for pattern, sign in SHAPES:
            shape = pattern.sub(sign, shape)
        found[at, 0] = zlib.crc32(word.lower().encode("utf-8", "replace")) % BUCKETS
        found[at, 1] = BUCKETS + zlib.crc32(shape.encode("utf-8", "replace")) % BUCKETS
    return found


TOKENS = WordTable(_buckets)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens' table rows, and where each text's tokens end."""
    split = [(text or "").split() for text in texts]
    ends = np.cumsum([len(words) for words in split])
    return TOKENS.look_up([word for words in split for word in words]), ends


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(SEED)
    places = rng.integers(0, SIZE, (2 * BUCKETS, SPIKES))
    return places, rng.choice([-1.0, 1.0], (2 * BUCKETS, SPIKES))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of unit length for all table rows, from every text of ``docs``.

    Each task adds up its texts and gives a row per used table row; Spark sums
    them. What reaches the driver has a fixed size.
    """
    columns = [f"v{i}" for i in range(SIZE)]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, signs = _index_vectors()
        total = np.zeros(2 * BUCKETS * SIZE)
        for batch in batches:
            for at in range(0, len(batch), DOCS):
                rows, ends = _tokens(list(batch["text"].iloc[at : at + DOCS]))
                inner = np.ones(max(len(rows) - 1, 0), bool)
                inner[ends[(ends > 0) & (ends < len(rows))] - 1] = False
                left, right = rows[:-1][inner], rows[1:][inner]
                for a, b in ((left, right), (right, left)):
                    for i in range(2):
                        near = b[:, 1 - i]
                        for spike in range(SPIKES):
                            cell = a[:, i] * SIZE + places[near, spike]
                            total += np.bincount(cell, signs[near, spike], len(total))
        table = total.reshape(-1, SIZE)
        used = np.flatnonzero(table.any(axis=1))
        yield pd.DataFrame(table[used], columns=columns).assign(bucket=used)

    schema = ", ".join(f"{c} double" for c in columns) + ", bucket long"
    sums = (
        docs.select("text")
        .mapInPandas(gather, schema)
        .groupBy("bucket")
        .agg(*[F.sum(c).alias(c) for c in columns])
        .toPandas()
    )
    table = np.zeros((2 * BUCKETS, SIZE), np.float32)
    table[sums["bucket"].to_numpy(np.int64)] = sums[columns].to_numpy()
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word and shape vectors; zeros without words."""
    rows, ends = _tokens(texts)
    counts = np.diff(ends, prepend=0)
    found = np.zeros((len(texts), 4 * SIZE), np.float32)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (ends - counts)[full]
        for i in range(2):
            values = vectors[rows[:, i]]
            mean = np.add.reduceat(values, starts) / counts[full, None]
            square = np.add.reduceat(values * values, starts) / counts[full, None]
            spread = np.sqrt(np.maximum(square - mean * mean, 0))
            found[full, 2 * i * SIZE : (2 * i + 2) * SIZE] = np.hstack([mean, spread])
    return found


@dataclass
class Network:
    """One hidden layer; ``temperature`` divides the output before the sigmoid."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.centre) / self.scale @ a + b) @ c + d[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x) / self.temperature)


def _loss(margin: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, margin) - y * margin))


def train(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit on four fifths of the rows and calibrate on the rest."""
    rng = np.random.default_rng(SEED)
    order = rng.permutation(len(x))
    tuned, fitted = order[: len(x) // 5], order[len(x) // 5 :]
    net = Network(
        x[fitted].mean(axis=0),
        x[fitted].std(axis=0) + 1e-3,
        [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)],
    )
    z, target = (x[fitted] - net.centre) / net.scale, y[fitted]
    first = [np.zeros_like(w) for w in net.weights]
    second = [np.zeros_like(w) for w in net.weights]
    for step in range(1, STEPS + 1):
        a, b, c, d = net.weights
        hidden = np.tanh(z @ a + b)
        error = (sigmoid(hidden @ c + d[0]) - target) / len(z)
        inner = np.outer(error, c) * (1 - hidden**2)
        slopes = [z.T @ inner + 1e-4 * a, inner.sum(axis=0), hidden.T @ error + 1e-4 * c, error.sum(keepdims=True)]
        for w, slope, m, v in zip(net.weights, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(tuned):
        margin = net.margin(x[tuned])
        net.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: _loss(margin / t, y[tuned]))
    return net


def score_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 8000
) -> DataFrame:
    """Add ``score``, the probability that a document's label is 1.

    ``labels`` (``doc_id`` and the label) are those to learn from; at most
    ``most`` of them are used, chosen by a hash. Word vectors come from all of
    ``docs``. Null and empty texts are scored too, as texts without words. If
    the labels are all alike or match no document, every score is their mean,
    or 0.5 without any. An older column ``score`` is replaced.
    """
    vectors = word_vectors(docs)

    def vectorise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), DOCS):
                part = batch.iloc[at : at + DOCS]
                yield pd.DataFrame(
                    {"x": list(pooled(list(part["text"]), vectors)), "label": part["label"]}
                )

    sample = (
        labelled_texts(docs, labels, label, most)
        .mapInPandas(vectorise, "x array<float>, label double")
        .toPandas()
    )
    y = sample["label"].to_numpy(float)
    if len(set(y)) < 2:
        return docs.withColumn("score", F.lit(float(y[0]) if len(y) else 0.5))
    order = np.lexsort(np.stack(sample["x"]).T)
    net = train(np.stack(sample["x"]).astype(float)[order], y[order])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [list(texts.iloc[at : at + DOCS]) for at in range(0, len(texts), DOCS)]
            scores = [net.score(pooled(part, vectors)) for part in parts]
            yield pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return docs.withColumn("score", score("text"))
