"""A toxicity classifier on a string kernel that looks past gaps.

Two words are alike if they share subsequences of three characters; each counts
less the more characters it stretches over. So a mark or letter put into an
insult changes little. A word is written in terms of its likeness to a few
landmark words (Nyström), a sentence is the sum of its words, and a linear
support vector machine separates toxic sentences from others. Labels are given
per document, so in a toxic document the sentence that looks worst is the one
held to be toxic, and fitting and choosing alternate. The probability of a
document comes from its worst sentences and from how many look toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_lake.llm.labelled import WordTable, labelled_texts, sigmoid

CODES = 64
REACH = 4
DECAY = 0.5
POWER = 3
LANDMARKS = 120
ROUNDS = 5
DOCS = 200
TRAINING_WORDS = 40_000
PART = 8192
LETTER_BY_LETTER = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")
SENTENCE_END = re.compile(r"[.!?]\W*$")


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All subsequences of three characters: word, subsequence and weight, in
    the order of the words.

    Characters are numbered into 64 classes, after a mark for the word's start.
    A word's weights have length one.
    """
    text = np.frombuffer("".join("\x00" + w for w in words).encode("utf-32-le", "replace"), "<u4")
    codes = np.where(text == 0, 0, 1 + text % (CODES - 1)).astype(np.int32)
    owner = np.repeat(np.arange(len(words)), [len(word) + 1 for word in words])
    codes, places = np.pad(codes, (0, REACH)), np.pad(owner, (0, REACH), constant_values=-1)
    size = len(owner)
    steps = list(combinations(range(1, REACH + 1), 2))
    triples = np.stack(
        [(codes[:size] * CODES + codes[i : size + i]) * CODES + codes[j : size + j] for i, j in steps],
        axis=1,
    )
    inside = np.stack([owner == places[j : size + j] for _, j in steps], axis=1)
    weights = inside * np.array([DECAY ** (j + 1) for _, j in steps])
    length = np.sqrt(np.bincount(owner, (weights**2).sum(axis=1), len(words)))
    weights /= np.maximum(length, 1e-9)[owner, None]
    return np.repeat(owner, len(steps))[inside.ravel()], triples[inside], weights[inside]


def split_words(text: str | None) -> list[str]:
    """Lower-case words; letters spelled out one by one are joined."""
    joined = LETTER_BY_LETTER.sub(lambda m: m[0].replace(" ", ""), (text or "").lower())
    return joined.split()


def sentence_numbers(ends: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Number sentences; a new one begins after a sentence's last word and at
    each document."""
    new = np.concatenate([[False], ends[:-1].astype(bool) | (docs[1:] != docs[:-1])])
    return np.cumsum(new)


@dataclass
class Landmarks:
    """Words that others are compared with. ``rows`` leads from a subsequence to
    its row in ``table``, which has the landmarks' weights as columns."""

    rows: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Landmarks:
        word, triple, weight = subsequences(words)
        used, place = np.unique(triple, return_inverse=True)
        rows = np.zeros(CODES**3, np.int32)
        rows[used] = np.arange(1, len(used) + 1)
        table = np.zeros((len(used) + 1, len(words)), np.float32)
        np.add.at(table, (place + 1, word), weight)
        return cls(rows, table)

    def likeness(self, words: list[str]) -> np.ndarray:
        found = np.zeros((len(words), self.table.shape[1]), np.float32)
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            word, triple, weight = subsequences(part)
            row = self.rows[triple]
            word, row, weight = word[row > 0], row[row > 0], weight[row > 0]
            if len(word):
                some, starts = np.unique(word, return_index=True)
                shared = self.table[row] * weight[:, None].astype(np.float32)
                found[at + some] = np.add.reduceat(shared, starts) ** POWER
        return found


def sentence_ends(words: list[str]) -> np.ndarray:
    return np.array([bool(SENTENCE_END.search(word[-9:])) for word in words], dtype=bool)


def summary(margin: np.ndarray, owner: np.ndarray, docs: int) -> np.ndarray:
    """What a document's sentence margins say: the worst three, and the share and
    number of sentences that look toxic."""
    found = np.zeros((docs, 5))
    found[:, :3] = -2
    order = np.lexsort((-margin, owner))
    place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    top = place < 3
    found[owner[order][top], place[top]] = np.clip(margin[order][top], -2, 4)
    bad = np.bincount(owner, margin > 0, docs)
    found[:, 3] = bad / np.maximum(np.bincount(owner, minlength=docs), 1)
    found[:, 4] = np.log1p(bad)
    return found


@dataclass
class ToxicityModel:
    """``weights`` are those of the landmarks; ``final`` turns a document's
    summary into its log odds."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    final: np.ndarray

    def word_values(self, words: list[str]) -> np.ndarray:
        """Per word its score and whether it ends a sentence."""
        score = self.landmarks.likeness(words) @ self.weights
        return np.column_stack([score, sentence_ends(words)])

    def score(self, texts: list[str | None], table: WordTable) -> np.ndarray:
        split = [split_words(text) for text in texts]
        docs = np.repeat(np.arange(len(texts)), [len(words) for words in split])
        margin, owner = np.zeros(0), docs
        if len(docs):
            values = table.look_up([word for words in split for word in words])
            sentence = sentence_numbers(values[:, 1], docs)
            margin = np.bincount(sentence, values[:, 0]) + self.bias
            owner = docs[np.unique(sentence, return_index=True)[1]]
        x = summary(margin, owner, len(texts))
        return sigmoid(x @ self.final[:-1] + self.final[-1])


def _separate(x: np.ndarray, y: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """A support vector machine with squared hinge loss on the chosen rows, by
    Newton steps over parts of them; both classes weigh the same. The last weight
    is the bias."""
    ones = {sign: max(int((chosen & (y == sign)).sum()), 1) for sign in (1, -1)}
    cost = np.where(chosen, np.where(y > 0, 5e3 / ones[1], 5e3 / ones[-1]), 0)
    w = np.zeros(x.shape[1] + 1)
    for _ in range(30):
        left, right = np.eye(len(w)), np.zeros(len(w))
        for at in range(0, len(x), PART):
            part = np.column_stack([x[at : at + PART], np.ones(len(x[at : at + PART]))])
            sign = y[at : at + PART]
            weighted = part * (cost[at : at + PART] * (sign * (part @ w) < 1))[:, None]
            left += weighted.T @ part
            right += weighted.T @ sign
        new = np.linalg.solve(left, right)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _landmarks(split: list[list[str]], toxic: np.ndarray) -> list[str]:
    """The words most typical of toxic documents, then the most usual ones."""
    counts = Counter(), Counter()
    for words, label in zip(split, toxic):
        counts[int(label)].update(set(words))
    clean, bad = max((toxic == 0).sum(), 1), max((toxic == 1).sum(), 1)
    contrast = {
        w: n / bad * np.log((n / bad) / ((counts[0][w] + 0.5) / clean)) for w, n in counts[1].items()
    }
    typical = sorted(contrast, key=lambda w: (-contrast[w], w))[: LANDMARKS * 3 // 4]
    usual = sorted(counts[0], key=lambda w: (-counts[0][w], w))
    return typical + [w for w in usual if w not in set(typical)][: LANDMARKS // 4]


def _log_odds(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ w)
        slope = x.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    split = [split_words(text) for text in texts]
    words = _landmarks(split, toxic)
    landmarks = Landmarks.of(words)
    values, vectors = np.linalg.eigh(landmarks.likeness(words))
    fit = values > 1e-3
    basis = vectors[:, fit] / np.sqrt(values[fit])
    basis = basis.astype(np.float32)
    table = WordTable(
        lambda new: np.column_stack([landmarks.likeness(new) @ basis, sentence_ends(new)]).astype(np.float32),
        most=TRAINING_WORDS,
    )
    sentences, owners = [], []
    for number, words in enumerate(split):
        rows = table.look_up(words)
        sentence = sentence_numbers(rows[:, -1], np.zeros(len(words)))
        starts = np.unique(sentence, return_index=True)[1]
        sentences.append(np.add.reduceat(rows[:, :-1], starts))
        owners.append(np.full(len(starts), number))
    x, owner = np.concatenate(sentences), np.concatenate(owners)
    del sentences
    bad = toxic[owner] == 1
    chosen = np.ones(len(x), bool)
    for _ in range(ROUNDS):
        w = _separate(x, np.where(bad, 1.0, -1.0), chosen)
        margin = x @ w[:-1].astype(np.float32) + w[-1]
        order = np.lexsort((-margin, owner))
        worst = order[np.unique(owner[order], return_index=True)[1]]
        chosen = ~bad
        chosen[worst] = True
    final = _log_odds(summary(margin, owner, len(texts)), toxic)
    return ToxicityModel(landmarks, basis @ w[:-1], float(w[-1]), final)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 6000
) -> DataFrame:
    """Add ``score``, the probability that a document is toxic.

    ``labels`` (``doc_id`` and the label) are those to learn from; at most
    ``most`` of them are used, chosen by a hash. Whole texts are scored, whatever
    their length; null and empty ones as texts without any toxic sentence. If
    the labels are all alike or match no words, every score is their mean, or 0
    without any. An older column ``score`` is replaced.
    """
    sample = labelled_texts(docs, labels, label, most).toPandas()
    sample = sample[sample["text"].fillna("").str.strip() != ""].sort_values(["text", "label"])
    toxic = sample["label"].to_numpy(float)
    if len(set(toxic)) < 2:
        return docs.withColumn("score", F.lit(float(toxic[0]) if len(toxic) else 0.0))
    model = train(list(sample["text"]), toxic)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(model.word_values)
        for texts in batches:
            parts = [list(texts.iloc[at : at + DOCS]) for at in range(0, len(texts), DOCS)]
            scores = [model.score(part, table) for part in parts]
            yield pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return docs.withColumn("score", score("text"))
