"""Learning from labelled documents: a bounded sample, and a table for words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """The texts (``text``, ``label``) of at most ``most`` labelled ids.

    The ids are chosen by a hash, so reruns agree. Only this list is broadcast.
    An id with several labels counts as 1 if any of them is 1.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


class WordTable:
    """Numbers words as they appear and keeps values for each.

    ``values(words)`` gives one row per new word. The table starts anew once it
    holds ``most`` words, which bounds its memory and changes no result.
    """

    def __init__(self, values: Callable[[list[str]], np.ndarray], most: int = 500_000):
        self.values, self.most = values, most
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.rows: np.ndarray | None = None

    def look_up(self, words: list[str]) -> np.ndarray:
        """The values of each word, as rows."""
        if len(self.known) > self.most:
            self.clear()
        new = list(dict.fromkeys(w for w in words if w not in self.known))
        if new or self.rows is None:
            rows, used = self.values(new), len(self.known)
            if self.rows is None or used + len(new) > len(self.rows):
                grown = np.zeros((2 * (used + len(new)) + 1, *rows.shape[1:]), rows.dtype)
                if self.rows is not None:
                    grown[:used] = self.rows[:used]
                self.rows = grown
            self.rows[used : used + len(new)] = rows
            self.known.update(zip(new, range(used, used + len(new))))
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return self.rows[numbers]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
