"""Drawing documents that resemble a target collection of texts.

Word runs are counted in hashed buckets, over the documents and over the target. A
document's weight is the sum over its runs of how much likelier their buckets are
in the target, and a random number that hangs on its id turns weights into a draw
without repetition. The last document drawn is found by a distributed quickselect:
pivots drawn at random are counted exactly until one of them has the wanted place.
Only the drawn documents are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_lake.llm.blocks import word_blocks
from headline_lake.operators.links import durable

BUCKETS = 10_000
LONGEST = 3
PIVOTS = 31

# ASCII characters other than letters and digits separate words; A-Z count as a-z.
PLAIN = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def features(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets of all runs of one to three words of a text. They come in blocks,
    each with the number of its words."""
    before: list[bytes] = []
    for words in word_blocks((text or b"").translate(PLAIN)):
        old, line = len(before), before + words
        before = line[1 - LONGEST :]
        spaced = [b" " + word for word in line]
        hashes = list(map(crc32, line))
        found = hashes[old:]
        for more in range(1, LONGEST):
            hashes = list(map(crc32, spaced[more:], hashes))
            found += hashes[max(0, old - more) :]
        yield len(words), np.array(found, dtype=np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for one in batch["text"]:
                for _, buckets in features(one):
                    total += np.bincount(buckets, minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    counted = texts.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
    found = np.zeros(BUCKETS, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket a thousand times the logarithm of how much likelier it is in the
    target, rounded down. One is added to every count."""
    own_total, target_total = int(own.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    pairs = zip(own.tolist(), target.tolist())
    gains = [floor(1000 * log((t + 1) * own_total / ((s + 1) * target_total))) for s, t in pairs]
    return np.array(gains, dtype=np.int64)


def nth_place(rows: DataFrame, n: int, seed: int = 42) -> tuple[int, int]:
    """The values of the ``n``-th row in the order of the two long columns of ``rows``.

    Each round draws pivots at random among the rows that are still possible, and
    counts how many rows lie before each and how many are equal to it. The nearest
    pivots on both sides bound the next round.
    """
    first, second = rows.columns

    def before(pivot: tuple[int, int]) -> Column:
        return (F.col(first) < pivot[0]) | ((F.col(first) == pivot[0]) & (F.col(second) < pivot[1]))

    def equal(pivot: tuple[int, int]) -> Column:
        return (F.col(first) == pivot[0]) & (F.col(second) == pivot[1])

    left, skipped = rows, 0
    while True:
        seed += 1
        drawn = left.orderBy(F.xxhash64(first, second, F.lit(seed))).limit(PIVOTS).collect()
        pivots = sorted({tuple(row) for row in drawn})
        counts = left.agg(*[F.count_if(c(p)) for p in pivots for c in (before, equal)]).first()
        low = high = None
        for number, pivot in enumerate(pivots):
            start = skipped + counts[2 * number]
            end = start + counts[2 * number + 1]
            if start < n <= end:
                return pivot
            if end < n:
                low, passed = pivot, end
            elif high is None:
                high = pivot
        if low is not None:
            left, skipped = left.where(~before(low) & ~equal(low)), passed
        if high is not None:
            left = left.where(before(high))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Number ``rows`` from 1 in the given order, in the column ``rank``.

    Rows are dealt to tasks by ranges of the order and numbered within them; only
    the sizes of the ranges meet in one place.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = durable(rows.repartitionByRange(tasks, *order).withColumn("part", F.spark_partition_id()))
    parts = dealt.groupBy("part").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return dealt.join(parts, "part").withColumn("rank", within + F.col("earlier")).drop("part", "earlier")


def resample(
    docs: DataFrame, target: DataFrame, share: tuple[int, int] = (5, 100), least_words: int = 20, seed: int = 42
) -> DataFrame:
    """Draw documents with a probability that grows with their likeness to ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Of the documents
    with ``least_words`` words or more, ``share`` (a fraction) are drawn, rounded down.
    Returns a row per document with ``doc_id``, ``n_words``, ``n_features`` (word runs),
    ``weight``, ``score`` and ``rank`` among the drawn, null for others; other columns
    are left out. Equal scores go by ``doc_id``, null last. Null and empty texts
    have no features and weigh 0. Rows alike in id and text have equal scores; where
    the draw ends among them, as many are drawn as fit. With an empty target,
    all unseen buckets count alike.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            n_words = n_features = weight = 0
            for words, buckets in features(text):
                n_words, n_features = n_words + words, n_features + len(buckets)
                weight += int(gains[buckets].sum())
            found.append((n_words, n_features, weight))
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    luck = F.floor(F.lit(-1000.0) * F.log(-F.log(drawn)))
    weighed = docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")
    scored = durable(weighed.withColumn("score", F.col("weight") + luck))
    eligible = F.col("n_words") >= least_words
    n = scored.where(eligible).count() * share[0] // share[1]
    none = scored.withColumn("rank", F.lit(None).cast("long"))
    if not n:
        return none
    place = [-F.col("score"), F.coalesce("doc_id", F.lit((1 << 63) - 1))]
    last = nth_place(scored.where(eligible).select(place[0].alias("a"), place[1].alias("b")), n)
    wins = eligible & ((place[0] < last[0]) | ((place[0] == last[0]) & (place[1] <= last[1])))
    winners = ranked(scored.where(wins), *place)
    winners = winners.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")).cast("long"))
    return winners.unionByName(none.where(~wins))
