"""Phrases whose words stand together far more often than apart.

Each task counts word sequences in a trie of their first words, whose leaves are
hash containers of what follows. A container that grows too large bursts into one
for each next word. When the trie is full, whole subtrees are spilled as sorted
runs, and the runs of all tasks are merged by the first two words.

A sequence is at most as frequent as any pair of neighbours in it. So words and pairs
are counted by hash first, and sequences end where a pair is rare. A filter of bounded
size tells tasks which are frequent. It may let a rare one pass, which costs work but
changes no count. The hashes have a few times as many values as the texts have words, so
they stay short in small collections.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headline_lake.llm.blocks import word_blocks
from headline_lake.llm.keyfilter import KeyFilter
from headline_lake.operators.links import durable

LONGEST = 4
BURST = 1 << 12
FULL = 400_000
SOME = 512
PRIME = 1_000_003
COUNTS = "lang string, phrase binary, n long"

# A phrase never crosses these; they become words of their own. A-Z count as a-z.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes(46 if c in BREAKS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The words of a batch by language, in blocks. A dot stands for every break;
    some follow the last text, so that a sequence begins at each of its words."""
    by_lang: dict[str, list[bytes]] = {}
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
        by_lang.setdefault(lang, []).append(text or b"")
    for lang, texts in by_lang.items():
        before: list[bytes] = []
        for at in range(0, len(texts), SOME):
            joined = b".".join(texts[at : at + SOME]) + b"." * LONGEST
            for words in word_blocks(joined.translate(PLAIN).replace(b".", b" . ")):
                yield lang, before + words
                before = words[1 - LONGEST :] if len(words) >= LONGEST else (before + words)[1 - LONGEST :]


def _keys(words: list[bytes], slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below ``slots`` for words and for pairs of neighbours, by hash. Breaks
    and pairs with a break have -1."""
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    hashes[np.fromiter(map(b".".__eq__, words), bool, len(words))] = -1
    pairs = np.where((hashes[:-1] >= 0) & (hashes[1:] >= 0), (hashes[:-1] * PRIME + hashes[1:]) % slots, -1)
    return np.where(hashes >= 0, hashes % slots, -1), pairs


def count_keys(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    """Counts of the numbers of words and pairs."""
    for batch in batches:
        for _, words in _words(batch):
            found = np.concatenate(_keys(words, slots))
            keys, counts = np.unique(found[found >= 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])


class PhraseTrie:
    """Counts of word sequences by their first words."""

    def __init__(self) -> None:
        self.subtrees: dict[bytes, dict] = {}
        self.burst: set[bytes] = set()
        self.size = 0

    def add(self, first: bytes, second: bytes, rest: bytes) -> None:
        """Count the sequence of two words and the ``rest``, which starts with a space
        unless it is empty."""
        tree = self.subtrees.setdefault(first, {})
        deep = first in self.burst
        container, key = (tree.setdefault(second, {}), rest) if deep else (tree, second + rest)
        if key in container:
            container[key] += 1
            return
        container[key] = 1
        self.size += 1
        if not deep and len(tree) > BURST:
            parts: dict[bytes, dict] = {}
            for words, n in tree.items():
                word, space, more = words.partition(b" ")
                parts.setdefault(word, {})[space + more] = n
            self.subtrees[first] = parts
            self.burst.add(first)

    def spill(self, left: int = 0) -> Iterator[tuple[bytes, int]]:
        """Take out whole subtrees, largest first, until at most ``left`` sequences
        stay. Each comes as a sorted run."""
        sizes = {
            first: sum(map(len, tree.values())) if first in self.burst else len(tree)
            for first, tree in self.subtrees.items()
        }
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= left:
                return
            tree = self.subtrees.pop(first)
            if first in self.burst:
                self.burst.remove(first)
                tree = {second + rest: n for second, part in tree.items() for rest, n in part.items()}
            self.size -= sizes[first]
            yield from sorted((first + b" " + words, n) for words, n in tree.items())


def count_sequences(
    batches: Iterator[pa.RecordBatch], frequent: KeyFilter, slots: int
) -> Iterator[pa.RecordBatch]:
    """Counts of frequent words and of sequences of frequent pairs. From each word only
    the longest sequence is counted; shorter ones are its beginnings. The empty
    phrase stands for all words."""
    words_of: dict[str, Counter] = {}
    tries: dict[str, PhraseTrie] = {}

    def rows(lang: str, counts: list[tuple[bytes, int]]) -> pa.RecordBatch:
        phrases, n = zip(*counts)
        columns = [pa.array([lang] * len(n)), pa.array(phrases, pa.binary()), pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    for batch in batches:
        for lang, line in _words(batch):
            counts, trie = words_of.setdefault(lang, Counter()), tries.setdefault(lang, PhraseTrie())
            keys, pairs = _keys(line, slots)
            own = slice(0, len(line) + 1 - LONGEST)
            counts[b""] += int((keys[own] >= 0).sum())
            counts.update(map(line.__getitem__, np.flatnonzero(frequent.passes(keys[own])).tolist()))
            good = frequent.passes(pairs)
            at = np.flatnonzero(good[: 2 - LONGEST])
            more = good[at + 1].astype(int) + (good[at + 1] & good[at + 2])
            for start, extra in zip(at.tolist(), more.tolist()):
                rest = b"".join([b" " + word for word in line[start + 2 : start + 2 + extra]]) if extra else b""
                trie.add(line[start], line[start + 1], rest)
            if len(counts) > FULL:
                yield rows(lang, list(counts.items()))
                counts.clear()
            if sum(t.size for t in tries.values()) > FULL:
                for name, full in tries.items():
                    if run := list(full.spill(full.size // 2)):
                        yield rows(name, run)
    for lang, trie in tries.items():
        yield rows(lang, [*words_of[lang].items(), *trie.spill()] or [(b"", 0)])


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """All phrases of one to four words that occur ``least`` times or more, as ``lang``,
    ``phrase``, ``size`` (words) and ``n``. The empty phrase counts all words."""
    lang = F.coalesce("lang", F.lit("und")).alias("lang")
    texts = docs.select(lang, F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = 1 << max(20, size.bit_length())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_keys(batches, slots)

    keys = texts.mapInArrow(number, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    frequent = KeyFilter(durable(keys.where(F.col("n") >= least).select("key")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_sequences(batches, frequent, slots)

    runs = texts.mapInArrow(count, COUNTS).withColumn("phrase", F.col("phrase").cast("string"))
    head = F.substring_index("phrase", " ", 2)
    runs = runs.repartition("lang", head).withColumn("head", head)
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    sizes = F.sequence(F.least(size, F.lit(2)), size)
    begun = runs.select("lang", "head", "phrase", "n", F.explode(sizes).alias("size"))
    begun = begun.withColumn("phrase", F.expr("substring_index(phrase, ' ', size)"))
    merged = begun.groupBy("lang", "head", "phrase", "size").agg(F.sum("n").alias("n"))
    return durable(merged.where((F.col("n") >= least) | (F.col("size") == 0)).drop("head"))


def _part(start: str, size: str) -> str:
    return f"array_join(slice(words, {start}, {size}), ' ')"


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words per language by how seldom their
    parts stand apart.

    ``docs`` has ``lang`` and ``text``; other columns are left out. Null and empty
    texts have no words; a null language counts as ``und``. A phrase occurs ``least``
    times or more. Of its cuts in two parts, that with the lowest ``score`` counts:
    twice a million times its count over the sum of the parts' counts, rounded down.
    Phrases inside a longer one with ``covered`` % of their count or more are left
    out. Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r``
    (the parts'), ``n`` (all words of the language) and ``score``. Repeated rows count
    as often as they come; equal scores go by count, then by phrase.
    """
    counts = phrase_counts(docs, least)
    totals = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    found = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = found.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "k",
        F.expr(_part("1", "k")).alias("left"), F.expr(_part("k + 1", "size - k")).alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    scored = scored.withColumn("score", F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) DIV (l + r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = found.where("size > 2").select(
        "lang", "n", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("part")
    )
    inner = inner.withColumn("at", F.explode(F.expr("sequence(1, size - part + 1)")))
    inner = inner.groupBy("lang", F.expr(_part("at", "part")).alias("phrase")).agg(F.max("n").alias("longer"))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {covered} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    first = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return first.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
        F.col("total").alias("n"), F.col("cut.score").cast("long").alias("score"),
    )
