"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two documents are linked when their fingerprints differ in few bits. Linked
fingerprints are found with the perfect [23, 12] Golay code. A fingerprint is
cut into three segments of at most 23 bits. A segment is decoded, together with
every word one bit away from it, to the nearest codewords: one to six of 4,096.
Two segments that differ in at most two bits have a word between them that is at
most one bit from either, so they share a codeword.

A key is a codeword of one segment with exact bits of the other two: all of one,
or a half of each. Of at most four differing bits, the three segments can always
be ordered so that one has two or fewer, and of the others one has none or both
have one, which leaves a half of each untouched. So linked fingerprints always
meet in a key, and a key of over 30 bits brings few others together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_lake.operators.links import durable, link_by_keys

SEED = 42
BLOCK = 1 << 16
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MOST_BITS = 4
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of the text's word shingles, as an unsigned number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    spans = list(zip(starts.tolist(), last))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), BLOCK):
        hashes = np.array(
            [xxhash.xxh64_intdigest(line[i:j], SEED) for i, j in spans[at : at + BLOCK]],
            dtype="<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


@cache
def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of every 23-bit word, and the error each remainder means."""
    remainder = np.zeros(1 << 23, dtype=np.uint16)
    for bit in range(23):
        rest = 1 << bit
        for top in range(bit, 10, -1):
            if rest >> top & 1:
                rest ^= GENERATOR << (top - 11)
        remainder[1 << bit : 2 << bit] = remainder[: 1 << bit] ^ rest
    error = np.zeros(1 << 11, dtype=np.int32)
    for weight in (1, 2, 3):
        for places in combinations(range(23), weight):
            word = sum(1 << p for p in places)
            error[remainder[word]] = word
    return remainder, error


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Per word the codewords near it, as a row of numbers below 4,096, each
    once, filled up with -1."""
    remainder, error = _decoder()
    flips = np.array([0] + [1 << bit for bit in range(23)], dtype=np.int32)
    near = words.astype(np.int32)[:, None] ^ flips
    near = np.sort((near ^ error[remainder[near]]) >> 11, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near = -np.sort(-near, axis=1)
    return near[:, : max(1, int((near >= 0).sum(axis=1).max(initial=1)))]


def golay_keys(prints: np.ndarray) -> np.ndarray:
    """The keys of each fingerprint (signed or unsigned 64-bit numbers), a row
    each, filled up with -1."""
    prints = prints.astype(np.uint64)
    parts = [
        ((prints >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64)
        for at, size in SEGMENTS
    ]
    halves = [(part & 0x7FF, part >> 11) for part in parts]
    found = []
    for coarse in range(3):
        near = nearby_codewords(parts[coarse]).astype(np.int64)
        i, j = (k for k in range(3) if k != coarse)
        exact = [parts[i], parts[j]]
        exact += [a << 11 | b for a in halves[i] for b in halves[j]]
        for kind, bits in enumerate(exact):
            head = (6 * coarse + kind) << 34
            found.append(np.where(near >= 0, head + (near << 22) + bits[:, None], -1))
    return np.concatenate(found, axis=1)


def fingerprints(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """``docs`` with the column ``simhash`` (long) and without the text."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return pd.Series(values.astype(np.int64))

    return docs.select(*[c for c in docs.columns if c != text], simhash(text).alias("simhash"))


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Group fingerprints (column ``simhash``) linked by ``max_bits`` bits or fewer.

    Returns ``id`` and ``component`` as ``connected_components`` does.
    """
    if max_bits > MOST_BITS:
        raise ValueError(f"max_bits is at most {MOST_BITS}")

    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            yield pd.Series([k[k >= 0] for k in golay_keys(values.to_numpy())], dtype=object)

    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.select("simhash").distinct().repartition(tasks)
    keyed = distinct.select(F.explode(keys("simhash")).alias("key"), F.col("simhash").alias("id"))
    return link_by_keys(keyed, lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= max_bits)


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Give every document its fingerprint and the group it belongs to.

    ``docs`` has ``doc_id`` and ``text``. Words are separated by ASCII white
    space and A-Z count as a-z; a text with fewer words than ``shingle`` is one
    shingle, and a text without words (null, empty) has fingerprint zero and is
    linked like any other. The result has one row per input row: ``doc_id``,
    ``simhash`` (long) and ``component_id``, the smallest ``doc_id`` that links
    of ``max_bits`` differing bits or fewer reach, itself included. Rows with a
    null ``doc_id`` are kept; they never name a group unless it has no other.
    Other columns are left out, whatever their names.
    """
    prints = durable(fingerprints(docs.select("doc_id", "text"), shingle))
    groups = linked_fingerprints(prints, max_bits).withColumnRenamed("id", "simhash")
    placed = prints.join(groups, "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash")
    )
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component").select("doc_id", "simhash", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Returns the columns of ``docs``. Of rows that share the kept id, all that
    have the smallest fingerprint stay; a group without any id keeps its rows.
    """
    found = near_duplicates(docs, shingle, max_bits)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
