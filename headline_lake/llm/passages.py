"""Removing passages that documents repeat from earlier ones, byte for byte.

Every string of ``match`` bytes has an anchor: its 16 bytes with the smallest hash.
Neighbouring strings mostly share theirs, so a text falls into overlapping pieces of
strings with one anchor, and equal strings always lie in pieces with equal anchors.
Anchors are counted first, and pieces whose anchor comes twice are dealt to tasks by it.

A task keeps a family of sparse suffix arrays, which list pieces by the text that
follows their anchors. Each new batch of pieces gets an array, which is scanned
against all present ones for anchors in common; there, all strings are compared.
Then arrays of like size merge, so that a piece is moved a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_lake.llm.keyfilter import KeyFilter
from headline_lake.operators.links import durable

ANCHOR = 16
SEGMENT = 1 << 20
FLUSH = 4 << 20
TASK_BYTES = 8 << 20
BATCH = 50_000
NONE = (1 << 32) - 1
NO_ID = (1 << 63) - 1
PIECES = "bucket int, ids binary, copies binary, starts binary, sizes binary, anchors binary, text binary"
KINDS = {"ids": np.int64, "copies": np.int32, "starts": np.int64, "sizes": np.int32, "anchors": np.int32}


def _packed(values: np.ndarray) -> bytes:
    """Compressed differences, which are small in sorted or repeating columns."""
    return zstandard.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), kind), dtype=kind)


def cut_pieces(text: bytes, ends: np.ndarray, match: int) -> tuple[np.ndarray, ...]:
    """Cut joined texts into pieces whose strings of ``match`` bytes share an anchor.

    ``ends`` has the place where each text ends. Returns the first and last place of
    each piece, its anchor's place and the anchor's hash.
    """
    n = len(text)
    padded = text + bytes(ANCHOR)
    low = np.ndarray((n,), "<u8", padded, strides=(1,))
    high = np.ndarray((n,), "<u8", padded, 8, strides=(1,))
    mixed = low * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += high
    mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
    hashes = np.minimum(mixed >> np.uint64(32), NONE - 1).astype(np.uint32)
    width, seen, least = match - ANCHOR + 1, 1, hashes
    while seen < width:
        step = min(seen, width - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    values = np.full(n, NONE, dtype=np.uint32)
    values[: len(least)] = least
    begin = 0
    for end in ends.tolist():  # no string begins in the last bytes of a text
        values[max(begin, end - match + 1) : end] = NONE
        begin = end
    edges = np.flatnonzero(np.diff(values, prepend=~values[:1], append=~values[-1:]))
    first, last = edges[:-1], edges[1:]
    whole = values[first] != NONE
    first, last = first[whole], last[whole] + match - 1
    anchors = first + hashes[first[:, None] + np.arange(width)].argmin(axis=1)
    return first, last, anchors, (mixed[anchors] >> np.uint64(2)).astype(np.int64)


def _later(ids: np.ndarray, text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which stretches of ``text`` are equal to another one with a smaller id."""
    later = np.zeros(len(ids), dtype=bool)
    if len(text) < 8:
        return later
    # Only stretches alike in length, start and end are compared.
    view = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    marks = view[starts] * np.uint64(31) + view[stops - 8] * np.uint64(17) + (stops - starts).astype(np.uint64)
    _, which, counts = np.unique(marks, return_inverse=True, return_counts=True)
    some = np.flatnonzero(counts[which] > 1)
    texts = [text[a:b] for a, b in zip(starts[some].tolist(), stops[some].tolist())]
    least: dict[bytes, int] = {}
    for one, id in zip(texts, ids[some].tolist()):
        if id < least.get(one, NO_ID + 1):
            least[one] = id
    later[some] = np.array([least[one] for one in texts], dtype=np.int64) < ids[some]
    return later


def _spans(ids: np.ndarray, copies: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple:
    """Stretches of texts, those that touch as one: ids, copies and spans. A span is
    its start and end in one number."""
    order = np.lexsort((starts, copies, ids))
    ids, copies, starts = ids[order], copies[order], starts[order]
    ends = starts + sizes[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (copies[1:] != copies[:-1]) | (starts[1:] > ends[:-1])
    first = np.flatnonzero(new)
    ends = np.maximum.reduceat(ends, first) if len(first) else ends
    return ids[first], copies[first], starts[first] << 32 | ends


def _segments(batches: Iterator[pa.RecordBatch], match: int) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """All texts in groups of bounded size: id, copy, place in the text and bytes. Long
    texts are cut so that each string is whole in one segment."""
    parts, size = [], 0
    for batch in batches:
        for id, copy, text in zip(*(batch[name].to_pylist() for name in ("id", "copy", "text"))):
            for at in range(0, len(text), SEGMENT):
                parts.append((id, copy, at, text[at : at + SEGMENT + match - 1]))
                size += len(parts[-1][3])
                if size > FLUSH:
                    yield parts
                    parts, size = [], 0
    if parts:
        yield parts


def count_anchors(batches: Iterator[pa.RecordBatch], match: int) -> Iterator[pa.RecordBatch]:
    """How many pieces have each anchor."""
    for parts in _segments(batches, match):
        text = b"".join(part[3] for part in parts)
        keys = cut_pieces(text, np.cumsum([len(part[3]) for part in parts]), match)[3]
        keys, counts = np.unique(keys, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])


def deal_pieces(
    batches: Iterator[pa.RecordBatch], match: int, buckets: int, shared: KeyFilter | None = None
) -> Iterator[pa.RecordBatch]:
    """Pieces with a ``shared`` anchor by bucket. Those that repeat within a task's
    texts are not sent: rows without text say where they are."""

    def rows(parts: list[tuple[int, int, int, bytes]]) -> Iterator[dict]:
        text = b"".join(part[3] for part in parts)
        ends = np.cumsum([len(part[3]) for part in parts])
        found = cut_pieces(text, ends, match)
        if shared:
            found = [column[shared.passes(found[3])] for column in found]
        starts, stops, anchors, values = found
        owner = np.searchsorted(ends, starts, side="right")
        own_ids, own_copies, offsets = (np.array([part[k] for part in parts], dtype=np.int64) for k in range(3))
        offsets -= np.concatenate([[0], ends[:-1]])
        ids, copies = own_ids[owner], own_copies[owner].astype(np.int32)
        later = _later(ids, text, starts, stops)
        columns = {
            "ids": ids, "copies": copies, "starts": starts + offsets[owner],
            "sizes": (stops - starts).astype(np.int32), "anchors": (anchors - starts).astype(np.int32),
        }
        if later.any():
            gone = {name: _packed(column[later]) for name, column in columns.items()}
            yield {"bucket": int(values[later][0] % buckets), **gone, "text": None}
        kept = np.flatnonzero(~later)
        kept = kept[np.argsort(values[kept] % buckets, kind="stable")]
        dealt = values[kept] % buckets
        for part in np.split(kept, np.flatnonzero(np.diff(dealt)) + 1) if len(kept) else []:
            sent = {name: _packed(column[part]) for name, column in columns.items()}
            joined = b"".join([text[a:b] for a, b in zip(starts[part].tolist(), stops[part].tolist())])
            yield {"bucket": int(values[part[0]] % buckets), **sent, "text": zstandard.compress(joined)}

    def flushed(parts: list) -> pa.RecordBatch:
        schema = pa.schema([("bucket", pa.int32())] + [(name, pa.binary()) for name in [*KINDS, "text"]])
        return pa.RecordBatch.from_pylist(list(rows(parts)), schema)

    yield from map(flushed, _segments(batches, match))


class Pieces:
    """Pieces of texts, joined, with their places."""

    def __init__(self, columns: dict[str, np.ndarray], text: bytes, begins: np.ndarray | None = None) -> None:
        self.columns, self.text = columns, text
        if begins is None:
            begins = np.cumsum(columns["sizes"], dtype=np.int64) - columns["sizes"]
        self.begins = begins

    def __len__(self) -> int:
        return len(self.begins)

    @staticmethod
    def join(parts: list[Pieces]) -> Pieces:
        columns = {name: np.concatenate([part.columns[name] for part in parts]) for name in KINDS}
        shifts = np.cumsum([0] + [len(part.text) for part in parts[:-1]])
        begins = np.concatenate([part.begins + shift for part, shift in zip(parts, shifts.tolist())])
        return Pieces(columns, b"".join([part.text for part in parts]), begins)

    def take(self, which: np.ndarray) -> Pieces:
        """Some of the pieces with their own text."""
        columns = {name: column[which] for name, column in self.columns.items()}
        places = zip(self.begins[which].tolist(), columns["sizes"].tolist())
        return Pieces(columns, b"".join([self.text[at : at + size] for at, size in places]))

    def strings(self, places: np.ndarray, size: int) -> np.ndarray:
        view = np.ndarray((max(0, len(self.text) - size + 1),), f"S{size}", self.text, strides=(1,))
        return view[places]


class SuffixArray:
    """Pieces in the order of the text that follows their anchors."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        keys = pieces.strings(pieces.begins + pieces.columns["anchors"], ANCHOR)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def having(self, keys: np.ndarray) -> np.ndarray:
        """The pieces that have one of the different ``keys`` as anchor."""
        first, last = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        counts = last - first
        return self.order[np.repeat(last - np.cumsum(counts), counts) + np.arange(counts.sum())]


class IndexFamily:
    """Suffix arrays of growing size over all pieces seen so far."""

    def __init__(self, match: int) -> None:
        self.match = match
        self.levels: list[SuffixArray] = []

    def add(self, pieces: Pieces) -> list[tuple]:
        """Take in a batch and return the stretches that repeat from smaller ids, in
        the batch or in what was there."""
        new = SuffixArray(pieces)
        keys, counts = np.unique(new.keys, return_counts=True)
        groups = [pieces.take(new.having(keys[counts > 1]))]
        for level in self.levels:
            old = level.having(keys)
            if len(old):
                shared = np.unique(level.pieces.strings((level.pieces.begins + level.pieces.columns["anchors"])[old], ANCHOR))
                groups.append(Pieces.join([pieces.take(new.having(shared)), level.pieces.take(old)]))
        while self.levels and len(self.levels[-1].keys) < 2 * len(new.keys):
            new = SuffixArray(Pieces.join([self.levels.pop().pieces, new.pieces]))
        self.levels.append(new)
        return [self.repeats(group) for group in groups if len(group)]

    def repeats(self, pieces: Pieces) -> tuple:
        """Stretches of pieces whose strings occur with a smaller id among them."""
        ids, copies, starts, sizes = (pieces.columns[name] for name in ("ids", "copies", "starts", "sizes"))
        later = _later(ids, pieces.text, pieces.begins, pieces.begins + sizes)
        rest = np.flatnonzero(~later)
        counts = sizes[rest].astype(np.int64) - self.match + 1
        owner = np.repeat(rest, counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        strings = pieces.strings(pieces.begins[owner] + within, self.match)
        order = np.argsort(strings, kind="stable")
        strings = strings[order]
        group = np.concatenate([[0], np.flatnonzero(strings[1:] != strings[:-1]) + 1])
        least = np.minimum.reduceat(ids[owner[order]], group)
        again = order[ids[owner[order]] > np.repeat(least, np.diff(np.append(group, len(order))))]
        which = np.concatenate([np.flatnonzero(later), owner[again]])
        begins = np.concatenate([starts[later], starts[owner[again]] + within[again]])
        lengths = np.concatenate([sizes[later], np.full(len(again), self.match)])
        return _spans(ids[which], copies[which], begins, lengths)


def match_pieces(batches: Iterator[pa.RecordBatch], match: int) -> Iterator[pa.RecordBatch]:
    """Where texts repeat from smaller ids, by pieces."""
    family = IndexFamily(match)

    def found(spans: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in spans], ["id", "copy", "span"])

    waiting: list[Pieces] = []
    for batch in batches:
        for row in batch.to_pylist():
            columns = {name: _unpacked(row[name], kind) for name, kind in KINDS.items()}
            if row["text"] is None:
                yield found(_spans(*(columns[name] for name in ("ids", "copies", "starts", "sizes"))))
                continue
            waiting.append(Pieces(columns, zstandard.decompress(row["text"])))
            if sum(map(len, waiting)) > BATCH:
                yield from map(found, family.add(Pieces.join(waiting)))
                waiting = []
    if waiting:
        yield from map(found, family.add(Pieces.join(waiting)))


def drop_repeated_passages(docs: DataFrame, match: int = 50) -> DataFrame:
    """Take out of every text the strings of ``match`` bytes or more that also stand
    in a document with a smaller id.

    ``docs`` has ``doc_id`` (a whole number) and ``text``. Returns a row for each with
    ``doc_id``, ``n_bytes``, ``removed`` (the stretches taken out, as ``start`` and ``end``
    in bytes) and ``kept`` (the other bytes, which may cut a character). Other columns
    are left out. Texts are judged as they came, not by what is left of them. A
    null text is empty. Null ids come after all others and, like rows with equal ids,
    don't repeat from each other. ``match`` is at least 17.
    """
    if match <= ANCHOR:
        raise ValueError(f"match is above {ANCHOR}")
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    copy = F.xxhash64("text").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), copy.alias("copy"), data.alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = ceil(total / TASK_BYTES) or 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_anchors(batches, match)

    anchors = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    shared = KeyFilter(durable(anchors.where("n > 1").select("key")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return deal_pieces(batches, match, buckets, shared)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return match_pieces(batches, match)

    @F.pandas_udf("removed array<struct<start: long, end: long>>, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = []
        for text, own in zip(texts, spans):
            removed, kept, at = [], [], 0
            for span in np.sort(own).tolist() if own is not None else []:
                start, end = span >> 32, span & 0xFFFFFFFF
                if removed and start <= removed[-1]["end"]:
                    removed[-1]["end"] = max(end, removed[-1]["end"])
                else:
                    removed.append({"start": start, "end": end})
            for stretch in removed:
                kept.append(text[at : stretch["start"]])
                at = stretch["end"]
            found.append((removed, b"".join([*kept, text[at:]])))
        return pd.DataFrame(found, columns=["removed", "kept"])

    pieces = texts.drop("doc_id").mapInArrow(deal, PIECES).repartitionById(buckets, "bucket")
    spans = pieces.mapInArrow(scan, "id long, copy int, span long")
    spans = spans.groupBy("id", "copy").agg(F.collect_list("span").alias("spans"))
    done = texts.join(spans, ["id", "copy"], "left").withColumn("done", cut("text", "spans"))
    return done.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "done.*")
