"""Repeated passages against a plain search for all strings, on texts made up here."""

import random

import pyarrow as pa
import pytest

from headline_lake.llm import passages


def cleaned(rows, match):
    least, found = {}, []
    data = [(i, (text or "").encode()) for i, text in rows]
    last = max((i for i, _ in data if i is not None), default=0) + 1
    data = [(last if i is None else i, text) for i, text in data]
    for i, text in data:
        for at in range(len(text) - match + 1):
            string = text[at : at + match]
            least[string] = min(i, least.get(string, i))
    for i, text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - match + 1):
            if least[text[at : at + match]] < i:
                gone[at : at + match] = b"x" * match
        spans = sum(b and not a for a, b in zip(b"\0" + gone, gone))
        found.append((None if i == last else i, bytes(c for c, x in zip(text, gone) if not x), spans))
    return sorted(found, key=str)


def texts():
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeé ", k=7)) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=12))
    rows = []
    for i in range(150):
        own = rng.choices(words, k=rng.randint(0, 50))
        if i % 3 == 0:
            own.insert(rng.randint(0, len(own)), passage[rng.randint(0, 40) :])
        rows.append((i, " ".join(own)))
    rows += [(200 + i, rows[7][1]) for i in range(30)] + [rows[9], rows[9], (9, "other text of one id " * 4)]
    rows += [(300, None), (301, ""), (302, "short"), (303, "x " * 500), (304, "a" + "x " * 40), (305, passage[:50])]
    rows += [(None, rows[3][1]), (None, rows[7][1]), (None, "only without an id, and as long as a match has to be")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("match", [50, 20])
def test_repeated_passages_match_all_strings(spark, match):
    rows = texts()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, id long, bucket string")
    found = passages.drop_repeated_passages(docs.repartition(3), match).collect()
    got = sorted(((r.doc_id, bytes(r.kept), len(r.removed)) for r in found), key=str)
    assert got == cleaned(rows, match)
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed) for r in found)
    assert passages.drop_repeated_passages(docs.limit(0), match).count() == 0


def test_small_batches_meet_in_many_arrays(monkeypatch):
    """Texts in small segments and batches give the same stretches."""
    for name, value in (("FLUSH", 3000), ("SEGMENT", 700), ("BATCH", 60)):
        monkeypatch.setattr(passages, name, value)
    merged = []
    monkeypatch.setattr(passages.IndexFamily, "repeats", counted(passages.IndexFamily.repeats, merged))
    rows = {i: (text or "").encode() for i, text in texts() if i is not None and i != 9}
    columns = [list(rows), [0] * len(rows), list(rows.values())]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "copy", "text"])
    gone = {i: bytearray(len(text)) for i, text in rows.items()}
    for found in passages.match_pieces(passages.deal_pieces(iter([batch]), 50, 2), 50):
        for i, span in zip(found["id"].to_pylist(), found["span"].to_pylist()):
            start, end = span >> 32, span & 0xFFFFFFFF
            gone[i][start:end] = b"x" * (end - start)
    kept = {i: bytes(c for c, x in zip(rows[i], gone[i]) if not x) for i in rows}
    expected = cleaned([(i, text.decode()) for i, text in rows.items()], 50)
    assert kept == {i: text for i, text, _ in expected} and len(merged) > 20


def counted(method, calls):
    def run(*args):
        calls.append(1)
        return method(*args)

    return run
