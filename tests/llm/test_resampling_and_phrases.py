"""Resampling and phrase mining against plain Python, on small rows made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from headline_lake.llm import phrases, resampling

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
WORDS = "alpha beta GAMMA delta épée 中文 eps1lon zeta eta theta".split()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(0, 60))), "l1") for i in range(300)]
    rows += [(i, f"New York, new york{rng.choice(' ,;!')}state of the art\tand more", None) for i in range(300, 400)]
    rows += [(400, None, "l1"), (401, "", None), (402, "a-b_c.D " * 30_000, "l2"), (403, "\n\t .,", "l2")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    schema = "doc_id long, text string, lang string, n long, score string, phrase string"
    return spark.createDataFrame([(*row, 1, "x", "x") for row in rows], schema)


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().translate(LOWER))
    runs = [b" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(run) % 10_000 for run in runs]


def test_resampling_matches_plain_python(spark, rows, docs):
    target = ["alpha beta gamma", "state of the art", None]
    own = {i: features(text) for i, text, _ in rows}
    s = Counter(b for _, found in own.values() for b in found)
    t = Counter(b for text in target for b in features(text)[1])
    scale = (s.total() + 10_000) / (t.total() + 10_000)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * scale)) for b in s}
    expected = {}
    for i, (_, found) in own.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(found), weight, score, None]
    drawn = sorted((i for i in own if own[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(drawn[: 5 * len(drawn) // 100], 1):
        expected[i][3] = rank
    found = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected


def test_resampling_of_odd_tables(spark, docs):
    long = docs.where("doc_id < 300")
    repeated = long.union(long).selectExpr("if(doc_id < 5, null, doc_id) AS doc_id", "text")
    found = resampling.resample(repeated, repeated.select("text"), share=(1, 2))
    ranks = sorted(r["rank"] for r in found.where("rank is not null").collect())
    assert ranks == list(range(1, found.where("n_words >= 20").count() // 2 + 1))
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == docs.count()


def test_nth_place_among_ties(spark):
    values = sorted((i * 7919 % 50, i % 3) for i in range(1000))
    rows = spark.createDataFrame(values, "a long, b long")
    for n in (1, 2, 499, 1000):
        assert resampling.nth_place(rows, n) == values[n - 1]


def mined(rows, least, top):
    counts = {}
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().translate(LOWER)):
            words = re.findall(rb"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        found = []
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        for p, a in often.items():
            spans = [(len(q), q, b) for q, b in often.items() if len(q) > len(p) and 100 * b >= 80 * a]
            if any(q[i : i + len(p)] == p for n, q, _ in spans for i in range(n)):
                continue
            cuts = [(own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
            score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
            found.append((-score, -a, b" ".join(p).decode(), *cuts[k]))
        n = sum(a for p, a in own.items() if len(p) == 1)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase, -a, l, r, n, -score


def test_phrases_match_plain_python(rows, docs, monkeypatch):
    expected = set(mined(rows, 30, 50))
    assert {tuple(r) for r in phrases.mine_phrases(docs, top=50).collect()} == expected
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_full_trie_bursts_and_spills_without_losing_counts(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 20)
    rng = random.Random(8)
    trie, expected, found = phrases.PhraseTrie(), Counter(), Counter()
    for turn in range(5000):
        first, second, *rest = (b"%d" % int(rng.expovariate(0.3)) for _ in range(rng.randint(2, 4)))
        trie.add(first, second, b"".join(b" " + w for w in rest))
        expected[b" ".join((first, second, *rest))] += 1
        if turn % 1000 == 999:
            for phrase, n in trie.spill(trie.size // 2):
                found[phrase] += n
    assert trie.burst
    for phrase, n in trie.spill():
        found[phrase] += n
    assert found == expected and trie.size == 0
