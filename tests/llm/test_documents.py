"""Operators on documents against brute force, on small rows made up here."""

import itertools
import random

import pytest
import xxhash
from sentencepiece import SentencePieceProcessor

from headline_lake.llm import line_dedup, mixing, quality, simhash_dedup, tokenizer, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, key string"
WORDS = [a + b + c for a, b, c in itertools.product("bdgklmnprst", "aeiou", "nrst")]


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, odd texts and a column whose name operators use."""
    base = prose(1, 400)
    rows = [(i, prose(i)) for i in range(2, 20)]
    rows += [(20, base), (21, base), (22, base.replace(base.split()[50], "changed", 1)), (22, base)]
    rows += [(23, None), (24, ""), (25, " \n\t"), (26, "one"), (None, base), (27, "x " * 30_000)]
    return spark.createDataFrame(
        [(i, text, None, None if i == 5 else f"s{(i or 0) % 3}", "k") for i, text in rows], SCHEMA
    )


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r.doc_id, simhash(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for _ in rows:
        for i, j in itertools.product(range(len(rows)), repeat=2):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= 4:
                group[i] = group[j] = min(group[i], group[j])
    members = {}
    for (doc_id, _), number in zip(rows, group):
        members.setdefault(number, []).append(doc_id)
    expected = [
        (doc_id, bits, min(m for m in members[number] if m is not None))
        for (doc_id, bits), number in zip(rows, group)
    ]
    found = simhash_dedup.near_duplicates(docs).collect()
    got = [(r.doc_id, r.simhash % 2**64, r.component_id) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_fingerprints_of_few_differing_bits_share_a_key():
    rng = random.Random(4)
    import numpy as np

    left = [rng.getrandbits(64) for _ in range(3000)]
    right = [x ^ sum(1 << b for b in rng.sample(range(64), 4)) for x in left]
    keys = [simhash_dedup.golay_keys(np.array(side, np.uint64)) for side in (left, right)]
    assert all(set(a[a >= 0]) & set(b[b >= 0]) for a, b in zip(*keys))


def test_one_occurrence_of_repeated_lines_stays(spark):
    long = prose(3, 80)
    near = long.replace(long.split()[40], long.split()[40] + "x", 1)
    rows = [(1, f"{long}\n\nown line"), (2, f"  {long.upper()}\nother"), (3, None), (4, "")]
    rows += [(5, near), (6, "other\nother"), (None, "unlike"), (7, "keep\n\nkeep")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string")
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[1] == f"{long}\n\nown line" and texts[2] == "other" and texts[3] is None
    assert texts[6] == "" and texts[7] == "keep\n" and texts[None] == "unlike"
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_with_one_changed_word_are_found(spark):
    # Made-up lines of random words; each has a copy in which one word differs.
    rng = random.Random(3)
    rows = []
    for size in (10, 30, 50, 100):
        for _ in range(25):
            words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(size)]
            other = [*words]
            other[rng.randrange(size)] = "other"
            rows += [" ".join(words), " ".join(other)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    dropped = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    assert dropped <= set(range(1, 200, 2)) and len(dropped) >= 98


def test_line_hashes_weigh_words_by_length(spark):
    lines = ["a bb ccc dddd", "one", "de la mer à la mère de été", "x " * 40 + "extraordinarily"]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    found = {r.place: r.sign for r in line_dedup._simhash(line_dedup._lines(docs)).collect()}
    for place, line in enumerate(lines):
        hashes = [(xxhash.xxh64_intdigest(w, 42), len(w)) for w in line.split()]
        total = sum(n for _, n in hashes)
        bits = [2 * sum(n for h, n in hashes if h >> bit & 1) > total for bit in range(63)]
        assert found[place] == sum(1 << bit for bit in range(63) if bits[bit])


def test_tokens_match_the_library(docs):
    model = tokenizer.read_model()
    library = SentencePieceProcessor(model_proto=model)
    own = tokenizer.PieceTokenizer(model)
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab  et\nhis.ñ中😀\t,▁") for _ in range(30)) for _ in range(2000)]
    for text in texts:
        assert list(own.encode(text)) == library.encode(text)
    rows = tokenizer.encode_and_decode(docs.where("doc_id is not null"), model).collect()
    originals = {(r.doc_id, r.text or "") for r in docs.collect()}
    assert all((r.doc_id, r.decoded_text) in originals for r in rows)


def test_mix_takes_each_target(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target)
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)
    total = sum(r["size"] for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * size + 1e-6 for t, size in targets.values())
    used = mixing.training_order(docs)
    assert used.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in used.collect()) == sum(r.taken for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_classifiers_learn_and_take_odd_rows(spark, docs):
    """The insult and the junk are made up for the test."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(240):
        words = prose(1000 + i, 40).split()
        if i % 3 == 0:
            insult = rng.choice(["grumbloid", "grum-bloid", "grumb*loid"])
            words[rng.randrange(40)] = insult
        if i % 4 == 0:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 != 0), int(i % 3 == 0)))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, label in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        scored = score(texts, known.where("doc_id < 160")).join(known, "doc_id").where("doc_id >= 160")
        right = [(r.score >= 0.5) == (r[label] == 1) for r in scored.collect()]
        assert sum(right) >= 0.9 * len(right)
        odd = score(docs, known).collect()
        assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
        assert score(docs.limit(0), known).count() == 0


def test_toxicity_learns_from_6000_labels(spark, monkeypatch):
    used = []

    def train(texts, toxic):
        used.append(len(texts))
        raise InterruptedError

    monkeypatch.setattr(toxicity, "train", train)
    docs = spark.range(6500).selectExpr("id AS doc_id", "concat('text ', id) AS text", "cast(id % 2 AS int) AS toxic")
    with pytest.raises(InterruptedError):
        toxicity.score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert used == [6000]


def test_mix_takes_what_is_due_before_training_ends(spark):
    """Compared with a walk through each source's words, at one time after another."""
    texts = [(i, " ".join(["w"] * (i % 7)), "abc"[i % 3]) for i in range(60)]
    rows = mixing.mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()
    positions = [r.position for r in rows]
    assert positions == sorted(positions, key=lambda at: (at is None, at))
    for source, slope in zip("abc", (-0.8, 0.0, 0.8)):
        own = [r for r in rows if r.source == source]
        uses = sorted((at, r.doc_id, r["size"]) for r in own for at in (r.position, r.again) if at is not None)
        taken, done = dict.fromkeys((r.doc_id for r in own), 0), 0
        for at, doc_id, size in uses:
            assert own[0].target * ((1 - slope) * at + slope * at * at) == pytest.approx(done, abs=1e-6)
            taken[doc_id] += min(size, int(own[0].target) - done)
            done += size
        assert taken == {r.doc_id: r.taken for r in own} and done >= int(own[0].target)


def test_only_lines_of_like_length_are_compared_by_text(spark, monkeypatch):
    """The made-up lines share all their words, so only their lengths tell them apart."""
    seen = []

    def link_by_keys(keyed, close, confirm, signs):
        def recorded(pairs):
            seen.append(pairs.count())
            return confirm(pairs)

        return link(keyed, close, recorded, signs)

    link = line_dedup.link_by_keys
    monkeypatch.setattr(line_dedup, "link_by_keys", link_by_keys)
    lines = [" ".join([prose(9, 12)] * n) for n in (1, 2, 4, 8)]
    docs = spark.createDataFrame(list(enumerate([*lines, lines[0] + " x"])), "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.repeated_lines(docs).collect()] == [4]
    assert sum(seen) == 1
