"""Operators on vectors and web pages against brute force, on rows made up here."""

import base64
import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from headline_lake.llm import neighbours, url_filter, vector_dedup, warc
from headline_lake.workspace import new_work_dir

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def vectors(spark):
    """Clusters of near copies, exact copies and vectors without a direction."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    rows = [centres[i % 12] + rng.normal(size=16) * 0.08 * (i % 5) for i in range(200)]
    rows += [rows[0], rows[0], rows[1]]
    data = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(rows)]
    data += [(300, None, 0), (301, [0.0] * 16, 0), (302, [math.nan] * 16, 0), (303, [1.0, None], 0)]
    data += [(304, data[0][1], None), (305, [1.0, 2.0], 0), (306, [2.0, 4.0], 0)]
    return spark.createDataFrame([(*row, "x") for row in data], SCHEMA)


def usable(v):
    return v is not None and None not in v and all(map(math.isfinite, v)) and any(v)


def test_vector_links_match_all_pairs(spark):
    rows = vectors(spark).collect()
    links = {r.vec_id: set() for r in rows}
    for a in rows:
        for b in rows:
            same = a.label is not None and a.label == b.label and a.vec_id != b.vec_id
            if same and usable(a.embedding) and usable(b.embedding) and len(a.embedding) == len(b.embedding):
                x, y = np.array(a.embedding, float), np.array(b.embedding, float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                    links[a.vec_id].add(b.vec_id)
    group = {i: i for i in links}
    for _ in links:
        for i, others in links.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    found = vector_dedup.near_duplicate_vectors(vectors(spark)).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert got == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert vector_dedup.near_duplicate_vectors(vectors(spark).limit(0)).count() == 0


@pytest.mark.parametrize("blocks", [(4096, 16384), (11, 60)])
def test_nearest_neighbours_match_all_products(spark, monkeypatch, blocks):
    """Small blocks deal both sides over many tasks, as large tables do."""
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", blocks[1])
    rows = [r for r in vectors(spark).collect() if usable(r.embedding)]
    found = neighbours.nearest_neighbours(vectors(spark), F.col("vec_id") % 5 == 0, 7).collect()
    spark.conf.unset(merging)
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    expected = {}
    for q in (r for r in rows if r.vec_id % 5 == 0):
        x = np.array(q.embedding, float)
        scored = sorted(
            (-float(np.einsum("j,j->", np.array(r.embedding, float), x)), r.vec_id)
            for r in rows
            if r.vec_id != q.vec_id and len(r.embedding) == len(x)
        )
        expected[q.vec_id] = [i for _, i in scored[:7]]
    assert got == expected
    assert neighbours.nearest_neighbours(vectors(spark).limit(0), F.col("vec_id") % 5 == 0, 7).count() == 0


def test_archives_give_pages_back(spark):
    pages = [(i, f"http://www.site{i % 4}.example/p{i}?q=1", f"<p>page {i % 30} é</p>") for i in range(60)]
    pages += [(60, None, None), (61, "no host", ""), (62, "http://a.example/é\n", "x" * 300_000)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, key string")
    folder = new_work_dir(spark, "warc-test")
    captures = warc.write_archives(frame, folder)
    found = {r.page_id: r for r in warc.look_up(captures, warc.write_index(captures, folder), folder).collect()}
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    for i, _, html in pages:
        data = (html or "").encode()
        row, own = found[i], first[html or ""]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if own == i else ("revisit", own))
        assert row.html == ((html or "") if own == i else None)
    absent = spark.createDataFrame([("zzz", 1), ("", 99)], "key string, page_id long")
    assert warc.look_up(absent, warc.write_index(captures, folder), folder).count() == 0


def test_urls_are_judged_by_rule_and_spelling(spark):
    """Hosts and paths are made up for the test."""
    rules = [url_filter.Rule("com", "/", True), url_filter.Rule("a.com", "/en/", False)]
    urls = [f"http://x{i}.com/garden/rose{i}" for i in range(200)]
    urls += [f"http://b{i}.A.com/en/casino-win{i}" for i in range(200)]
    urls += ["http://y.org/garden/rose7", "http://y.org/en/casino-win8", None, "", "a.com/en/", "http://com?x/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(frame, rules).collect()}
    assert {(found[i].rule, found[i].verdict) for i in range(200)} == {("com/", "allow")}
    assert {(found[i].rule, found[i].verdict) for i in range(200, 400)} == {("a.com/en/", "block")}
    assert [found[i].verdict for i in (400, 401, 402, 403)] == ["allow", "block", "allow", "allow"]
    assert (found[200].host, found[200].path) == ("b0.a.com", "/en/casino-win0")
    assert [(found[i].host, found[i].path, found[i].rule) for i in (404, 405)] == [("", "", None), ("com", "", None)]
    assert url_filter.judge_urls(frame.limit(0), rules).count() == 0


def test_every_url_context_has_its_own_count(spark):
    rng = np.random.default_rng(2)
    urls = ["".join(row) for row in rng.choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), (6000, 25))]
    seen, whole = Counter(), Counter()
    for url in urls:
        text = "\x02" * url_filter.ORDER + url
        for at in range(url_filter.ORDER, len(text)):
            for length in range(url_filter.ORDER + 1):
                seen[length, text[at - length : at]] += 1
                whole[length, text[at - length : at + 1]] += 1
    frame = spark.createDataFrame([(url, i % 2 == 0, 1) for i, url in enumerate(urls)], "url string, allow boolean, n long")
    found = url_filter.character_counts(frame).selectExpr("allowed + blocked AS n").toPandas()["n"]
    assert len(found) > 500_000
    assert sorted(found) == sorted([*seen.values(), *whole.values()])


def test_archive_folders_can_be_named_as_hadoop_does():
    assert warc.arrow_address("s3a://bucket/s3a://x") == "s3://bucket/s3a://x"
    assert warc.arrow_address("file:///s3a") == "file:///s3a" and warc.arrow_address("/tmp/a") == "/tmp/a"
