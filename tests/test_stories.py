"""Stories against all pairs, on made-up headlines of few words so that many are alike."""

import datetime as dt
import random

from headline_lake.operators import stories
from headline_lake.operators.stories import group_stories

START = dt.datetime(2024, 3, 1)


def test_stories_match_all_pairs(spark):
    rng = random.Random(8)
    rows = []
    for number in range(400):
        words = rng.sample(["storm", "vote", "bank", "Cup", "fire", "été", "rail", "moon"], rng.randint(1, 5))
        title = ["Storm hits coast", None, " - ", "storm, hits COAST!"][number % 4] if number % 3 == 0 else " ".join(words)
        rows.append((f"u{number:03}", title, START + dt.timedelta(hours=12 * rng.randrange(160)), f"s{number % 7}"))
    rows += rows[:50] + [(None, "storm", START, "s1"), ("u001", "storm", None, "late")]
    trusted = spark.createDataFrame(
        [(u, t, t and t.lower(), f"{at:%Y-%m-%d %H:%M:%S}+00:00" if at else "never", s, "health") for u, t, at, s in rows],
        "url string, title string, publishedAt string, ingestion_timestamp string, source_name string, category string",
    )
    articles = {u: (set("".join(c if c.isalnum() else " " for c in (t or "").lower()).split()), at) for u, t, at, _ in rows if u and at}
    group = {u: u for u in articles}

    def top(u):
        while group[u] != u:
            u = group[u]
        return u

    for a, (x, at) in articles.items():
        for b, (y, bt) in articles.items():
            if x & y and 5 * len(x & y) >= 3 * len(x | y) and abs(at - bt) <= dt.timedelta(hours=72):
                group[top(a)] = top(b)
    members = {}
    for u in articles:
        members.setdefault(top(u), []).append(u)
    expected = set()
    for urls in members.values():
        outlets = {s for u, _, _, s in rows if u in urls}
        first = min(urls, key=lambda u: (articles[u][1], u))
        expected |= {(u, first, len(urls), len(outlets)) for u in urls}
    assert len(members) > 100 and max(map(len, members.values())) > 20
    found = [tuple(r) for r in group_stories(trusted).collect()]
    assert len(found) == len(articles) and set(found) == expected
    assert group_stories(trusted.limit(0)).count() == 0


def test_keys_of_stories_carry_no_texts(spark, monkeypatch):
    """Every run has many keys, so what goes along with each of them must be short."""
    kinds = []

    def link_by_keys(keyed, *rest, **others):
        kinds.append(keyed.schema.simpleString())
        return link(keyed, *rest, **others)

    link = stories.link_by_keys
    monkeypatch.setattr(stories, "link_by_keys", link_by_keys)
    trusted = spark.createDataFrame(
        [(u, t, t, "2024-03-01 00:00:00+00:00", "s", "health") for u, t in (("7", "Storm hits"), ("-0", " - "), ("0", "storm, hits!"))],
        "url string, title string, publishedAt string, ingestion_timestamp string, source_name string, category string",
    )
    assert {(r.url, r.story_url) for r in group_stories(trusted).collect()} == {("7", "0"), ("-0", "-0"), ("0", "0")}
    assert kinds == ["struct<key:struct<term:bigint,span:bigint>,id:bigint>"]
