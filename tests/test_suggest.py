"""Suggested categories, on made-up titles in which one word marks each category."""

import random

from headline_lake.plans.suggest import held_out_shares, labelled_articles, suggest_categories

MARKS = {"health": "clinic", "sports": "goal", "business": "shares"}
SCHEMA = "url string, title string, publishedAt string, ingestion_timestamp string, category string"


def rows(category, title, url):
    return (url, title, None, "2024-03-01 06:00:00+00:00", category)


def test_marking_words_decide(spark):
    rng = random.Random(11)
    table, wanted = [], {}

    def title(*marks):
        words = [f"w{int(rng.paretovariate(0.5)) % 3000}" for _ in range(9)] + list(marks)
        return " ".join(rng.sample(words, len(words)))

    for category, number in (("health", 100), ("sports", 150), ("business", 3000)):
        for i in range(number):
            table.append(rows(category, title(MARKS[category]), f"{category}{i}"))
            if i % 3 == 0:
                table.append(rows("general", table[-1][1], f"{category}{i}"))
        for i in range(100):
            wanted[f"general-{category}{i}"] = category
            table.append(rows("general", title(MARKS[category]), f"general-{category}{i}"))
    table += [rows("general", None, "untitled"), rows("health", "x", "two"), rows("sports", "x", "two")]
    trusted = spark.createDataFrame(table, SCHEMA)
    found = {r.url: r for r in suggest_categories(trusted).collect()}
    assert set(found) == {*wanted, "untitled"}
    assert all(r.suggested in MARKS and 1 / 3 <= r.score <= 1 for r in found.values())
    for category in MARKS:
        right = [found[url].suggested == category for url, own in wanted.items() if own == category]
        assert sum(right) >= 95
    known = labelled_articles(trusted).where("category IS NOT NULL")
    shares = held_out_shares(known)
    assert shares.articles > 200 and shares.suggested > 0.95 > shares.commonest > 0.8


def test_little_to_learn_from(spark):
    general = [rows("general", "one", "a"), rows("general", None, "b")]
    found = suggest_categories(spark.createDataFrame(general, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [("a", None, None), ("b", None, None)]
    one = spark.createDataFrame([*general, rows("health", None, "c")], SCHEMA)
    assert {(r.url, r.suggested) for r in suggest_categories(one).collect()} == {("a", "health"), ("b", "health")}
    assert suggest_categories(one.limit(0)).count() == 0
