"""Per-URL analytics stay exact when one URL holds a third of all rows,
checked against a brute-force computation in pandas."""

import datetime as dt
import random

import pandas as pd

from headline_lake.operators.analytics import (
    latest_article_versions,
    title_revisions,
    top_sources_per_category,
)
from headline_lake.schemas import TRUSTED_SCHEMA

CATEGORIES = ["business", "general", "health", "sports"]


def _rows(n=900, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # Made-up sightings: a third share one URL; some titles and stamps are odd.
        url = "https://hot.example/a" if i % 3 == 0 else f"https://site{i % 40}.example/{i % 97}"
        day = 1 + rng.randrange(20)
        stamp = f"2024-03-{day:02d} 09:10:{rng.randrange(60):02d}+00:00"
        if i % 50 == 0:
            stamp = "not a stamp"
        title = None if i % 17 == 0 else f"Title {rng.randrange(4)}"
        rows.append(
            (
                None,
                f"Outlet {rng.randrange(12)}" if i % 13 else None,
                None,
                title,
                None,
                url,
                f"2024-03-{day:02d}T08:00:00Z",
                stamp,
                CATEGORIES[rng.randrange(len(CATEGORIES))],
                dt.datetime(2024, 4, 1),
                "2024-03",
                f"{day:02d}",
            )
        )
    return rows


def _frame(rows):
    df = pd.DataFrame(rows, columns=[f.name for f in TRUSTED_SCHEMA])
    df["seen_at"] = pd.to_datetime(
        df["ingestion_timestamp"], format="%Y-%m-%d %H:%M:%S%z", errors="coerce", utc=True
    )
    return df


def test_latest_versions_with_hot_url(spark):
    rows = _rows()
    got = {
        r.url: (r.title, tuple(r.categories))
        for r in latest_article_versions(spark.createDataFrame(rows, TRUSTED_SCHEMA)).collect()
    }
    df = _frame(rows).dropna(subset=["url", "seen_at"])
    expected = {}
    for url, group in df.groupby("url"):
        last = group[group["seen_at"] == group["seen_at"].max()]
        titles = sorted(t for t in last["title"] if t is not None)
        expected[url] = (titles[0] if titles else None, tuple(sorted(set(last["category"]))))
    assert got == expected


def test_title_revisions_with_hot_url(spark):
    rows = _rows()
    got = {
        r.url: (r.titles, r.first_title, r.last_title)
        for r in title_revisions(spark.createDataFrame(rows, TRUSTED_SCHEMA)).collect()
    }
    df = _frame(rows).dropna(subset=["url", "seen_at", "title"])
    expected = {}
    for url, group in df.groupby("url"):
        titles = set(group["title"])
        if len(titles) < 2:
            continue
        first = sorted(group[group["seen_at"] == group["seen_at"].min()]["title"])[0]
        last = sorted(group[group["seen_at"] == group["seen_at"].max()]["title"])[0]
        expected[url] = (len(titles), first, last)
    assert got == expected


def test_top_sources_with_hot_outlet(spark):
    rows = _rows()
    got = sorted(
        tuple(r) for r in top_sources_per_category(spark.createDataFrame(rows, TRUSTED_SCHEMA), 3).collect()
    )
    df = _frame(rows).dropna(subset=["source_name"])
    expected = []
    for category, group in df.groupby("category"):
        counts = group.groupby("source_name").size().reset_index(name="n")
        counts = counts.sort_values(["n", "source_name"], ascending=[False, True]).head(3)
        for rank, (name, n) in enumerate(zip(counts["source_name"], counts["n"]), start=1):
            expected.append((category, rank, name, int(n)))
    assert got == sorted(expected)
