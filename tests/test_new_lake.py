"""Loads into lakes that start empty, lack an index or have odd categories."""

import datetime as dt
import json

from headline_lake.plans import load
from headline_lake.plans.lake import merge_by_snapshot, new_lake
from headline_lake.schemas import TRUSTED_SCHEMA
from headline_lake.sources.cursors import append_cursor_rows, cursor_rows, read_cursor_log
from headline_lake.sources.raw import write_raw
from headline_lake.sources.store import Store
from headline_lake.sources.trusted import read_trusted, write_trusted
from headline_lake.streaming.stream_load import load_stream

RUN_TS = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)


def land(spark, lake, lines):
    """Land made-up envelopes of 2024-03-01 and move the raw cursors."""
    rows = [(c, "2024-03", "01", "20240301T091000", value) for c, value in lines]
    write_raw(spark.createDataFrame(rows, "category string, y string, d string, run string, value string"), lake.raw)
    day = dt.date(2024, 3, 1)
    entries = [("raw", c, day, "20240301T091000", None) for c in sorted({c for c, _ in lines})]
    append_cursor_rows(cursor_rows(spark, entries, RUN_TS), lake.state)


def envelope(title, published="2024-02-29T10:00:00Z"):
    article = {"source": {"id": None, "name": "Made Up"}, "title": title, "publishedAt": published}
    stamp = {"ingestion_timestamp": "2024-03-01 09:10:00+00:00"}
    return json.dumps({"metadata": stamp, "data": {"articles": [article]}})


def titles(spark, lake):
    return sorted((r.category, r.title) for r in read_trusted(spark, lake.trusted).collect())


def test_first_load_fills_an_empty_lake(spark):
    lake = new_lake(spark, "first-load")
    land(spark, lake, [("arts:film", envelope("a")), ("health", envelope("b")), ("health", "{cut")])
    reports = load.load_incremental(spark, lake, RUN_TS)
    assert [(r.category, r.lines_read, r.rows_written, r.failure) for r in reports] == [
        ("arts:film", 1, 1, None),
        ("health", 2, 1, None),
    ]
    assert titles(spark, lake) == [("arts:film", "a"), ("health", "b")]
    day = dt.date(2024, 3, 1)
    load.reload_range(spark, lake, day, day, RUN_TS)
    assert titles(spark, lake) == [("arts:film", "a"), ("health", "b")]
    assert spark.read.parquet(lake.quarantine).count() == 1


def test_first_stream_fills_an_empty_lake(spark):
    lake = new_lake(spark, "first-stream")
    land(spark, lake, [("health", envelope("b"))])
    load_stream(spark, lake, RUN_TS)
    assert titles(spark, lake) == [("health", "b")]
    assert not [name for name in Store(spark, lake.root).names(f"{lake.root}/staging") if name.startswith("merge")]


def test_one_failing_category_keeps_its_cursor(spark, monkeypatch):
    lake = new_lake(spark, "isolated")
    land(spark, lake, [("health", envelope("a")), ("sports", envelope("b"))])
    load_days = load.load_days

    def failing(spark, lake, days, run_ts):
        if "sports" in days:
            raise RuntimeError("made up for the test")
        return load_days(spark, lake, days, run_ts)

    monkeypatch.setattr(load, "load_days", failing)
    failures = {r.category: r.failure for r in load.load_incremental(spark, lake, RUN_TS)}
    assert failures == {"health": None, "sports": "made up for the test"}
    cursors = read_cursor_log(spark, lake.state).where("layer = 'trusted'").collect()
    assert [r.category for r in cursors] == ["health"]
    assert titles(spark, lake) == [("health", "a")]


def test_merge_finds_rows_from_before_the_index(spark):
    lake = new_lake(spark, "late-index")
    names = [f.name for f in TRUSTED_SCHEMA]

    def rows(*articles):
        found = []
        for stamp, title, day in articles:
            known = {"category": "health", "ingestion_timestamp": stamp, "title": title, "y": "2024-02", "d": day}
            found.append(tuple(known.get(name) for name in names))
        return spark.createDataFrame(found, TRUSTED_SCHEMA)

    write_trusted(rows(("s1", "old", "10"), ("s2", "other", "11")), lake.trusted, mode="append")
    for stamp, title, day in (("s2", "other", "11"), ("s1", "new", "12")):
        batch = rows((stamp, title, day))
        merge_by_snapshot(spark, batch, lake.trusted, lake.staging("m"), None, lake.snapshot_index)
    assert titles(spark, lake) == [("health", "new"), ("health", "other")]


def test_stream_passes_a_first_batch_without_rows(spark):
    lake = new_lake(spark, "broken-stream")
    land(spark, lake, [("health", "{cut")])
    load_stream(spark, lake, RUN_TS)
    assert titles(spark, lake) == []
    assert spark.read.parquet(lake.quarantine).count() == 1
