"""Fetch runs end to end, and streams over runs that land again. The feed is made up."""

import datetime as dt
import json
from zlib import crc32

from pyspark.sql import functions as F

from headline_lake.operators.envelopes import flatten_envelopes
from headline_lake.plans import load
from headline_lake.plans.ingest import replay_feed
from headline_lake.plans.lake import new_lake
from headline_lake.sources.cursors import append_cursor_rows, cursor_rows, read_cursor_log
from headline_lake.sources.raw import write_raw
from headline_lake.sources.trusted import read_trusted
from headline_lake.streaming.stream_load import load_stream
from tests.compare import rows_key

RUN_TS = dt.datetime(2024, 4, 8, 6, tzinfo=dt.timezone.utc)
RESPONSES = (
    "response_id long, request_id long, run string, run_ts timestamp, category string, page int, "
    "attempt int, requested_at timestamp, status_code int, body string, error string"
)


def titles(spark, lake):
    return sorted((r.category, r.title) for r in read_trusted(spark, lake.trusted).collect())


def responses(spark, *attempts):
    """Rows of ``(day, hour, category, page, attempt, title)``; without a title the attempt fails."""
    rows = []
    for number, (day, hour, category, page, attempt, title) in enumerate(attempts):
        clock = dt.datetime(2024, 4, day, hour, tzinfo=dt.timezone.utc)
        run = clock.strftime("%Y%m%dT%H%M%S")
        request = crc32(f"{run} {category} {page}".encode())
        body = title and json.dumps({"articles": [{"title": title, "publishedAt": "2024-04-01T00:00:00Z"}]})
        status = 200 if title else 500
        rows.append((number, request, run, clock, category, page, attempt, clock, status, body, None))
    return spark.createDataFrame(rows, RESPONSES)


def test_feed_loads_each_landed_line_once(spark):
    lake = new_lake(spark, "feed")
    recorded = responses(
        spark,
        (1, 9, "health", 1, 1, "first"),
        (1, 9, "sports", 1, 1, None), (1, 9, "sports", 1, 2, "retried"),
        (1, 15, "health", 1, 1, "same day"),  # lands on a day that is loaded already
        (2, 9, "health", 1, 1, "half"), (2, 9, "health", 2, 1, None), (2, 9, "health", 2, 2, None),
        (2, 9, "science", 1, 1, None), (2, 9, "science", 1, 2, None),
        (3, 9, "health", 1, 1, "last"),
        (4, 9, "health", 1, 1, "beyond"), (4, 9, "health", 2, 1, None),
    )
    reports = replay_feed(spark, lake, recorded)
    assert [r.failed for r in reports] == [[], [], ["health", "science"], [], ["health"]]
    assert [sum(c.rows_written for c in r.loads) for r in reports] == [2, 1, 0, 2, 0]
    expected = [("health", t) for t in ("first", "half", "last", "same day")] + [("sports", "retried")]
    assert titles(spark, lake) == expected
    cursors = read_cursor_log(spark, lake.state).groupBy("layer", "category").agg(F.max("cursor_date").alias("day"))
    assert {(r.layer, r.category, r.day.day) for r in cursors.collect()} == {
        ("raw", "health", 3), ("trusted", "health", 3), ("raw", "sports", 1), ("trusted", "sports", 1),
    }
    replay_feed(spark, lake, recorded)
    assert titles(spark, lake) == expected


def lines(spark, *items):
    """Rows of ``(run, value)`` on one day."""
    return spark.createDataFrame(
        [("health", "2024-03", "05", run, value) for run, value in items],
        "category string, y string, d string, run string, value string",
    )


def envelope(stamp, *names):
    articles = [{"title": name, "publishedAt": "2024-03-04T10:00:00Z"} for name in names]
    return json.dumps({"metadata": {"ingestion_timestamp": stamp}, "data": {"articles": articles}})


def test_clean_rerun_empties_the_quarantine_and_is_parsed_once(spark, monkeypatch):
    lake = new_lake(spark, "rerun")
    day = dt.date(2024, 3, 5)
    append_cursor_rows(cursor_rows(spark, [("raw", "health", day, "r", None)], RUN_TS), lake.state)
    write_raw(lines(spark, ("r1", envelope("s1", "a")), ("r1", "{cut"), ("r2", "{cut too")), lake.raw)
    load.load_runs(spark, lake, RUN_TS)
    quarantined = spark.read.schema("run string, value string").parquet
    assert sorted(r.run for r in quarantined(lake.quarantine).collect()) == ["r1", "r2"]
    write_raw(lines(spark, ("r1", envelope("s1", "a", "b"))), lake.raw)
    parsed = []
    parse = load.parse_envelopes
    monkeypatch.setattr(load, "parse_envelopes", lambda raw: parsed.append(raw) or parse(raw))
    batches = []
    flatten = load.flatten_parsed
    monkeypatch.setattr(load, "flatten_parsed", lambda *args: batches.append(flatten(*args)) or batches[-1])
    assert [r.rows_written for r in load.load_runs(spark, lake, RUN_TS)] == [2]
    assert len(parsed) == 1 and all("/staging/parsed" in path for path in batches[0].inputFiles())
    assert titles(spark, lake) == [("health", "a"), ("health", "b")]
    assert [r.run for r in quarantined(lake.quarantine).collect()] == ["r2"]
    assert load.load_runs(spark, lake, RUN_TS) == []


def test_stream_follows_runs_that_land_again(spark):
    lake = new_lake(spark, "stream-reruns")
    shared = ("r2", envelope("s1", "of another run"))
    first = [("r1", envelope("s1", "a", "a")), ("r1", envelope("s1", "a", "a")), ("r1", "{cut"), shared]
    first += [("r3", envelope("gone later", "x")), ("r3", envelope("s3", "y"))]
    write_raw(lines(spark, *first).repartition(5), lake.raw)
    load_stream(spark, lake, RUN_TS, max_files_per_trigger=1)
    assert len(titles(spark, lake)) == 7
    for landed in ([("r1", envelope("s1", "a", "a")), ("r3", envelope("s3", "y"))],) * 2:
        write_raw(lines(spark, *landed), lake.raw)
        load_stream(spark, lake, RUN_TS, max_files_per_trigger=1)
        present = flatten_envelopes(lines(spark, *landed, shared), RUN_TS)
        found = read_trusted(spark, lake.trusted)
        assert rows_key(map(tuple, found.collect())) == rows_key(map(tuple, present.collect()))
        assert spark.read.schema("value string").parquet(lake.quarantine).count() == 0
