"""A whole fetch run against a made-up service: retries, failures, landing
and raw cursors."""

import datetime as dt
import glob
import json

import pytest

from headline_lake.plans.ingest import IngestFailed, fetch_and_land
from headline_lake.plans.lake import new_lake
from headline_lake.schemas import CATEGORIES
from headline_lake.sources.cursors import read_cursor_log
from headline_lake.sources.raw import read_raw_root

RUN_TS = dt.datetime(2024, 2, 1, 9, 10, 0, 123456, tzinfo=dt.timezone.utc)
FAKE_KEY = "FAKE-KEY-0000"  # made up for the test


def transport(request, timeout):
    """A made-up feed service answering by category and attempt."""
    category, attempt = request["category"], request["attempt"]
    url = f"https://feed.example/v2/top?apiKey={FAKE_KEY}&category={category}"
    if category == "business":
        return 200, json.dumps({"status": "ok", "totalResults": 1, "articles": [{"title": "A"}]}), None
    if category == "entertainment":
        return 200, json.dumps({"status": "ok", "totalResults": 0, "articles": []}), None
    if category == "general":
        return 200, json.dumps({"status": "ok", "articles": [{"title": "G"}]}), None
    if category == "health":
        return (500, "<html/>", f"HTTP 500 for {url}") if attempt == 1 else (
            200, json.dumps({"totalResults": 2, "articles": [{}, {}]}), None)
    if category == "science":
        return 429, json.dumps({"status": "error", "code": "rateLimited"}), f"HTTP 429 for {url}"
    if category == "sports":
        return (200, "not json", None) if attempt == 1 else (200, "[]", None)
    if attempt == 1:
        raise TimeoutError(f"no answer within {timeout} s from {url}")
    return 200, json.dumps({"totalResults": 5, "articles": [{"title": "T"}]}), None


def test_fetch_run_lands_successes_and_names_failures(spark):
    lake = new_lake(spark, "ingest-test")
    with pytest.raises(IngestFailed) as failure:
        fetch_and_land(spark, lake, list(CATEGORIES), RUN_TS, transport, pause=0.0, partitions=3)
    assert sorted(c for _, c in failure.value.failed) == ["science", "sports"]
    assert FAKE_KEY not in str(failure.value)
    landed = failure.value.landed.collect()
    assert sorted(r.category for r in landed) == [
        "business", "entertainment", "general", "health", "technology",
    ]
    passes = [glob.glob(f"{lake.root}/staging/responses-*/{name}") for name in ("first", "second")]
    first, second = (spark.read.parquet(*found) for found in passes)
    assert (first.count(), second.count()) == (7, 4)
    assert first.agg({"requested_at": "max"}).first()[0] < second.agg({"requested_at": "min"}).first()[0]
    lines = read_raw_root(spark, lake.raw).collect()
    assert len(lines) == 5
    for line in lines:
        parsed = json.loads(line.value)
        assert parsed["metadata"] == {"ingestion_timestamp": "2024-02-01 09:10:00.123456+00:00"}
        assert (line.y, line.d, line.run) == ("2024-02", "01", "20240201T091000")
        assert FAKE_KEY not in line.value
    cursors = read_cursor_log(spark, lake.state).collect()
    assert sorted(r.category for r in cursors) == [
        "business", "entertainment", "general", "health", "technology",
    ]
    assert {r.cursor_date for r in cursors} == {dt.date(2024, 2, 1)}
