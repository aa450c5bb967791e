"""Erasing an outlet, on made-up envelopes."""

import datetime as dt
import json

from headline_lake.plans import lake as lake_plans
from headline_lake.plans import erase, load, swap
from headline_lake.plans.erase import cut_articles, erase_outlet
from headline_lake.schemas import DEFAULT_RUN_TS
from headline_lake.sources.raw import read_raw_root, write_raw
from headline_lake.sources.trusted import read_trusted

LINES = "category string, y string, d string, run string, value string"
STAMP = '"metadata": {"ingestion_timestamp": "2024-03-0%d 06:00:00+00:00"}'


def article(source_id, name, title="t"):
    return json.dumps({"source": {"id": source_id, "name": name}, "title": title, "publishedAt": "2024-03-01T00:00:00Z"})


def test_other_text_stays_as_it_is():
    gone, kept = article("wire", None), article("Wire", "wire ")
    head, tail = '{ "data" :{"x":1.50,"articles": ', ' ,"totalResults":12345678901234567890123}, "articles":[1]}'
    line = f"{head}[{gone}, null ,{kept} , 7,{article(None, 'The Wire')}]{tail}"
    assert cut_articles(line, "wire", "The Wire") == f"{head}[null,{kept},7]{tail}"
    assert cut_articles(f"{head}[{gone}]{tail}", "wire", "x") == f"{head}[]{tail}"
    assert cut_articles('{"data":null}', "wire", "x") == '{"data":null}'


def test_nothing_of_the_outlet_is_left_in_any_layer(spark):
    gone, escaped, kept = article("wire", "W"), article("x", "The Wïre"), article("post", "Post", "about the wires")
    values = [
        ("01", "{%s, \"data\": {\"articles\": [%s, %s, null]}}" % (STAMP % 1, gone, kept)),
        ("01", "broken wire {"),
        ("02", "{%s, \"data\": {\"articles\": [%s]}}" % (STAMP % 2, escaped)),
        ("03", "broken wire only"),
        ("04", "{\"data\": {\"articles\": [%s, %s]}}" % (gone, kept)),
        ("05", "{%s, \"data\": {\"articles\": [%s]}}" % (STAMP % 5, kept)),
        ("05", "broken otherwise"),
    ]
    lake = lake_plans.new_lake(spark, "erase-test")
    write_raw(spark.createDataFrame([("a/b", "2024-03", d, "r", v) for d, v in values], LINES), lake.raw)
    days = (dt.date(2024, 3, 1), dt.date(2024, 3, 31), DEFAULT_RUN_TS)
    load.reload_range(spark, lake, *days)

    def state():
        bad = spark.read.schema("value string, d string").parquet(lake.quarantine)
        trusted = read_trusted(spark, lake.trusted)
        return (
            sorted((r.d, r.value) for r in read_raw_root(spark, lake.raw).collect()),
            sorted((r.d, r.value) for r in bad.collect()),
            sorted((r.source_id or "", r.ingestion_timestamp) for r in trusted.collect()),
        )

    report = erase_outlet(spark, lake, "wire", "The Wïre")
    assert report == {"raw_runs": 4, "quarantined_runs": 3, "trusted_partitions": 1}
    after = state()
    raw, bad, trusted = after
    assert raw == [
        ("01", "{%s, \"data\": {\"articles\": [%s,null]}}" % (STAMP % 1, kept)),
        ("02", "{%s, \"data\": {\"articles\": []}}" % (STAMP % 2)),
        ("04", "{\"data\": {\"articles\": [%s]}}" % kept),
        ("05", "broken otherwise"),
        ("05", "{%s, \"data\": {\"articles\": [%s]}}" % (STAMP % 5, kept)),
    ]
    assert bad == [raw[2], raw[3]]
    assert [source for source, _ in trusted] == ["", "post", "post"]
    assert set(erase_outlet(spark, lake, "wire", "The Wïre").values()) == {0}
    load.reload_range(spark, lake, *days)
    assert state() == after


def test_rows_that_stay_are_not_dealt_out_again(spark, monkeypatch):
    lake = lake_plans.new_lake(spark, "erase-in-place")
    line = "{%s, \"data\": {\"articles\": [%s, %s]}}" % (STAMP % 1, article("wire", "W"), article("post", "Post"))
    write_raw(spark.createDataFrame([("a", "2024-03", "01", "r", line)], LINES), lake.raw)
    load.reload_range(spark, lake, dt.date(2024, 3, 1), dt.date(2024, 3, 31), DEFAULT_RUN_TS)
    dealt = {}

    def swap_partitions(session, rows, root, *args, rebalance=True, **settings):
        dealt[root] = rebalance
        return swap.swap_partitions(session, rows, root, *args, rebalance=rebalance, **settings)

    monkeypatch.setattr(erase, "swap_partitions", swap_partitions)
    erase_outlet(spark, lake, "wire", "W")
    assert dealt == {lake.raw: False, lake.trusted: False}
    assert [r.source_id for r in read_trusted(spark, lake.trusted).collect()] == ["post"]
