"""Time parsing and rendering, checked on hand-written values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headline_lake.functions.timefmt import (
    day_key,
    ingestion_instant,
    ingestion_stamp,
    month_key,
    publication_instant,
    run_id,
    utc_date,
)

UTC = dt.timezone.utc

PUBLISHED = [
    ("2024-03-05T14:22:10Z", dt.datetime(2024, 3, 5, 14, 22, 10)),
    ("2024-03-05T14:22:10.123Z", dt.datetime(2024, 3, 5, 14, 22, 10, 123000)),
    ("2024-03-05T14:22:10+00:00", dt.datetime(2024, 3, 5, 14, 22, 10)),
    ("2024-01-31T23:30:00-03:00", dt.datetime(2024, 2, 1, 2, 30)),
    ("2024-03-05T02:00:00+05:30", dt.datetime(2024, 3, 4, 20, 30)),
    ("2024-03-05 14:22:10", dt.datetime(2024, 3, 5, 14, 22, 10)),
    ("2024-03-05T14:22:10.1234567Z", dt.datetime(2024, 3, 5, 14, 22, 10, 123456)),
    ("1970-01-01T00:00:00Z", dt.datetime(1970, 1, 1)),
    ("2024-02-29T10:00:00Z", dt.datetime(2024, 2, 29, 10)),
    ("2024-02-30T10:00:00Z", None),
    ("2024-03-05T24:00:00Z", None),
    ("10:30:00", None),
    ("2024-03-05", None),
    ("not-a-date", None),
    ("", None),
    (" 2024-03-05T14:22:10Z", None),
    ("2024-03-05T14:22:10Z\n", None),
    ("Mon, 12 Feb 2024 10:12:09 GMT", None),
    ("2024-03-05T14:22Z", None),
    (None, None),
]


def _naive(value):
    if value is None:
        return None
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def test_publication_instant_and_keys(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in PUBLISHED], "t string")
        ts = publication_instant(F.col("t"))
        rows = df.select(
            "t",
            F.unix_micros(ts).alias("us"),
            month_key(utc_date(ts)).alias("y"),
            day_key(utc_date(ts)).alias("d"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    got = {r.t: (r.us, r.y, r.d) for r in rows}
    for text, expected in PUBLISHED:
        us, y, d = got[text]
        if expected is None:
            assert (us, y, d) == (None, None, None), text
        else:
            epoch = int((expected.replace(tzinfo=UTC).timestamp()) * 1_000_000)
            assert us == epoch, text
            assert (y, d) == (expected.strftime("%Y-%m"), expected.strftime("%d")), text


def test_ingestion_instant_requires_offset(spark):
    df = spark.createDataFrame(
        [
            ("2024-03-05 09:10:07.123456+00:00",),
            ("2024-03-05 09:10:07+00:00",),
            ("2024-03-05T09:10:07+00:00",),
            ("2024-03-05 09:10:07",),
        ],
        "t string",
    )
    got = [r.us for r in df.select(F.unix_micros(ingestion_instant(F.col("t"))).alias("us")).collect()]
    base = int(dt.datetime(2024, 3, 5, 9, 10, 7, tzinfo=UTC).timestamp()) * 1_000_000
    assert got == [base + 123456, base, None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_ingestion_stamp_and_run_id(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        clocks = [
            dt.datetime(2024, 4, 1, 9, 10, 7, 12300, tzinfo=UTC),
            dt.datetime(2024, 4, 1, 9, 10, 7, tzinfo=UTC),
            dt.datetime(2024, 4, 1, 0, 30, 0, 999999, tzinfo=UTC),
        ]
        df = spark.createDataFrame([(c,) for c in clocks], "ts timestamp")
        rows = df.select(
            ingestion_stamp(F.col("ts")).alias("s"), run_id(F.col("ts")).alias("r")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.s for r in rows] == [
        "2024-04-01 09:10:07.012300+00:00",
        "2024-04-01 09:10:07+00:00",
        "2024-04-01 00:30:00.999999+00:00",
    ]
    assert [r.r for r in rows] == ["20240401T091007", "20240401T091007", "20240401T003000"]
