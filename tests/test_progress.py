"""Cursor parsing and effective cursors on hand-written rows."""

import datetime as dt

from headline_lake.operators.progress import (
    cursor_anomalies,
    effective_cursors,
    parse_cursor_files,
    pending_days,
)

D = dt.date
T = dt.datetime


def test_cursor_files_tolerate_padding(spark):
    bodies = {
        "a": "2024-03-05\n",
        "b": "2024-03-05\r\n",
        "c": "\t 2024-03-05  ",
        "d": "\ufeff2024-03-05",
        "e": "2024-03-31T09:10:00",
        "f": "2024-02-30",
        "g": "yesterday",
    }
    df = spark.createDataFrame(
        [(f"raw/{k}/cursor.txt", "raw", k, v) for k, v in bodies.items()],
        "path string, layer string, category string, body string",
    )
    got = {r.category: (r.cursor_date, r.valid) for r in parse_cursor_files(df).collect()}
    for key in "abcd":
        assert got[key] == (D(2024, 3, 5), True)
    for key in "efg":
        assert got[key] == (None, False)


def _log(spark, rows):
    return spark.createDataFrame(
        rows,
        "layer string, category string, cursor_date date, run string, "
        "max_published_date date, written_at timestamp",
    )


def test_effective_cursor_never_moves_back(spark):
    log = _log(
        spark,
        [
            ("raw", "sports", D(2024, 3, 10), "r1", None, T(2024, 3, 10, 9)),
            ("raw", "sports", D(2024, 3, 8), "r2", None, T(2024, 3, 11, 9)),
            ("trusted", "sports", D(2024, 3, 7), "t1", D(2024, 3, 9), T(2024, 3, 8)),
            ("trusted", "sports", D(2024, 3, 7), "t1", D(2024, 3, 9), T(2024, 3, 8)),
        ],
    )
    got = {(r.layer, r.category): r for r in effective_cursors(log).collect()}
    assert got[("raw", "sports")].cursor_date == D(2024, 3, 10)
    assert got[("trusted", "sports")].appends == 2
    flags = {(r.run, r.repeat, r.backward, r.beyond) for r in cursor_anomalies(log).collect()}
    assert flags == {("r2", False, True, False), ("t1", True, False, True)}


def test_pending_days_lists_days_without_data(spark):
    log = _log(
        spark,
        [
            ("raw", "health", D(2024, 2, 2), "r", None, T(2024, 2, 2)),
            ("trusted", "health", D(2024, 1, 30), "t", None, T(2024, 2, 1)),
            ("raw", "technology", D(2024, 1, 5), "r", None, T(2024, 1, 5)),
            ("raw", "general", D(2024, 1, 10), "r", None, T(2024, 1, 10)),
            ("trusted", "general", D(2024, 1, 12), "t", None, T(2024, 1, 12)),
        ],
    )
    lines = spark.createDataFrame(
        [("health", "2024-02", "01"), ("technology", "2024-01", "03"), ("technology", "2024-01", "05")],
        "category string, y string, d string",
    )
    got = sorted((r.category, r.day, r.has_data) for r in pending_days(log, lines).collect())
    assert got == [
        ("health", D(2024, 1, 31), False),
        ("health", D(2024, 2, 1), True),
        ("health", D(2024, 2, 2), False),
        ("technology", D(2024, 1, 3), True),
        ("technology", D(2024, 1, 4), False),
        ("technology", D(2024, 1, 5), True),
    ]
