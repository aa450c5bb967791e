"""The plain folder layout of raw objects and cursor files, and request
building."""

import datetime as dt
import tempfile
from pathlib import Path

from headline_lake.operators.progress import parse_cursor_files
from headline_lake.plans import plain_load
from headline_lake.plans.fetch import build_requests
from headline_lake.plans.lake import new_lake
from headline_lake.schemas import CATEGORIES
from headline_lake.sources.cursors import read_plain_cursor_files
from headline_lake.sources.raw import read_plain_raw
from headline_lake.sources.trusted import read_trusted


def test_plain_raw_layout(spark):
    root = Path(tempfile.mkdtemp(prefix="plain-raw-"))
    # Made-up objects in the plain layout; one holds two lines.
    files = {
        "business/y=2024-01/d=05/data_20240105T091000.json": '{"a": 1}\n',
        "business/y=2024-01/d=05/data_20240105T150000.json": '{"a": 2}\n{"a": 3}\n',
        "health/y=2024-02/d=01/data_20240201T091000.json": "not json\n",
        "health/y=2024-02/d=01/notes.txt": "ignored\n",
    }
    for rel, text in files.items():
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    rows = sorted(tuple(r) for r in read_plain_raw(spark, str(root)).collect())
    assert rows == [
        ("business", "2024-01", "05", "20240105T091000", '{"a": 1}'),
        ("business", "2024-01", "05", "20240105T150000", '{"a": 2}'),
        ("business", "2024-01", "05", "20240105T150000", '{"a": 3}'),
        ("health", "2024-02", "01", "20240201T091000", "not json"),
    ]


def test_plain_cursor_files(spark):
    root = Path(tempfile.mkdtemp(prefix="plain-cursors-"))
    for category, body in {"business": "2024-03-05\n", "sports": "2024-03-31T09:10:00"}.items():
        (root / category).mkdir()
        (root / category / "cursor.txt").write_text(body)
    rows = parse_cursor_files(read_plain_cursor_files(spark, str(root), "raw")).collect()
    got = sorted((r.path, r.category, r.cursor_date, r.valid) for r in rows)
    assert got == [
        ("raw/business/cursor.txt", "business", dt.date(2024, 3, 5), True),
        ("raw/sports/cursor.txt", "sports", None, False),
    ]


def test_build_requests_one_per_category_and_page(spark):
    clock = dt.datetime(2024, 4, 1, 9, 10, 7, tzinfo=dt.timezone.utc)
    rows = build_requests(spark, list(CATEGORIES), clock, pages=2).collect()
    assert len(rows) == 14
    assert len({r.request_id for r in rows}) == 14
    assert {r.run for r in rows} == {"20240401T091007"}
    assert "apiKey" not in " ".join(str(tuple(r)) for r in rows)


def test_plain_load_reads_pending_days_and_writes_cursor_files(spark, monkeypatch):
    """Objects and cursors are made up; sports has a bad cursor and general none."""
    lake = new_lake(spark, "plain-load")
    raw, cursors = (Path(tempfile.mkdtemp(prefix="plain-")) for _ in range(2))
    line = '{"metadata": {"ingestion_timestamp": "%s"}, "data": {"articles": [{"title": "%s"}]}}\n'
    for category in ("health", "sports", "general", "arts & film"):
        for day in ("04", "05", "07", "08"):
            folder = raw / category / "y=2024-03" / f"d={day}"
            folder.mkdir(parents=True)
            (folder / f"data_202403{day}T091000.json").write_text(line % (day, f"{category} {day}"))
    bodies = {"raw/health": "2024-03-07\n", "trusted/health": "2024-03-04", "raw/arts & film": "2024-03-05"}
    bodies |= {"raw/sports": "2024-03-07", "trusted/sports": "soon"}
    for name, body in bodies.items():
        (cursors / name).mkdir(parents=True)
        (cursors / name / "cursor.txt").write_text(body)
    read, opened = plain_load.read_plain_raw, []
    monkeypatch.setattr(plain_load, "read_plain_raw", lambda spark, paths: opened.extend(paths) or read(spark, paths))

    reports = plain_load.load_plain(spark, lake, str(raw), str(cursors))
    assert [(r.category, r.rows_written, r.failure) for r in reports] == [
        ("arts & film", 2, None), ("general", 0, "no valid raw cursor"),
        ("health", 2, None), ("sports", 0, "no valid trusted cursor"),
    ]
    expected = ["arts & film 04", "arts & film 05", "health 05", "health 07"]
    assert sorted(r.title for r in read_trusted(spark, lake.trusted).collect()) == expected
    assert len(opened) == 4 and not any("d=08" in path for path in opened)
    assert (cursors / "trusted/health/cursor.txt").read_text() == "2024-03-07"
    assert (cursors / "trusted/arts & film/cursor.txt").read_text() == "2024-03-05"
    again = plain_load.load_plain(spark, lake, str(raw), str(cursors))
    assert [r.category for r in again] == ["general", "sports"] and len(opened) == 4
