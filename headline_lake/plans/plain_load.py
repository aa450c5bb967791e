"""Loading a raw layer that is kept in the plain file layout.

Raw lines lie in ``<category>/y=<yyyy-MM>/d=<dd>/data_<run>.json`` and a layer's
cursors in ``<layer>/<category>/cursor.txt``. The rows go to the trusted layer of a
lake as in any other load.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import SparkSession

from headline_lake.operators.progress import parse_cursor_files
from headline_lake.plans.lake import Lake
from headline_lake.plans.load import CategoryReport, category_counts, load_each, load_lines
from headline_lake.schemas import DEFAULT_RUN_TS
from headline_lake.sources.cursors import read_plain_cursor_files
from headline_lake.sources.raw import Run, plain_run_files, read_plain_raw
from headline_lake.sources.store import Store

log = logging.getLogger(__name__)

Cursors = dict[str, dt.date | None]


def plain_cursors(spark: SparkSession, cursor_root: str, layer: str) -> Cursors:
    """The date of every category that has a cursor file; null if it has no valid one."""
    if not Store(spark, cursor_root).found(f"{cursor_root}/{layer}/*/cursor.txt"):
        return {}
    files = parse_cursor_files(read_plain_cursor_files(spark, f"{cursor_root}/{layer}", layer))
    return {row["category"]: row["cursor_date"] for row in files.collect()}


def load_plain(
    spark: SparkSession, lake: Lake, raw_root: str, cursor_root: str, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> list[CategoryReport]:
    """Load each category's pending days, then write its trusted cursor file.

    Pending days run from the day after the trusted cursor, or from the first day
    with files if there is no trusted cursor file, through the raw cursor. Only their
    files are read, and days without files are passed over. A category without a valid
    raw cursor, or whose trusted cursor file is not valid, is reported as failed and the
    others load.
    """
    raw, trusted = (plain_cursors(spark, cursor_root, layer) for layer in ("raw", "trusted"))
    files = plain_run_files(spark, raw_root)
    store = Store(spark, cursor_root)
    reports: list[CategoryReport] = []
    plan: dict[str, dict[Run, str]] = {}
    for category in sorted({run[0] for run in files} | set(raw) | set(trusted)):
        last = raw.get(category)
        after = trusted.get(category)
        if last is None or (category in trusted and after is None):
            layer = "raw" if last is None else "trusted"
            reports.append(CategoryReport(category, 0, 0, 0, f"no valid {layer} cursor"))
        elif after is None or after < last:
            low = after.isoformat() if after else ""
            plan[category] = {
                run: path for run, path in files.items()
                if run[0] == category and low < f"{run[1]}-{run[2]}" <= last.isoformat()
            }

    def load(part: dict[str, dict[Run, str]]) -> list[CategoryReport]:
        paths = {run: path for own in part.values() for run, path in own.items()}
        batch, report = load_lines(spark, lake, read_plain_raw(spark, sorted(paths.values())), paths, run_ts)
        lines, rows = category_counts(report["lines"]), category_counts(batch)
        for category in part:
            store.replace(f"{cursor_root}/trusted/{category}/cursor.txt", raw[category].isoformat())
        days = {category: len({run[1:3] for run in own}) for category, own in part.items()}
        return [CategoryReport(c, days[c], lines.get(c, 0), rows.get(c, 0)) for c in part]

    reports += load_each(plan, load) if plan else []
    for report in reports:
        if report.failure:
            log.warning("category %s failed: %s", report.category, report.failure)
    return sorted(reports, key=lambda report: report.category)
