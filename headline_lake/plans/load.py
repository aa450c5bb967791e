"""Incremental trusted loads driven by cursors.

The raw cursor of a category says which run day landed last; the trusted
cursor says which ingestion day was loaded last. A load reads only the raw
day folders between the two, flattens them, quarantines lines that cannot
give rows, merges the rows by snapshot, and only then appends trusted
cursors. A crash before the cursor append makes the next run redo the same
days, and the snapshot merge makes that redo give the same table.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import logging
from collections.abc import Callable, Iterable, Sized
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_lake.functions.timefmt import run_day
from headline_lake.operators.envelopes import bad_lines, flatten_parsed, parse_envelopes
from headline_lake.operators.progress import cursor_pairs, pending_days
from headline_lake.plans.lake import Lake, merge_by_snapshot, stage
from headline_lake.plans.swap import swap_partitions
from headline_lake.schemas import DEFAULT_RUN_TS, RAW_PARTITIONS
from headline_lake.sources.cursors import append_cursor_rows, cursor_rows, read_cursor_log
from headline_lake.sources.raw import Run, landed_runs, read_raw_root, read_runs
from headline_lake.sources.trusted import path_exists

log = logging.getLogger(__name__)

T = TypeVar("T", bound=Sized)


@dataclasses.dataclass
class CategoryReport:
    """Outcome of one category in one load."""

    category: str
    pending_days: int
    lines_read: int
    rows_written: int
    failure: str | None = None


def landed_days(spark: SparkSession, raw_root: str) -> DataFrame:
    """``(category, y, d)`` of every raw day folder, from the listing alone."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(raw_root)
    fs = base.getFileSystem(conf)
    pattern = jvm.org.apache.hadoop.fs.Path(f"{raw_root}/category=*/y=*/d=*")
    folders = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    rows = []
    for status in fs.globStatus(pattern) or []:
        parts = status.getPath().toString().split("/")[-3:]
        rows.append(tuple(folders.unescapePathName(p.split("=", 1)[1]) for p in parts))
    return spark.createDataFrame(rows, "category string, y string, d string")


def pending_plan(spark: SparkSession, lake: Lake) -> dict[str, list[dt.date]]:
    """Pending ingestion days per category, from cursors and the listing."""
    pending = pending_days(read_cursor_log(spark, lake.state), landed_days(spark, lake.raw))
    plan: dict[str, list[dt.date]] = {}
    for row in pending.orderBy("category", "day").collect():
        plan.setdefault(row["category"], []).append(row["day"])
    return plan


def quarantine(spark: SparkSession, bad: DataFrame, lake: Lake, runs: Iterable[Run] = ()) -> None:
    """Make ``bad`` (see ``bad_lines``) the quarantine of the ``runs`` it was found in.

    Runs without bad lines leave the quarantine, and doing it again changes nothing.
    """
    swap_partitions(spark, bad, lake.quarantine, set(runs), RAW_PARTITIONS)


def load_lines(
    spark: SparkSession, lake: Lake, lines: DataFrame, runs: Iterable[Run], run_ts: dt.datetime
) -> tuple[DataFrame, dict]:
    """Quarantine, flatten and merge ``lines``, which are all lines of ``runs``.

    Lines are read and parsed once; quarantine, rows, snapshots and counts come
    from what that stored. Returns the batch rows and a report.
    """
    parsed = parse_envelopes(lines)
    kept = F.when(~F.col("counting"), F.col("value")).alias("value")
    columns = ["blank", "is_object", "counting", "ingestion_timestamp", "articles"]
    parsed = stage(spark, parsed.select(*RAW_PARTITIONS, *columns, kept), lake.staging("parsed"))
    quarantine(spark, bad_lines(parsed), lake, runs)
    batch = flatten_parsed(parsed, run_ts)
    snapshots = parsed.where("counting").select("category", "ingestion_timestamp")
    merge_report = merge_by_snapshot(
        spark, batch, lake.trusted, lake.staging("merge"), snapshots, lake.snapshot_index, stored=True
    )
    return batch, {"lines": parsed, **merge_report}


def load_days(
    spark: SparkSession,
    lake: Lake,
    days: dict[str, list[dt.date]],
    run_ts: dt.datetime,
) -> tuple[DataFrame, dict]:
    """Load the raw lines of ``days`` as ``load_lines`` does."""
    wanted = {c: [d.isoformat() for d in ds] for c, ds in days.items() if ds}
    runs = landed_runs(spark, lake.raw, wanted)
    return load_lines(spark, lake, read_raw_root(spark, lake.raw, wanted), runs, run_ts)


def latest_publication_days(partitions: set) -> dict[str, dt.date]:
    """Latest UTC publication day per category from ``(category, y, d)``
    partition keys; ``y`` and ``d`` are the UTC month and day of
    ``publishedAt``, so this is the latest publication date of the rows."""
    latest: dict[str, dt.date] = {}
    for category, y, d in partitions:
        if y is None or d is None:
            continue
        day = dt.date(int(y[:4]), int(y[5:7]), int(d))
        if category not in latest or day > latest[category]:
            latest[category] = day
    return latest


def trusted_cursor_rows(
    spark: SparkSession,
    batch_partitions: set,
    last_days: dict[str, dt.date],
    run_ts: dt.datetime,
) -> DataFrame:
    """One trusted cursor row per category: its last loaded day and the
    latest UTC publication date among its batch rows (null when none)."""
    published = latest_publication_days(batch_partitions)
    written_at = run_ts.astimezone(dt.timezone.utc)
    run = written_at.strftime("%Y%m%dT%H%M%S")
    return cursor_rows(
        spark,
        [
            ("trusted", category, day, run, published.get(category))
            for category, day in sorted(last_days.items())
        ],
        written_at,
    )


def category_counts(df: DataFrame) -> dict[str, int]:
    """How many rows each category has."""
    return {r["category"]: r["n"] for r in df.groupBy("category").agg(F.count("*").alias("n")).collect()}


def _load_plan(
    spark: SparkSession, lake: Lake, plan: dict[str, list[dt.date]], run_ts: dt.datetime
) -> list[CategoryReport]:
    batch, report = load_days(spark, lake, plan, run_ts)
    append_cursor_rows(
        trusted_cursor_rows(
            spark, report["batch_partitions"], {c: ds[-1] for c, ds in plan.items()}, run_ts
        ),
        lake.state,
    )
    lines = category_counts(report["lines"])
    rows = category_counts(batch)
    return [
        CategoryReport(c, len(ds), lines.get(c, 0), rows.get(c, 0)) for c, ds in sorted(plan.items())
    ]


def load_each(
    plan: dict[str, T], load: Callable[[dict[str, T]], list[CategoryReport]]
) -> list[CategoryReport]:
    """Load all categories of ``plan`` at once or, if that fails, one by one. Those
    that fail again are named with the failure, and the others load."""
    try:
        return load(plan)
    except Exception as error:
        log.warning("loading categories one by one: %s", error)
    reports = []
    for category, part in sorted(plan.items()):
        try:
            reports += load({category: part})
        except Exception as error:
            log.warning("category %s failed: %s", category, error)
            reports.append(CategoryReport(category, len(part), 0, 0, str(error)))
    return reports


def load_incremental(
    spark: SparkSession, lake: Lake, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> list[CategoryReport]:
    """Load every category's pending days, then move cursors.

    All categories share one batch. If it fails, each is loaded by itself: those
    that fail again keep their cursor and are named with the failure in the
    report, and the others load.
    """
    plan = pending_plan(spark, lake)
    return load_each(plan, lambda part: _load_plan(spark, lake, part, run_ts)) if plan else []


LEDGER = "category string, y string, d string, run string, files string"


def pending_runs(spark: SparkSession, lake: Lake) -> dict[str, dict[Run, str]]:
    """Landed runs per category that the ledger of loaded runs does not have, up to
    the day of the raw cursor, each with a digest of its files.

    A run that lands on a day already loaded is pending, and so is one that
    has landed again since.
    """
    cursors = {
        row["category"]: row["raw_cursor"] for row in cursor_pairs(read_cursor_log(spark, lake.state)).collect()
    }
    loaded = set()
    if path_exists(spark, lake.loaded_runs):
        loaded = {tuple(row) for row in spark.read.schema(LEDGER).parquet(lake.loaded_runs).collect()}
    pending: dict[str, dict[Run, str]] = {}
    for run, names in landed_runs(spark, lake.raw).items():
        category, y, d, _ = run
        files = hashlib.sha256("/".join(sorted(names)).encode()).hexdigest()
        if cursors.get(category) and f"{y}-{d}" <= cursors[category].isoformat() and (*run, files) not in loaded:
            pending.setdefault(category, {})[run] = files
    return pending


def load_runs(spark: SparkSession, lake: Lake, run_ts: dt.datetime = DEFAULT_RUN_TS) -> list[CategoryReport]:
    """Load every pending run, then enter it in the ledger and move cursors.

    After a crash before the ledger, the same runs load again to the same table.
    Categories fail alone, as in ``load_incremental``.
    """

    def load(plan: dict[str, dict[Run, str]]) -> list[CategoryReport]:
        runs = {run: files for part in plan.values() for run, files in part.items()}
        batch, report = load_lines(spark, lake, read_runs(spark, lake.raw, runs), runs, run_ts)
        days = {category: {dt.date.fromisoformat(f"{y}-{d}") for _, y, d, _ in part} for category, part in plan.items()}
        last_days = {category: max(own) for category, own in days.items()}
        append_cursor_rows(trusted_cursor_rows(spark, report["batch_partitions"], last_days, run_ts), lake.state)
        entries = spark.createDataFrame([(*run, files) for run, files in runs.items()], LEDGER)
        entries.coalesce(1).write.mode("append").parquet(lake.loaded_runs)
        lines, rows = category_counts(report["lines"]), category_counts(batch)
        return [CategoryReport(c, len(days[c]), lines.get(c, 0), rows.get(c, 0)) for c in sorted(plan)]

    plan = pending_runs(spark, lake)
    return load_each(plan, load) if plan else []


def catch_up(
    spark: SparkSession,
    lake: Lake,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    max_rounds: int | None = None,
) -> list[dict]:
    """Repeat the load one ingestion day per category until nothing is
    pending; each round appends its cursors after its data write.

    Pending days are read from the cursors once. Each round moves every
    category's trusted cursor to its first pending day, which leaves exactly
    the remaining days pending, so later rounds advance the plan on the
    driver instead of re-reading state. Stopping after any round (or after
    ``max_rounds``) and starting again recomputes the plan from the cursors
    and gives the same table.
    """
    plan = pending_plan(spark, lake)
    rounds = []
    number = 0
    while plan and (max_rounds is None or number < max_rounds):
        number += 1
        first = {c: ds[0] for c, ds in plan.items()}
        batch, report = load_days(spark, lake, {c: [d] for c, d in first.items()}, run_ts)
        append_cursor_rows(
            trusted_cursor_rows(spark, report["batch_partitions"], first, run_ts), lake.state
        )
        rounds.append({"round": number, "categories": len(first), "rows_written": batch.count()})
        plan = {c: ds[1:] for c, ds in plan.items() if len(ds) > 1}
    return rounds


def reload_range(
    spark: SparkSession,
    lake: Lake,
    since: dt.date,
    until: dt.date,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> dict:
    """Rebuild the snapshots of run days ``since``..``until`` from raw,
    without reading or moving cursors."""
    days = landed_days(spark, lake.raw).select(
        "category", run_day(F.col("y"), F.col("d")).alias("day")
    )
    in_range = days.where(F.col("day").between(F.lit(since), F.lit(until))).collect()
    plan: dict[str, list[dt.date]] = {}
    for row in in_range:
        plan.setdefault(row["category"], []).append(row["day"])
    if not plan:
        return {"partitions_written": 0}
    _, report = load_days(spark, lake, plan, run_ts)
    return {k: v for k, v in report.items() if k != "lines"}


