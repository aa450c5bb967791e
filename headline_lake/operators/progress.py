"""Cursors: effective positions, pending days and anomalies.

The cursor log is append-only. A layer's effective cursor for a category is
its largest ``cursor_date``; the trusted load's pending days run from the day
after the trusted cursor through the raw cursor. Cursor tables hold one row
per run and category, so they stay small however large the data grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headline_lake.functions.timefmt import day_dir, run_day


def effective_cursors(cursor_log: DataFrame) -> DataFrame:
    """One row per (layer, category): the largest ``cursor_date``, the latest
    publication date recorded with it, and the number of appends."""
    latest = F.max(F.struct("cursor_date", "max_published_date"))
    return (
        cursor_log.groupBy("layer", "category")
        .agg(latest.alias("_latest"), F.count("*").alias("appends"))
        .select(
            "layer",
            "category",
            F.col("_latest.cursor_date").alias("cursor_date"),
            F.col("_latest.max_published_date").alias("max_published_date"),
            "appends",
        )
    )


def cursor_pairs(cursor_log: DataFrame) -> DataFrame:
    """Per category: ``raw_cursor`` and ``trusted_cursor`` (either may be null)."""
    return cursor_log.groupBy("category").agg(
        F.max(F.when(F.col("layer") == "raw", F.col("cursor_date"))).alias("raw_cursor"),
        F.max(F.when(F.col("layer") == "trusted", F.col("cursor_date"))).alias(
            "trusted_cursor"
        ),
    )


def stale_categories(cursor_log: DataFrame) -> DataFrame:
    """Whether each category with a raw cursor can skip its trusted load."""
    return (
        cursor_pairs(cursor_log)
        .where(F.col("raw_cursor").isNotNull())
        .select(
            "category",
            "raw_cursor",
            "trusted_cursor",
            F.coalesce(F.col("trusted_cursor") >= F.col("raw_cursor"), F.lit(False)).alias(
                "skip"
            ),
        )
    )


def run_days(lines: DataFrame) -> DataFrame:
    """Distinct ``(category, day)`` run days of raw lines, from ``y`` and ``d``."""
    return (
        lines.select("category", run_day(F.col("y"), F.col("d")).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )


def pending_days(cursor_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Ingestion days each category still has to load, with ``has_data``.

    The range starts the day after the trusted cursor, or at the category's
    earliest run day when it has no trusted cursor, and ends at the raw
    cursor, both included. Days without data are listed. The day list has one
    row per category and calendar day, so it stays small.
    """
    days = run_days(lines)
    first_days = days.groupBy("category").agg(F.min("day").alias("first_day"))
    start = F.coalesce(F.date_add(F.col("trusted_cursor"), 1), F.col("first_day"))
    ranges = (
        cursor_pairs(cursor_log)
        .where(F.col("raw_cursor").isNotNull())
        .join(first_days, "category", "left")
        .select("category", start.alias("start"), "raw_cursor")
        .where(F.col("start") <= F.col("raw_cursor"))
        .select("category", F.explode(F.sequence("start", "raw_cursor")).alias("day"))
    )
    return ranges.join(days.withColumn("has_data", F.lit(True)), ["category", "day"], "left").select(
        "category", "day", F.coalesce(F.col("has_data"), F.lit(False)).alias("has_data")
    )


def partition_keys(cursor_log: DataFrame) -> DataFrame:
    """Raw day folder names for each distinct cursor date."""
    return (
        cursor_log.select("layer", "category", "cursor_date")
        .distinct()
        .select(
            "layer",
            "category",
            "cursor_date",
            day_dir(F.col("cursor_date")).alias("day_dir"),
        )
        .withColumn("path", F.concat(F.col("category"), F.lit("/"), F.col("day_dir")))
    )


def cursor_anomalies(cursor_log: DataFrame) -> DataFrame:
    """Appends that repeat a row, move a cursor back, or claim publication
    beyond their cursor."""
    columns = [
        "layer",
        "category",
        "cursor_date",
        "run",
        "max_published_date",
        "written_at",
    ]
    same_row = Window.partitionBy(*columns)
    earlier = (
        Window.partitionBy("layer", "category")
        .orderBy(F.unix_micros("written_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = cursor_log.select(
        *columns,
        (F.count(F.lit(1)).over(same_row) > 1).alias("repeat"),
        F.coalesce(
            F.max("cursor_date").over(earlier) > F.col("cursor_date"), F.lit(False)
        ).alias("backward"),
        F.coalesce(F.col("max_published_date") > F.col("cursor_date"), F.lit(False)).alias(
            "beyond"
        ),
    )
    return flagged.where(F.col("repeat") | F.col("backward") | F.col("beyond"))




def parse_cursor_files(files: DataFrame) -> DataFrame:
    """Dates of plain-text cursor files; ``valid`` is false for other text."""
    body = F.btrim(
        F.regexp_replace(F.col("body"), r"^\x{FEFF}", ""), F.lit(" \t\r\n")
    )
    date = F.when(
        body.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(body, "yyyy-MM-dd")
    )
    return files.select(
        "path",
        "layer",
        "category",
        date.alias("cursor_date"),
        date.isNotNull().alias("valid"),
    )


def raw_cursor_appends(
    lines: DataFrame, written_at: dt.datetime
) -> DataFrame:
    """One raw cursor row per category: its latest run day and that day's
    latest run."""
    days = lines.select(
        "category", run_day(F.col("y"), F.col("d")).alias("day"), "run"
    ).where(F.col("day").isNotNull())
    latest = days.groupBy("category").agg(F.max(F.struct("day", "run")).alias("_m"))
    return latest.select(
        F.lit("raw").alias("layer"),
        "category",
        F.col("_m.day").alias("cursor_date"),
        F.col("_m.run").alias("run"),
        F.lit(None).cast("date").alias("max_published_date"),
        F.lit(written_at).cast("timestamp").alias("written_at"),
    )
