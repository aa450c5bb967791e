"""Landing fetched pages in the raw layer.

Each request's first accepted attempt (at most two attempts) becomes one
envelope line under ``category=<c>/y/d/run=<run>/``. Landing replaces a
rerun's run partitions. A raw cursor is appended for each run and category
whose requests all landed, after its lines. Failures do not stop the other
categories; they are raised together at the end.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_lake.functions.timefmt import day_key, ingestion_stamp, month_key, utc_date
from headline_lake.operators.responses import envelope_line, outcomes_of_parsed, parse_bodies
from headline_lake.plans.fetch import Answer, Transport, build_requests, fetch_in_passes, live_answers, recorded_answers
from headline_lake.plans.lake import Lake, stage
from headline_lake.plans.load import CategoryReport, load_runs
from headline_lake.sources.cursors import append_cursor_rows
from headline_lake.sources.raw import write_raw

log = logging.getLogger(__name__)


class IngestFailed(RuntimeError):
    """Some requests never succeeded; ``landed`` holds what did land."""

    def __init__(self, failed: list[tuple[str, str]], landed: DataFrame):
        names = ", ".join(f"{run}/{category}" for run, category in failed)
        super().__init__(f"requests never succeeded for run/category: {names}")
        self.failed = failed
        self.landed = landed


def ingest_responses(
    spark: SparkSession,
    responses: DataFrame,
    lake: Lake,
    written_at: dt.datetime,
    strict: bool = True,
) -> DataFrame:
    """Land each request's accepted payload and move raw cursors.

    Returns one row per landed request: ``request_id, category, run, y, d,
    ingestion_timestamp, total_results, article_count``. Recorded error texts
    may hold the service key, so they are not staged. Raises
    :class:`IngestFailed` after landing when ``strict`` and any request
    failed.
    """
    # The answers are parsed and stored once; only small columns are grouped.
    answers = parse_bodies(responses.where(F.col("attempt").isin(1, 2))).select(
        "request_id", "run", "run_ts", "category", "page", "attempt", "status_code", "ok",
        "total_results", "article_count",
        F.lit(None).cast("string").alias("error"),
        F.when(F.col("ok"), F.col("body")).alias("body"),
        F.monotonically_increasing_id().alias("answer"),
    )
    answers = stage(spark, answers, lake.staging("answers"))
    outcomes = outcomes_of_parsed(answers)
    first_good = answers.where("ok").groupBy("request_id").agg(F.min(F.struct("attempt", "answer")).alias("first"))
    day = utc_date(F.col("run_ts"))
    landed = answers.join(first_good.select("first.answer"), "answer", "left_semi").select(
        "request_id",
        "category",
        "run",
        month_key(day).alias("y"),
        day_key(day).alias("d"),
        ingestion_stamp(F.col("run_ts")).alias("ingestion_timestamp"),
        "total_results",
        F.coalesce("article_count", F.lit(0)).cast("int").alias("article_count"),
        "body",
    )
    write_raw(
        landed.select(
            "category",
            "y",
            "d",
            "run",
            envelope_line(F.col("ingestion_timestamp"), F.col("body")).alias("value"),
        ),
        lake.raw,
    )
    per_run = outcomes.groupBy("run", "category").agg(
        F.min(F.col("ok").cast("int")).alias("all_ok"),
        F.max(utc_date(F.col("run_ts"))).alias("cursor_date"),
    )
    append_cursor_rows(
        per_run.where(F.col("all_ok") == 1).select(
            F.lit("raw").alias("layer"),
            "category",
            "cursor_date",
            "run",
            F.lit(None).cast("date").alias("max_published_date"),
            F.lit(written_at).cast("timestamp").alias("written_at"),
        ),
        lake.state,
    )
    result = landed.drop("body")
    failed = [
        (r["run"], r["category"])
        for r in per_run.where(F.col("all_ok") == 0).orderBy("run", "category").collect()
    ]
    if failed and strict:
        raise IngestFailed(failed, result)
    return result


def fetch_and_land(
    spark: SparkSession,
    lake: Lake,
    categories: list[str],
    run_ts: dt.datetime,
    transport: Transport,
    pages: int = 1,
    timeout: float = 30.0,
    pause: float = 3.0,
    partitions: int | None = None,
    strict: bool = True,
) -> DataFrame:
    """One fetch run: build requests, call the service on executors, call it once
    more for the requests that failed, land accepted payloads, move raw cursors,
    and raise naming the categories that still failed."""
    requests = build_requests(spark, categories, run_ts, pages)
    answer = live_answers(transport, timeout, pause, partitions)
    answers = fetch_in_passes(spark, requests, answer, lake.staging("responses"))
    return ingest_responses(spark, answers, lake, run_ts, strict)


@dataclasses.dataclass
class FeedReport:
    """What one fetch run came to: categories with a request that never succeeded,
    and what was loaded after it."""

    run: str
    failed: list[str]
    loads: list[CategoryReport]


def run_feed(
    spark: SparkSession, lake: Lake, requests: DataFrame, answer: Answer, run_ts: dt.datetime
) -> FeedReport:
    """One fetch run end to end: fetch, retry, land, load, with both cursors moved.

    The load takes every landed run that the ledger lacks, up to each category's raw
    cursor: also runs of a day that is loaded already, and earlier runs that did not
    land whole. A failing category does not stop the others.
    """
    failed: list[tuple[str, str]] = []
    try:
        ingest_responses(spark, fetch_in_passes(spark, requests, answer, lake.staging("responses")), lake, run_ts)
    except IngestFailed as failure:
        log.warning("%s", failure)
        failed = failure.failed
    run = run_ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return FeedReport(run, sorted(category for _, category in failed), load_runs(spark, lake, run_ts))


def replay_feed(spark: SparkSession, lake: Lake, responses: DataFrame) -> list[FeedReport]:
    """Run every recorded fetch run of ``responses`` again, in the order of their clocks."""
    answer = recorded_answers(responses)
    requests = ["request_id", "run", "run_ts", "category", "page"]
    reports = []
    for run in responses.select("run", "run_ts").distinct().orderBy("run_ts", "run").collect():
        own = responses.where((F.col("run") == run["run"]) & (F.col("run_ts") == F.lit(run["run_ts"])))
        clock = run["run_ts"].astimezone(dt.timezone.utc)
        reports.append(run_feed(spark, lake, own.select(*requests).distinct(), answer, clock))
    return reports
