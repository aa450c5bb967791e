"""Calling the feed service from executors.

Requests are rows; ``mapInPandas`` calls an injected transport for each one
inside Spark tasks, so the number of partitions bounds the concurrency and a
pause after each successful call bounds each task's request rate. The
transport adds the service key itself, so the key never appears in a row, a
plan or an error text. ``fetch_in_passes`` stores each pass once, since every
action would otherwise repeat the calls.
"""

from __future__ import annotations

import datetime as dt
import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_lake.operators.responses import parse_bodies
from headline_lake.plans.lake import stage

# transport(request, timeout_seconds) -> (status_code, body, error)
Transport = Callable[[dict, float], tuple]

RESPONSE_SCHEMA = (
    "request_id bigint, run string, run_ts timestamp, category string, page int, "
    "attempt int, requested_at timestamp, status_code int, body string, error string"
)
COLUMNS = [field.split()[0] for field in RESPONSE_SCHEMA.split(", ")]


def build_requests(
    spark: SparkSession,
    categories: list[str],
    run_ts: dt.datetime,
    pages: int = 1,
    first_request_id: int = 1,
) -> DataFrame:
    """One request per category and page of one run.

    Rows carry ``request_id, run, run_ts, category, page``; the service URL
    and key belong to the transport and never enter the table.
    """
    clock = run_ts.astimezone(dt.timezone.utc)
    run = clock.strftime("%Y%m%dT%H%M%S")
    rows = [
        (first_request_id + i * pages + page - 1, run, clock, category, page)
        for i, category in enumerate(categories)
        for page in range(1, pages + 1)
    ]
    return spark.createDataFrame(
        rows, "request_id bigint, run string, run_ts timestamp, category string, page int"
    )


def fetch_snapshots(
    requests: DataFrame,
    transport: Transport,
    timeout: float = 30.0,
    pause: float = 3.0,
    attempt: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Call the service once per request and give one row per answer.

    ``requests`` has ``request_id, run, run_ts, category, page`` and may
    carry any further columns the transport needs. ``attempt`` says which try
    this is. A task passes on each answer before it makes the next call, so it
    holds one body at a time.
    """
    if partitions:
        requests = requests.repartition(partitions)
    secret = re.compile(r"(?i)(api[_-]?key|apikey|token|secret)=[^&\s]+")

    # Nested, so that it travels with the task by value.
    def call(request: dict) -> tuple:
        try:
            status, body, error = transport(request, timeout)
        except Exception as exc:  # a failed call is recorded, not raised
            return None, None, secret.sub(r"\1=***", f"{type(exc).__name__}: {exc}")
        if error is not None:
            error = secret.sub(r"\1=***", str(error))
        if status is not None and status != 200 and error is None:
            error = f"HTTP {status}"
        return status, body, error

    def run_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                requested_at = dt.datetime.now(dt.timezone.utc)
                status, body, error = call({**request, "attempt": attempt})
                own = [request[name] for name in ("request_id", "run", "run_ts", "category", "page")]
                frame = pd.DataFrame([(*own, attempt, requested_at, status, body, error)], columns=COLUMNS)
                frame["status_code"] = frame["status_code"].astype("Int32")
                yield frame
                if status == 200 and pause:
                    time.sleep(pause)

    return requests.mapInPandas(run_partition, RESPONSE_SCHEMA)


# answer(requests, attempt) -> one row per request with the columns of RESPONSE_SCHEMA
Answer = Callable[[DataFrame, int], DataFrame]


def live_answers(transport: Transport, timeout: float = 30.0, pause: float = 3.0, partitions: int | None = None) -> Answer:
    """Answers from the service that ``transport`` calls."""
    return lambda requests, attempt: fetch_snapshots(requests, transport, timeout, pause, attempt, partitions)


def recorded_answers(responses: DataFrame) -> Answer:
    """Answers from recorded attempts, to run a feed again without its service."""

    def answer(requests: DataFrame, attempt: int) -> DataFrame:
        recorded = responses.where(F.col("attempt") == attempt).select(*COLUMNS)
        return recorded.join(requests.select("request_id"), "request_id", "left_semi")

    return answer


def fetch_in_passes(spark: SparkSession, requests: DataFrame, answer: Answer, folder: str) -> DataFrame:
    """Fetch all requests, then the failed ones once more.

    The second pass starts when the first has ended, so the service has had time to
    recover. Both are stored under ``folder``.
    """
    first = stage(spark, answer(requests, 1), f"{folder}/first")
    done = parse_bodies(first).where("ok").select("request_id")
    second = stage(spark, answer(requests.join(done, "request_id", "left_anti"), 2), f"{folder}/second")
    return first.unionByName(second)
