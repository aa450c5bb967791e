"""Fetch attempts: classification, retries and the fetch operator with an
injected transport."""

import datetime as dt

from headline_lake.operators.responses import (
    classify_responses,
    request_outcomes,
    run_report,
    serialize_envelopes,
)
from headline_lake.plans.fetch import fetch_in_passes, live_answers
from headline_lake.workspace import new_work_dir

RUN_TS = dt.datetime(2024, 4, 1, 9, 10, 7, 12300, tzinfo=dt.timezone.utc)
SCHEMA = (
    "response_id bigint, request_id bigint, run string, run_ts timestamp, category string, "
    "page int, attempt int, requested_at timestamp, status_code int, body string, error string"
)
# Made-up recorded attempts; the key in row 6 is a fake credential.
ROWS = [
    (1, 10, "r1", RUN_TS, "business", 1, 1, RUN_TS, 200, '{"totalResults": 3, "articles": [{}, {}]}', None),
    (2, 11, "r1", RUN_TS, "health", 1, 1, RUN_TS, 500, "<html>500</html>", "HTTP 500"),
    (3, 11, "r1", RUN_TS, "health", 1, 2, RUN_TS, 200, '{"articles": null,\n "status": "ok"}', None),
    (4, 12, "r1", RUN_TS, "sports", 1, 1, RUN_TS, 200, "[]", None),
    (5, 12, "r1", RUN_TS, "sports", 1, 2, RUN_TS, 200, '{"cut": ', None),
    (6, 13, "r1", RUN_TS, "science", 1, 1, RUN_TS, None, None, "ReadTimeout for url?apiKey=FAKE123&x=1"),
]


def _responses(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_classify_reasons_and_redaction(spark):
    got = {r.response_id: r for r in classify_responses(_responses(spark)).collect()}
    assert [got[i].reason for i in range(1, 7)] == [
        "ok", "http_status", "ok", "bad_payload", "bad_payload", "no_response",
    ]
    assert got[1].error is None and all(got[i].error for i in (2, 4, 5, 6))
    assert "FAKE123" not in got[6].error


def test_request_outcomes_count_one_retry(spark):
    got = {r.request_id: r for r in request_outcomes(_responses(spark)).collect()}
    assert (got[10].attempts, got[10].ok, got[10].article_count) == (1, True, 2)
    assert (got[11].attempts, got[11].ok, got[11].final_attempt, got[11].article_count) == (2, True, 2, 0)
    assert (got[12].attempts, got[12].ok, got[12].final_attempt) == (2, False, 2)
    assert (got[13].attempts, got[13].ok, got[13].status_code) == (1, False, None)


def test_serialized_line_is_one_line_and_keeps_payload(spark):
    import json

    rows = serialize_envelopes(_responses(spark)).collect()
    assert len(rows) == 2
    for row in rows:
        assert "\n" not in row.value
        parsed = json.loads(row.value)
        assert set(parsed) == {"metadata", "data"}
        assert parsed["metadata"] == {"ingestion_timestamp": "2024-04-01 09:10:07.012300+00:00"}
    health = [json.loads(r.value) for r in rows if r.response_id == 3][0]
    assert health["data"] == {"articles": None, "status": "ok"}


def test_fetch_operator_retries_once_and_redacts(spark):
    requests = spark.createDataFrame(
        [(1, "r1", RUN_TS, "business", 1), (2, "r1", RUN_TS, "health", 1), (3, "r1", RUN_TS, "science", 1)],
        "request_id bigint, run string, run_ts timestamp, category string, page int",
    )

    def transport(request, timeout):
        # A made-up service: business answers, health fails once, science always raises.
        if request["category"] == "business":
            return 200, '{"articles": []}', None
        if request["category"] == "health" and request["attempt"] == 1:
            return 502, "<html/>", None
        if request["category"] == "health":
            return 200, '{"totalResults": 1, "articles": [{}]}', None
        raise TimeoutError("no answer from https://feed.example/v2?apiKey=FAKE123")

    answer = live_answers(transport, timeout=1.0, pause=0.0, partitions=2)
    rows = fetch_in_passes(spark, requests, answer, new_work_dir(spark, "fetch")).collect()
    attempts = sorted((r.request_id, r.attempt, r.status_code) for r in rows)
    assert attempts == [(1, 1, 200), (2, 1, 502), (2, 2, 200), (3, 1, None), (3, 2, None)]
    errors = [r.error for r in rows if r.request_id == 3]
    assert all(e and "FAKE123" not in e for e in errors)
    assert [r.error for r in rows if r.request_id == 2 and r.attempt == 1] == ["HTTP 502"]


def test_bodies_are_not_shuffled_to_group_attempts(spark):
    for grouped in (request_outcomes, run_report):
        plan = grouped(_responses(spark))._jdf.queryExecution().optimizedPlan().toString()
        aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
        assert aggregates and not any("body" in line for line in aggregates)
