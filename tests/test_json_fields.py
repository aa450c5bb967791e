"""JSON objects with repeated names, and the profile of JSON fields, on made-up lines."""

import datetime as dt

from headline_lake.operators.envelopes import flatten_envelopes, read_envelopes
from headline_lake.operators.json_fields import field_profile
from headline_lake.operators.responses import parse_payloads

LINES = "category string, y string, d string, run string, value string"


def test_the_last_of_equal_names_counts(spark):
    bodies = ['{"a":1,"a":2}', '{"totalResults":1,"articles":[1],"totalResults":7}', '{"a":1} {"a":1}']
    responses = spark.createDataFrame(
        [(i, 200, body) for i, body in enumerate(bodies)], "response_id long, status_code int, body string"
    )
    found = {r.response_id: r for r in parse_payloads(responses).collect()}
    assert [found[i].is_object for i in range(3)] == [True, True, False]
    assert found[1].total_results == 7 and found[1].article_count == 1
    line = (
        '{"metadata":{"ingestion_timestamp":"old","ingestion_timestamp":"2024-03-01 06:00:00+00:00"},'
        '"data":{"articles":[{"title":"first","title":"last"}]}}'
    )
    lines = spark.createDataFrame([("health", "2024-03", "01", "1", line)], LINES)
    assert not read_envelopes(lines).first().broken
    row = flatten_envelopes(lines).first()
    assert (row.title, row.ingestion_timestamp) == ("last", "2024-03-01 06:00:00+00:00")


def test_fields_are_counted_by_path_and_type(spark):
    values = [
        ("01", '{"a":{"b":[1,2.5,"x",null,[true]]}," k.é":{},"":{"z":1}}'),
        ("03", '{"a":{"b":[]},"a":{"b":[1e999,' + "9" * 900 + ']},"\\ud800":1}'),
        ("03", '{"a":{"b":[]}}'),
        ("04", "[1]"),
        ("04", '{"a":1'),
        ("04", ""),
        ("04", None),
        ("05", "{}"),
    ]
    lines = spark.createDataFrame([("health", "2024-03", d, "1", v) for d, v in values], LINES)
    found = {(r.path, r.type): (r.occurrences, r.lines, r.first_day.day, r.last_day.day) for r in field_profile(lines).collect()}
    assert found == {
        ("a", "object"): (3, 3, 1, 3),
        ("a.b", "array"): (3, 3, 1, 3),
        ("a.b[]", "number"): (4, 2, 1, 3),
        ("a.b[]", "string"): (1, 1, 1, 1),
        ("a.b[]", "null"): (1, 1, 1, 1),
        ("a.b[]", "array"): (1, 1, 1, 1),
        ("a.b[][]", "boolean"): (1, 1, 1, 1),
        (" k.é", "object"): (1, 1, 1, 1),
        ("", "object"): (1, 1, 1, 1),
        (".z", "number"): (1, 1, 1, 1),
        ("?", "number"): (1, 1, 3, 3),
    }
    assert field_profile(lines.limit(0)).count() == 0
    assert isinstance(field_profile(lines).first().first_day, dt.date)


def test_long_lines_reach_python_few_at_a_time(spark):
    """Arrow would collect up to 64 MB of lines for every task."""
    lines = spark.createDataFrame([("health", "2024-03", "01", "1", '{"a":1}')], LINES)
    profile = field_profile(lines)
    assert profile.count() == 1
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "InPandas" not in plan and "ArrowEvalPython" not in plan
