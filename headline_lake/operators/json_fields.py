"""Which JSON fields raw envelopes hold, to notice when the feed changes shape."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_lake.functions.jsontext import is_json_object, parse_json_column
from headline_lake.functions.timefmt import run_day

FIELDS = "array<struct<path: string, type: string, n: long>>"


def json_fields(text: str) -> dict[tuple[str, str], int]:
    """How often each path and type occurs below the top of a JSON object.

    Digits don't matter here, so numbers of any length are read as floats.
    """
    found: dict[tuple[str, str], int] = {}
    left = list(json.loads(text, parse_int=float).items())
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            kind = "object"
            left += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            kind = "array"
            left += [(f"{path}[]", inner) for inner in value]
        else:
            kind = {str: "string", float: "number", bool: "boolean"}.get(type(value), "null")
        found[path, kind] = found.get((path, kind), 0) + 1
    return found


def _fields(text: str) -> list[tuple[str, str, int]]:
    """The ``FIELDS`` of one line."""
    # Half of a surrogate pair is no valid text, so it becomes a question mark.
    return [(path.encode("utf-8", "replace").decode(), kind, n) for (path, kind), n in json_fields(text).items()]


def field_profile(lines: DataFrame) -> DataFrame:
    """Profile every field of the raw lines that are JSON objects.

    ``lines`` has ``y``, ``d`` (run day) and ``value``. The result has a row per
    ``path`` and ``type`` (object, array, string, number, boolean or null). A path
    joins member names by dots and marks the elements of an array with ``[]``, as in
    ``data.articles[].url``. ``occurrences`` counts values and ``lines`` the lines
    that hold one, from ``first_day`` to ``last_day``. The top object has no row. Of
    equal names in an object the last counts, and repeated lines count as often as
    they stand. Tasks send one row per field, not one per value.
    """
    parsed = parse_json_column(lines.select("value", run_day(F.col("y"), F.col("d")).alias("day")), "value", "parsed")
    objects = parsed.where(is_json_object(F.col("value"), F.col("parsed"))).select("value", "day")
    # Without Arrow, Python holds a hundred lines at a time and not 64 MB of them.
    fields = F.udf(_fields, FIELDS, useArrow=False)
    return (
        objects.select("day", F.inline(fields("value")))
        .groupBy("path", "type")
        .agg(
            F.sum("n").alias("occurrences"),
            F.count("*").alias("lines"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
