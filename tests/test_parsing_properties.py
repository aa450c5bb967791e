"""Publication-time and stamp parsing agree with a plain Python reading of
the same rules on generated text, valid and not."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from headline_lake.functions.jsontext import is_json_object
from headline_lake.functions.timefmt import ingestion_instant, publication_instant

ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?"
)
STAMP = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?([+-]\d{2}:\d{2})")


def _python_instant(text, pattern, zone_required):
    match = pattern.fullmatch(text) if text is not None else None
    if not match:
        return None
    year, month, day, hour, minute, second, fraction, zone = match.groups()
    if zone is None and zone_required:
        return None
    micros = int((fraction or "0")[:6].ljust(6, "0"))
    if zone in (None, "Z"):
        offset = dt.timedelta(0)
    else:
        sign = 1 if zone[0] == "+" else -1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 18 or minutes > 59 or (hours == 18 and minutes > 0):
            return None
        offset = sign * dt.timedelta(hours=hours, minutes=minutes)
    try:
        local = dt.datetime(int(year), int(month), int(day), int(hour), int(minute), int(second), micros)
    except ValueError:
        return None
    instant = local.replace(tzinfo=dt.timezone(offset)).astimezone(dt.timezone.utc)
    return int(instant.timestamp()) * 1_000_000 + instant.microsecond


def _two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


texts = st.tuples(
    st.integers(1971, 2099).map(str),
    _two(0, 13),
    _two(0, 32),
    st.sampled_from(["T", " ", "t", "  "]),
    _two(0, 25),
    _two(0, 60),
    _two(0, 61),
    st.sampled_from(["", ".1", ".123", ".123456", ".1234567", "."]),
    st.sampled_from(["", "Z", "z", "+00:00", "-03:00", "+05:30", "+14:00", "+19:00", "+0530", " "]),
).map("".join)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=300, max_size=300))
def test_parsers_match_python_rules(spark, samples):
    df = spark.createDataFrame([(t,) for t in samples], "t string")
    rows = df.select(
        "t",
        F.unix_micros(publication_instant(F.col("t"))).alias("pub"),
        F.unix_micros(ingestion_instant(F.col("t"))).alias("ing"),
    ).collect()
    for row in rows:
        assert row.pub == _python_instant(row.t, ISO, zone_required=False), row.t
        assert row.ing == _python_instant(row.t, STAMP, zone_required=True), row.t


def _python_is_object(text):
    def reject(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject), dict)
    except ValueError:
        return False


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**12), 10**12) | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=8,
)


def _mutate(pair):
    value, cut, tail, pad = pair
    text = json.dumps(value, ensure_ascii=cut % 2 == 0)
    if cut % 5 == 1:
        text = text[: max(0, len(text) - 1 - cut % 7)]
    return pad + text + tail + pad


mutated = st.tuples(
    json_values,
    st.integers(0, 50),
    st.sampled_from(["", " ", "\n", " x", ' {"b": 1}', ", {}", "]", "}"]),
    st.sampled_from(["", " ", "\t\r\n"]),
).map(_mutate)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(mutated, min_size=400, max_size=400))
def test_json_object_check_matches_strict_python(spark, samples):
    df = spark.createDataFrame([(t,) for t in samples], "t string")
    rows = df.select("t", is_json_object(F.col("t"), F.try_parse_json("t")).alias("ok")).collect()
    for row in rows:
        assert row.ok == _python_is_object(row.t), row.t
