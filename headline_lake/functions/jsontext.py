"""Checks and field access for JSON text held in string columns.

Lines and response bodies are parsed once into a ``VARIANT`` with
``try_parse_json``; fields are then read by path, and their JSON types are
checked so that, for example, a numeric ``ingestion_timestamp`` is not taken
for text. Spark's JSON parser stops after the first value, so a strict "this
text is one JSON object" test also requires the trimmed text to start with
``{`` and end with ``}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON insignificant white space.
JSON_WHITESPACE = " \t\r\n"


def parse_json_column(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the JSON text parsed to a variant, null if it doesn't parse.

    Of equal names in one object the last counts, as in most JSON readers. Spark
    rejects such objects unless a session option allows them, so this sets
    ``spark.sql.variant.allowDuplicateKeys`` in the session of ``df``.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(name, F.try_parse_json(text))


def is_blank(text: Column) -> Column:
    """True when the text is empty or white space only."""
    return F.coalesce(text.rlike(r"^\s*\z"), F.lit(True))


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one complete JSON object.

    ``parsed`` must be ``try_parse_json(text)``. Spark's parsers stop after
    the first value, so text such as ``{"a":1} {"b":2}`` also parses; wrapped
    in brackets it is no longer a one-element array, which a streaming
    length count detects without building any value. That count runs only
    for text that passed the cheaper checks.
    """
    trimmed = _trimmed(text)
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(
        parsed.isNotNull() & trimmed.startswith("{") & trimmed.endswith("}") & one_value,
        F.lit(False),
    )


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def variant_is_string(value: Column) -> Column:
    """True when a variant scalar is a JSON string."""
    return F.coalesce(_json_type(value) == "STRING", F.lit(False))


def variant_is_integer(value: Column) -> Column:
    """True when a variant holds a JSON integer that fits in a long."""
    return F.coalesce(_json_type(value) == "BIGINT", F.lit(False))
