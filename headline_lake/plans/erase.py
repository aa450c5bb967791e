"""Erasing one outlet from a lake, so that no later load brings its articles back."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_lake.operators.envelopes import parse_envelopes
from headline_lake.plans.lake import Lake
from headline_lake.plans.swap import finish_swaps, swap_partitions
from headline_lake.schemas import RAW_PARTITIONS, TRUSTED_PARTITIONS
from headline_lake.sources.raw import read_raw_root, read_runs
from headline_lake.sources.trusted import partition_filter, path_exists, read_trusted

QUARANTINE = "value string, reason string, category string, y string, d string, run string"
SPACE = re.compile(r"[ \t\r\n]*")
JSON = json.JSONDecoder(parse_int=float, strict=False)


def _parts(text: str, at: int):
    """Name (null in an array), value, start and end of each part of the JSON object
    or array that starts at ``at``."""
    named = text[at] == "{"
    at = SPACE.match(text, at + 1).end()
    while text[at] not in "}]":
        name = None
        if named:
            name, at = JSON.raw_decode(text, at)
            at = SPACE.match(text, text.index(":", at) + 1).end()
        value, end = JSON.raw_decode(text, at)
        yield name, value, at, end
        at = SPACE.match(text, end).end()
        if text[at] == ",":
            at = SPACE.match(text, at + 1).end()


def cut_articles(line: str, source_id: str, source_name: str) -> str:
    """The envelope without the articles of one outlet. All other text stays as it is,
    so numbers keep their digits and unknown fields their form."""

    def erased(article: object) -> bool:
        source = article.get("source") if isinstance(article, dict) else None
        return isinstance(source, dict) and (source.get("id") == source_id or source.get("name") == source_name)

    pieces, done = [], 0
    for top, data, at, _ in _parts(line, line.index("{")):
        if top == "data" and isinstance(data, dict):
            for name, articles, start, end in _parts(line, at):
                if name == "articles" and isinstance(articles, list):
                    kept = [line[a:b] for _, article, a, b in _parts(line, start) if not erased(article)]
                    pieces += [line[done:start], "[", ",".join(kept), "]"]
                    done = end
    return "".join(pieces) + line[done:]


def _marked(lines: DataFrame, source_id: str, source_name: str) -> DataFrame:
    """``lines`` with ``is_object`` and ``held``: whether the outlet is in the line. In
    text that is no JSON object, its id or name anywhere counts."""
    named = F.exists(
        "articles", lambda a: F.coalesce((a["source"]["id"] == source_id) | (a["source"]["name"] == source_name), F.lit(False))
    )
    inside = F.contains("value", F.lit(source_id)) | F.contains("value", F.lit(source_name))
    held = F.coalesce(F.when(F.col("is_object"), named).otherwise(inside), F.lit(False))
    return parse_envelopes(lines).select(*lines.columns, "is_object", held.alias("held"))


def erase_from_lines(lines: DataFrame, source_id: str, source_name: str) -> DataFrame:
    """Raw lines without the outlet's articles.

    A line left without articles stays. A line that is no JSON object goes if it holds
    the outlet's id or name. Only lines that hold the outlet are handed to Python.
    """

    @F.pandas_udf("string")
    def cut(values: pd.Series) -> pd.Series:
        return values.map(lambda line: cut_articles(line, source_id, source_name), na_action="ignore")

    marked = _marked(lines, source_id, source_name).where("is_object OR NOT held")
    value = F.coalesce(cut(F.when(F.col("held"), F.col("value"))), F.col("value"))
    return marked.withColumn("value", value).select(*lines.columns)


def erase_outlet(spark: SparkSession, lake: Lake, source_id: str, source_name: str) -> dict[str, int]:
    """Erase an outlet's articles from the raw, quarantined and trusted layers.

    An article is the outlet's if its source id or source name is exactly the one
    given. Raw goes first, so a load that follows a stopped erasure brings nothing
    back, and erasing again finishes the rest. Only runs and partitions that hold the
    outlet are written. Returns how many of them changed in each layer. Content that
    earlier, stopped writes have replaced stays in ``<table>_swaps`` folders; remove
    these too where the law asks for it.
    """
    for root in (lake.raw, lake.quarantine, lake.trusted):
        finish_swaps(spark, root)

    def holding(lines: DataFrame) -> set[tuple]:
        held = _marked(lines, source_id, source_name).where("held")
        return set(map(tuple, held.select(*RAW_PARTITIONS).distinct().collect()))

    runs = holding(read_raw_root(spark, lake.raw))
    if runs:
        lines = erase_from_lines(read_runs(spark, lake.raw, runs), source_id, source_name)
        swap_partitions(spark, lines, lake.raw, runs, RAW_PARTITIONS, rebalance=False, form="text")

    bad_runs: set[tuple] = set()
    if path_exists(spark, lake.quarantine):
        bad = spark.read.schema(QUARANTINE).parquet(lake.quarantine)
        bad_runs = holding(bad)
    if bad_runs:
        keys = spark.createDataFrame(sorted(bad_runs), ", ".join(f"{column} string" for column in RAW_PARTITIONS))
        lines = erase_from_lines(bad.join(keys, list(RAW_PARTITIONS), "left_semi"), source_id, source_name)
        swap_partitions(spark, lines, lake.quarantine, bad_runs, RAW_PARTITIONS)

    def theirs() -> Column:
        return F.col("source_id").eqNullSafe(F.lit(source_id)) | F.col("source_name").eqNullSafe(F.lit(source_name))

    trusted = read_trusted(spark, lake.trusted)
    homes = set(map(tuple, trusted.where(theirs()).select(*TRUSTED_PARTITIONS).distinct().collect()))
    if homes:
        kept = trusted.where(partition_filter(sorted(homes, key=str))).where(~theirs())
        swap_partitions(spark, kept, lake.trusted, homes, rebalance=False)
    return {"raw_runs": len(runs), "quarantined_runs": len(bad_runs), "trusted_partitions": len(homes)}
