"""Raw envelope lines: parse, check, explode and flatten.

An envelope line is ``{"metadata": {"ingestion_timestamp": S}, "data": P}``
where ``P`` is the feed's answer. Each line is parsed once into a variant;
every other column is read from that variant by path. Nothing here shuffles:
flattening is a projection and a generator, so it streams through the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_lake.functions.jsontext import (
    is_blank,
    is_json_object,
    parse_json_column,
    variant_is_integer,
    variant_is_string,
)
from headline_lake.functions.timefmt import (
    day_key,
    month_key,
    publication_instant,
    utc_date,
)
from headline_lake.schemas import DEFAULT_RUN_TS, TRUSTED_COLUMNS

# Top-level article fields other than the nested source.
ARTICLE_PATHS_FLAT = ("author", "title", "description", "url", "publishedAt")

# Shape of one article element as the feed sends it.
ARTICLE_STRUCT = (
    "struct<source: struct<id: string, name: string>, author: string, title: string, "
    "description: string, url: string, publishedAt: string>"
)


def _element_struct(element: Column) -> Column:
    """One element read field by field, whatever its JSON shape."""
    def text(path: str) -> Column:
        return F.try_variant_get(element, path, "string")

    return F.when(
        ~F.is_variant_null(element),
        F.struct(
            F.struct(text("$.source.id").alias("id"), text("$.source.name").alias("name")).alias(
                "source"
            ),
            *(text(f"$.{name}").alias(name) for name in ARTICLE_PATHS_FLAT),
        ),
    )


def _articles(parsed: Column) -> Column:
    """``data.articles`` as ``array<struct>`` when it is an array, else null.

    The whole array is cast from the variant in one step. That cast turns
    elements that are no object (a string, a number) into nulls, so an array
    with a null is read again element by element, which tells them from JSON
    nulls. Odd lines cost more and ordinary lines do not.
    """
    direct = F.try_variant_get(parsed, "$.data.articles", f"array<{ARTICLE_STRUCT}>")
    by_element = F.transform(
        F.try_variant_get(parsed, "$.data.articles", "array<variant>"), _element_struct
    )
    whole = F.when(F.forall(direct, lambda element: element.isNotNull()), direct)
    return F.coalesce(whole, by_element)


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Add parsed envelope columns to raw lines.

    Adds ``blank``, ``is_object``, ``ingestion_timestamp`` (text when the
    stamp is a JSON string), ``total_results`` (when an integer), ``articles``
    (``array<struct>`` of article elements when ``data.articles`` is an
    array; a JSON null element is a null struct) and ``counting``: the line
    is a JSON object with a string stamp. Only counting lines give trusted
    rows. The line is parsed once; the parsed value is projected before use
    so it is not recomputed per column.
    """
    parsed = F.col("_parsed")
    stamp = F.try_variant_get(parsed, "$.metadata.ingestion_timestamp", "variant")
    total = F.try_variant_get(parsed, "$.data.totalResults", "variant")
    return (
        parse_json_column(lines, "value", "_parsed")
        .withColumn("is_object", is_json_object(F.col("value"), parsed))
        .select(
            "*",
            is_blank(F.col("value")).alias("blank"),
            F.when(
                F.col("is_object") & variant_is_string(stamp),
                F.try_variant_get(stamp, "$", "string"),
            ).alias("ingestion_timestamp"),
            F.when(
                F.col("is_object") & variant_is_integer(total),
                F.try_variant_get(total, "$", "bigint"),
            ).alias("total_results"),
            F.when(F.col("is_object"), _articles(parsed)).alias("articles"),
        )
        .withColumn("counting", F.col("ingestion_timestamp").isNotNull())
        .drop("_parsed")
    )


def counting_articles() -> Column:
    """The article array of counting lines, null for other lines.

    Exploding this instead of filtering on ``counting`` first keeps the
    filter from being pushed below the parse, which would parse every line
    twice.
    """
    return F.when(F.col("counting"), F.col("articles"))


def article_columns(element: str) -> list:
    """The seven article fields of an exploded element column."""
    return [
        F.col(f"{element}.source.id").alias("source_id"),
        F.col(f"{element}.source.name").alias("source_name"),
        *(F.col(f"{element}.{name}").alias(name) for name in ARTICLE_PATHS_FLAT),
    ]


def publication_keys(published_at: str = "publishedAt") -> list:
    """Columns ``y`` and ``d``: UTC month and day of a publication text."""
    day = utc_date(publication_instant(F.col(published_at)))
    return [month_key(day).alias("y"), day_key(day).alias("d")]


def flatten_parsed(parsed: DataFrame, run_ts: dt.datetime, *keep: str) -> DataFrame:
    """Trusted rows of lines that ``parse_envelopes`` has parsed, with the line's
    columns ``keep`` at the end."""
    exploded = parsed.select(
        "category", "ingestion_timestamp", *keep, F.explode(counting_articles()).alias("_article")
    ).select("category", "ingestion_timestamp", *keep, *article_columns("_article"))
    return exploded.select(
        *TRUSTED_COLUMNS[:7],
        "ingestion_timestamp",
        "category",
        F.lit(run_ts).cast("timestamp").alias("trusted_timestamp"),
        *publication_keys(),
        *keep,
    )


def flatten_envelopes(lines: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Turn raw lines into trusted rows, one per article element.

    ``lines`` has ``category`` and ``value``. Lines that are not counting give
    no rows; a null element gives a row of nulls; a null, missing or empty
    array gives none. Nothing is deduplicated, trimmed or case-folded. Output
    columns are the twelve trusted columns; ``trusted_timestamp`` is
    ``run_ts`` and ``y``, ``d`` come from ``publishedAt`` in UTC.
    """
    return flatten_parsed(parse_envelopes(lines.select("category", "value")), run_ts)


def explode_articles(lines: DataFrame) -> DataFrame:
    """List every element of every envelope's article array, with position.

    Null elements are kept and flagged. Lines whose articles are not an array
    give no rows.
    """
    return (
        parse_envelopes(lines.select("category", "y", "d", "run", "value"))
        .select(
            "category",
            "y",
            "d",
            "run",
            "ingestion_timestamp",
            F.posexplode("articles").alias("position", "_article"),
        )
        .select(
            "category",
            "y",
            "d",
            "run",
            "ingestion_timestamp",
            F.col("position").cast("int").alias("position"),
            F.col("_article").isNull().alias("is_null"),
            F.col("_article.title").alias("title"),
            F.col("_article.url").alias("url"),
            F.col("_article.publishedAt").alias("publishedAt"),
        )
    )


def read_envelopes(lines: DataFrame) -> DataFrame:
    """Describe each non-blank raw line with a fixed envelope schema.

    ``broken`` lines (not a JSON object) have null in every parsed column.
    """
    return (
        parse_envelopes(lines.select("category", "y", "d", "run", "value"))
        .where(~F.col("blank"))
        .select(
            "category",
            "y",
            "d",
            "run",
            (~F.col("is_object")).alias("broken"),
            "ingestion_timestamp",
            "total_results",
            F.size("articles").cast("int").alias("article_count"),
            F.exists("articles", lambda a: a.isNull()).alias("has_null_element"),
        )
        .withColumn(
            "article_count",
            F.when(F.col("article_count") >= 0, F.col("article_count")),
        )
    )


def bad_lines(parsed: DataFrame, *keep: str) -> DataFrame:
    """Parsed lines that cannot give trusted rows, with a ``reason``.

    The reason is exploded from an array that other lines lack. A filter instead
    would be pushed below the parse, and lines would be parsed twice.
    """
    reason = F.when(~F.col("is_object"), F.lit("unparseable")).otherwise(F.lit("no_ingestion_timestamp"))
    bad = F.when(~F.col("blank") & ~F.col("counting"), F.array(reason))
    return parsed.select("category", "y", "d", "run", "value", *keep, F.explode(bad).alias("reason"))


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Raw lines that cannot give trusted rows, with a reason.

    ``unparseable``: not a JSON object. ``no_ingestion_timestamp``: an object
    whose stamp is missing, null or not a string. Blank lines are ignored;
    lines that parse but hold no articles are not bad.
    """
    return bad_lines(parse_envelopes(lines.select("category", "y", "d", "run", "value")))
