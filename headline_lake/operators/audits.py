"""Audits of the raw and trusted layers.

Each audit is one or two grouped aggregations over a whole layer. Raw lines
can be large (a snapshot page holds many articles), so audits that only need
per-line facts read them from the parsed variant without exploding, and
distinct-line counts compare SHA-256 digests instead of shuffling whole
lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_lake.functions.timefmt import publication_instant, run_day, utc_date
from headline_lake.operators.envelopes import (
    article_columns,
    counting_articles,
    flatten_envelopes,
    parse_envelopes,
    publication_keys,
    quarantine_reasons,
)
from headline_lake.schemas import ARTICLE_FIELDS, TRUSTED_COLUMNS


def publication_high_water(lines: DataFrame) -> DataFrame:
    """Per category: the UTC date of its latest parseable publication
    instant (compared as instants) and its flattened row count."""
    rows = flatten_envelopes(lines)
    return rows.groupBy("category").agg(
        utc_date(F.max(publication_instant(F.col("publishedAt")))).alias("max_published_date"),
        F.count("*").alias("rows"),
    )


def snapshot_inventory(lines: DataFrame) -> DataFrame:
    """Profile each raw snapshot (category, ingestion stamp).

    Non-counting lines (null stamp) fall into one group per category that is
    dropped after aggregation; filtering them first would be pushed below
    the parse and parse every line twice.
    """
    published = F.transform(F.col("articles"), lambda a: publication_instant(a["publishedAt"]))
    per_line = (
        parse_envelopes(lines.select("category", "run", "value"))
        .select(
            "counting",
            "category",
            "ingestion_timestamp",
            "run",
            F.sha2(F.col("value"), 256).alias("digest"),
            F.coalesce(F.size("articles"), F.lit(0)).alias("n_articles"),
            F.coalesce(
                F.size(F.filter("articles", lambda a: a.isNull())), F.lit(0)
            ).alias("n_null"),
            "total_results",
            F.array_min(published).alias("min_pub"),
            F.array_max(published).alias("max_pub"),
        )
    )
    return per_line.groupBy("category", "ingestion_timestamp").agg(
        F.count_distinct("run").alias("runs"),
        F.count("*").alias("lines"),
        F.count_distinct("digest").alias("distinct_lines"),
        F.sum(F.greatest("n_articles", F.lit(0))).cast("bigint").alias("articles"),
        F.sum(F.greatest("n_null", F.lit(0))).cast("bigint").alias("null_elements"),
        F.max("total_results").alias("declared_total"),
        F.min("min_pub").alias("min_published_utc"),
        F.max("max_pub").alias("max_published_utc"),
        F.max("counting").alias("_counting"),
    ).where("_counting").drop("_counting")


def snapshot_page_totals(lines: DataFrame) -> DataFrame:
    """Per snapshot the declared total and the articles landed over all its pages.

    A line landed twice is one page; pages are told apart by digest, so that lines are
    not shuffled.
    """
    elements = F.size(F.filter("articles", lambda a: a.isNotNull()))
    pages = (
        parse_envelopes(lines.select("category", "value"))
        .select(
            "category", "ingestion_timestamp", "total_results",
            F.sha2("value", 256).alias("page"), F.greatest(elements, F.lit(0)).alias("articles"),
        )
        .groupBy("category", "ingestion_timestamp", "page")
        .agg(F.max("total_results").alias("declared"), F.max("articles").alias("articles"))
    )
    totals = pages.groupBy("category", "ingestion_timestamp").agg(
        F.count("*").alias("pages"),
        F.max("declared").alias("declared_total"),
        F.coalesce(F.sum("articles"), F.lit(0)).alias("articles"),
    )
    missing = F.col("declared_total") - F.col("articles")
    # Lines that do not count share the null stamp; an earlier filter would parse twice.
    return totals.where(F.col("ingestion_timestamp").isNotNull()).withColumns(
        {"missing": missing, "truncated": missing > 0}
    )


def duplicate_raw_lines(lines: DataFrame) -> DataFrame:
    """Lines landed more than once in the same run partition, byte for byte."""
    return (
        lines.groupBy("category", "y", "d", "run", "value")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def raw_coverage_gaps(lines: DataFrame) -> DataFrame:
    """Days inside a category's landed range on which nothing landed.

    The per-category range has one row per calendar day, so the day list
    grows with time, not with data size.
    """
    days = (
        lines.select("category", run_day(F.col("y"), F.col("d")).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    spans = days.groupBy("category").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    candidates = spans.where(F.datediff("hi", "lo") >= 2).select(
        "category",
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("day"),
    )
    return candidates.join(days, ["category", "day"], "left_anti")


def orphan_raw_days(lines: DataFrame, cursor_log: DataFrame) -> DataFrame:
    """Run days landed after a category's raw cursor (or with none)."""
    cursors = (
        cursor_log.where(F.col("layer") == "raw")
        .groupBy("category")
        .agg(F.max("cursor_date").alias("raw_cursor"))
    )
    per_day = (
        lines.select("category", "run", run_day(F.col("y"), F.col("d")).alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("category", "day")
        .agg(F.count_distinct("run").alias("runs"), F.count("*").alias("lines"))
    )
    return (
        per_day.join(cursors, "category", "left")
        .where(F.col("raw_cursor").isNull() | (F.col("day") > F.col("raw_cursor")))
        .select("category", "day", "runs", "lines")
    )


def trusted_partition_profile(trusted: DataFrame) -> DataFrame:
    """Rows, snapshots, distinct URLs, null URLs and loads per stored
    partition."""
    return trusted.groupBy("category", "y", "d").agg(
        F.count("*").alias("rows"),
        F.count_distinct("ingestion_timestamp").alias("snapshots"),
        F.count_distinct("url").alias("distinct_urls"),
        F.count(F.when(F.col("url").isNull(), 1)).alias("null_urls"),
        F.count_distinct("trusted_timestamp").alias("loads"),
    )


def validate_trusted_keys(trusted: DataFrame) -> DataFrame:
    """Rows whose stored ``y``, ``d`` differ from their publication time's."""
    expected_y, expected_d = publication_keys()
    checked = trusted.select(
        *TRUSTED_COLUMNS,
        expected_y.alias("expected_y"),
        expected_d.alias("expected_d"),
    )
    same = F.col("y").eqNullSafe(F.col("expected_y")) & F.col("d").eqNullSafe(
        F.col("expected_d")
    )
    problem = (
        F.when(F.col("expected_y").isNull(), F.lit("unparseable"))
        .when(F.col("y").isNull() | F.col("d").isNull(), F.lit("missing"))
        .otherwise(F.lit("shifted"))
    )
    return checked.where(~same).withColumn("problem", problem)


def key_problem_counts(problems: DataFrame) -> DataFrame:
    """Validation report: rows per category and problem."""
    return problems.groupBy("category", "problem").agg(F.count("*").alias("rows"))


def article_digest() -> Column:
    """SHA-256 of the seven article fields, nulls distinct from any text.

    Rows are grouped and joined by snapshot and this digest, so long
    descriptions are hashed once where they are read instead of being
    shuffled; two different field tuples share a digest only on a SHA-256
    collision.
    """
    return F.sha2(F.to_json(F.struct(*ARTICLE_FIELDS)), 256)


def reconcile_raw_trusted(lines: DataFrame, trusted: DataFrame) -> DataFrame:
    """Compare per snapshot the rows raw would give with the trusted rows.

    Raw lines are parsed once; ``posexplode_outer`` keeps a marker row for a
    counting line without articles, so snapshots with lines but no rows are
    still seen. Both sides are counted per snapshot and article digest
    (partial aggregation first), then joined on snapshot and digest; a
    snapshot matches when every digest has equal counts on both sides.
    """
    keys = ["category", "ingestion_timestamp", "_digest"]
    raw_rows = (
        parse_envelopes(lines.select("category", "value"))
        .select(
            "category",
            "ingestion_timestamp",
            "counting",
            F.posexplode_outer(counting_articles()).alias("_pos", "_article"),
        )
        .select(
            "category",
            "ingestion_timestamp",
            "counting",
            "_pos",
            *article_columns("_article"),
        )
        .withColumn("_digest", article_digest())
    )
    raw_counts = raw_rows.groupBy(*keys).agg(
        F.count("_pos").alias("raw_n"), F.max("counting").alias("_lines")
    )
    trusted_counts = (
        trusted.withColumn("_digest", article_digest())
        .groupBy(*keys)
        .agg(F.count("*").alias("trusted_n"))
    )
    condition = [raw_counts[k].eqNullSafe(trusted_counts[k]) for k in keys]
    joined = raw_counts.join(trusted_counts, condition, "full_outer").select(
        F.coalesce(raw_counts["category"], trusted_counts["category"]).alias("category"),
        F.coalesce(
            raw_counts["ingestion_timestamp"], trusted_counts["ingestion_timestamp"]
        ).alias("ingestion_timestamp"),
        F.coalesce("raw_n", F.lit(0)).alias("raw_n"),
        F.coalesce("trusted_n", F.lit(0)).alias("trusted_n"),
        F.coalesce("_lines", F.lit(False)).alias("_lines"),
    )
    per_snapshot = joined.groupBy("category", "ingestion_timestamp").agg(
        F.sum("raw_n").cast("bigint").alias("raw_rows"),
        F.sum("trusted_n").cast("bigint").alias("trusted_rows"),
        F.max("_lines").alias("has_lines"),
        F.max((F.col("raw_n") != F.col("trusted_n")).cast("int")).alias("_diff"),
    )
    status = (
        F.when(F.col("has_lines") & (F.col("trusted_rows") == 0), F.lit("raw_only"))
        .when(~F.col("has_lines"), F.lit("trusted_only"))
        .when(F.col("_diff") == 0, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return per_snapshot.where(F.col("ingestion_timestamp").isNotNull()).select(
        "category", "ingestion_timestamp", "raw_rows", "trusted_rows", status.alias("status")
    )


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Bad lines per category, run day and reason, with the runs they came
    from, to see which runs need attention."""
    return (
        quarantine_reasons(lines)
        .select("category", run_day(F.col("y"), F.col("d")).alias("day"), "run", "reason")
        .groupBy("category", "day", "reason")
        .agg(F.count("*").alias("lines"), F.count_distinct("run").alias("runs"))
    )
