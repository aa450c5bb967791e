"""How headlines move: what is new in each snapshot, which terms rise, and how the
wording of an article changes.

Rows are reduced to distinct listings before any window. A window then has one row per
day or snapshot of an article or term, so a hot URL or word stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_lake.functions.timefmt import ingestion_instant, publication_instant, utc_date
from headline_lake.operators.analytics import canonical_url

TERM = r"[\p{L}\p{M}\p{Nd}]+"


def headline_terms(title: str) -> Column:
    """The different terms of a title: runs of letters, combining marks and decimal
    digits, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(TERM), F.lit(0)))


def headline_turnover(trusted: DataFrame) -> DataFrame:
    """What entered, stayed and dropped out in each snapshot of a category, against
    the snapshot before it."""
    listed = (
        trusted.select(
            "category",
            ingestion_instant(F.col("ingestion_timestamp")).alias("snapshot_at"),
            canonical_url(F.col("url")).alias("article"),
        )
        .where(F.col("snapshot_at").isNotNull())
        .distinct()
    )
    by_time = Window.partitionBy("category").orderBy("snapshot_at")
    snapshots = listed.select("category", "snapshot_at").distinct()
    snapshots = snapshots.withColumn("previous_at", F.lag("snapshot_at").over(by_time))
    by_article = Window.partitionBy("category", "article").orderBy("snapshot_at")
    articles = listed.where(F.col("article").isNotNull()).withColumn("seen_at", F.lag("snapshot_at").over(by_article))
    counts = (
        articles.join(snapshots, ["category", "snapshot_at"], "right")
        .groupBy("category", "snapshot_at", "previous_at")
        .agg(F.count("article").alias("listed"), F.count_if(F.col("seen_at") == F.col("previous_at")).alias("stayed"))
    )
    before = F.coalesce(F.lag("listed").over(by_time), F.lit(0))
    return counts.select(
        "category",
        "snapshot_at",
        "previous_at",
        "listed",
        (F.col("listed") - F.col("stayed")).alias("entered"),
        "stayed",
        (before - F.col("stayed")).alias("dropped"),
    )


def trending_terms(trusted: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` headline terms per category and UTC publication day that rise most
    over the seven calendar days before."""
    listed = trusted.where(F.col("url").isNotNull()).select(
        "category",
        utc_date(publication_instant(F.col("publishedAt"))).alias("published_date"),
        F.explode(headline_terms("title")).alias("term"),
        "url",
    )
    daily = (
        listed.where(F.col("published_date").isNotNull())
        .distinct()
        .groupBy("category", "published_date", "term")
        .agg(F.count("*").alias("articles"))
    )
    week = Window.partitionBy("category", "term").orderBy(F.unix_date("published_date")).rangeBetween(-7, -1)
    scored = daily.withColumn("previous_articles", F.coalesce(F.sum("articles").over(week), F.lit(0)))
    scored = scored.withColumn("score", 7 * (F.col("articles") + 1) / (F.col("previous_articles") + 7))
    order = Window.partitionBy("category", "published_date").orderBy(F.desc("score"), F.desc("articles"), "term")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("category", "published_date", "rank", "term", "articles", "previous_articles", "score")
    )


def article_versions(trusted: DataFrame) -> DataFrame:
    """Every wording an article carried, with the time span for which it held.

    A wording is the title and description of a URL at one instant; where rows differ,
    the smaller pair counts, nulls last.
    """
    wording = F.struct(
        F.col("title").isNull().alias("a"), "title", F.col("description").isNull().alias("b"), "description"
    )
    listed = (
        trusted.where(F.col("url").isNotNull())
        .select("url", ingestion_instant(F.col("ingestion_timestamp")).alias("seen_at"), wording.alias("wording"))
        .where(F.col("seen_at").isNotNull())
        .groupBy("url", "seen_at")
        .agg(F.min("wording").alias("wording"))
    )
    by_time = Window.partitionBy("url").orderBy("seen_at")
    new = ~F.coalesce(F.col("wording") == F.lag("wording").over(by_time), F.lit(False))
    numbered = listed.withColumn("new", new.cast("int")).withColumn("version", F.sum("new").over(by_time).cast("int"))
    versions = numbered.groupBy("url", "version").agg(
        F.first("wording").alias("wording"), F.min("seen_at").alias("valid_from"), F.count("*").alias("snapshots")
    )
    following = Window.partitionBy("url").orderBy("version")
    return versions.select(
        "url",
        "version",
        "wording.title",
        "wording.description",
        "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        "snapshots",
    )
