"""Analysis of the trusted article table.

Articles have no key; a non-null ``url`` compared exactly stands for one
article. Every operator is a grouped aggregation with map-side partial
aggregation, so a hot URL or outlet (one may hold a third of all rows) is
reduced inside each task before the shuffle. No operator uses a window over
raw rows or collects an unbounded group: per-URL category sets are bounded by
the category list, and picking a value "at the latest sighting" is done with
two aggregation levels instead of a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_lake.functions.timefmt import (
    ingestion_instant,
    publication_instant,
    utc_date,
)


def with_instants(trusted: DataFrame) -> DataFrame:
    """Add ``seen_at`` (snapshot instant) and ``published_utc``."""
    return trusted.withColumns(
        {
            "seen_at": ingestion_instant(F.col("ingestion_timestamp")),
            "published_utc": publication_instant(F.col("publishedAt")),
        }
    )


def article_sighting_history(trusted: DataFrame) -> DataFrame:
    """How often, when and under which categories each URL was listed."""
    rows = trusted.where(F.col("url").isNotNull()).select(
        "url",
        "category",
        "ingestion_timestamp",
        ingestion_instant(F.col("ingestion_timestamp")).alias("seen_at"),
    )
    return rows.groupBy("url").agg(
        F.count("*").alias("sightings"),
        F.count_distinct("category", "ingestion_timestamp").alias("snapshots"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )


def latest_article_versions(trusted: DataFrame) -> DataFrame:
    """Each URL's title, categories and publication text at its latest
    sighting.

    First level: per (url, instant) the smallest title, the category set and
    the smallest ``publishedAt``. Second level: per url the entry with the
    largest instant (``max_by``; instants are unique within a url there).
    """
    per_instant = (
        trusted.where(F.col("url").isNotNull())
        .select(
            "url",
            "title",
            "category",
            "publishedAt",
            ingestion_instant(F.col("ingestion_timestamp")).alias("seen_at"),
        )
        .where(F.col("seen_at").isNotNull())
        .groupBy("url", "seen_at")
        .agg(
            F.min("title").alias("title"),
            F.collect_set("category").alias("categories"),
            F.min("publishedAt").alias("publishedAt"),
        )
    )
    latest = per_instant.groupBy("url").agg(
        F.max_by(F.struct("seen_at", "title", "categories", "publishedAt"), "seen_at").alias(
            "_v"
        )
    )
    return latest.select(
        "url",
        F.col("_v.seen_at").alias("last_seen"),
        F.col("_v.title").alias("title"),
        F.sort_array(F.col("_v.categories")).alias("categories"),
        F.col("_v.publishedAt").alias("publishedAt"),
    )


def cross_listed_articles(trusted: DataFrame) -> DataFrame:
    """URLs listed under two or more categories."""
    return (
        trusted.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.sort_array(F.collect_set("category")).alias("categories"),
            F.count("*").alias("sightings"),
        )
        .where(F.size("categories") >= 2)
    )


def title_revisions(trusted: DataFrame) -> DataFrame:
    """URLs whose title changed between sightings, with first and last title.

    First level: per (url, title) its earliest and latest instants. Second
    level: per url the number of titles, the title with the smallest earliest
    instant and the one with the largest latest instant, ties broken by the
    smaller title.
    """
    per_title = (
        trusted.where(F.col("url").isNotNull() & F.col("title").isNotNull())
        .select("url", "title", ingestion_instant(F.col("ingestion_timestamp")).alias("seen_at"))
        .where(F.col("seen_at").isNotNull())
        .groupBy("url", "title")
        .agg(F.min("seen_at").alias("first_at"), F.max("seen_at").alias("last_at"))
    )
    return (
        per_title.groupBy("url")
        .agg(
            F.count("*").alias("titles"),
            F.min(F.struct("first_at", "title")).alias("_first"),
            F.min(F.struct((-F.unix_micros("last_at")).alias("k"), "title")).alias("_last"),
        )
        .where(F.col("titles") >= 2)
        .select(
            "url",
            "titles",
            F.col("_first.title").alias("first_title"),
            F.col("_last.title").alias("last_title"),
        )
    )


def source_daily_counts(trusted: DataFrame) -> DataFrame:
    """Sightings and distinct URLs per outlet and UTC publication day."""
    return (
        trusted.select(
            "source_name",
            "url",
            utc_date(publication_instant(F.col("publishedAt"))).alias("published_date"),
        )
        .where(F.col("published_date").isNotNull())
        .groupBy("source_name", "published_date")
        .agg(F.count("*").alias("sightings"), F.count_distinct("url").alias("distinct_urls"))
    )


def top_sources_per_category(trusted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` outlets with most sightings in each category.

    Counting is a partial aggregation; the ranking window then runs over one
    row per (category, outlet), not over articles.
    """
    counts = (
        trusted.where(F.col("source_name").isNotNull())
        .groupBy("category", "source_name")
        .agg(F.count("*").alias("sightings"))
    )
    order = Window.partitionBy("category").orderBy(
        F.col("sightings").desc(), F.col("source_name").asc()
    )
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "source_name", "sightings")
    )


def outlet_share_per_day(trusted: DataFrame) -> DataFrame:
    """Each outlet's share of a category's sightings per UTC publication day.

    Sightings are counted per (category, day, outlet) with partial
    aggregation; the day totals come from a window over those counts, one
    row per outlet, never over articles. A null outlet name is its own
    outlet.
    """
    counts = (
        trusted.select(
            "category",
            "source_name",
            utc_date(publication_instant(F.col("publishedAt"))).alias("published_date"),
        )
        .where(F.col("published_date").isNotNull())
        .groupBy("category", "published_date", "source_name")
        .agg(F.count("*").alias("sightings"))
    )
    day = Window.partitionBy("category", "published_date")
    return counts.select(
        "category",
        "published_date",
        "source_name",
        "sightings",
        F.sum("sightings").over(day).alias("day_sightings"),
    ).withColumn("share", F.col("sightings") / F.col("day_sightings"))


def _publication_days(trusted: DataFrame) -> DataFrame:
    return trusted.select(
        "category",
        "url",
        utc_date(publication_instant(F.col("publishedAt"))).alias("published_date"),
    ).where(F.col("published_date").isNotNull())


def distinct_articles_per_day(trusted: DataFrame) -> DataFrame:
    """Exact distinct URLs and sightings per category and publication day."""
    return (
        _publication_days(trusted)
        .groupBy("category", "published_date")
        .agg(F.count_distinct("url").alias("distinct_urls"), F.count("*").alias("sightings"))
    )


def approx_distinct_articles_per_day(trusted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct URLs per category and day.

    Sketches merge map-side and have a fixed size per group, so the cost does
    not grow with the number of distinct URLs. ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return (
        _publication_days(trusted)
        .groupBy("category", "published_date")
        .agg(
            F.approx_count_distinct("url", rsd).alias("approx_distinct_urls"),
            F.count("*").alias("sightings"),
        )
    )


def publication_lag_quantiles(
    trusted: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile of hours from publication to
    snapshot, per category.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    returns actual values whose rank error is at most ``1 / accuracy``.
    """
    lag = (
        F.unix_micros(ingestion_instant(F.col("ingestion_timestamp")))
        - F.unix_micros(publication_instant(F.col("publishedAt")))
    ) / F.lit(3_600_000_000.0)
    quantiles = F.percentile_approx(F.col("lag_hours"), [0.5, 0.9, 0.99], accuracy)
    return (
        trusted.select("category", lag.alias("lag_hours"))
        .where(F.col("lag_hours").isNotNull())
        .groupBy("category")
        .agg(F.count("*").alias("rows"), quantiles.alias("_q"))
        .select(
            "category",
            "rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def late_sightings(trusted: DataFrame) -> DataFrame:
    """Per category and ingestion day: sightings, those two or more calendar
    days after publication, and those with no publication date."""
    ingestion_date = utc_date(ingestion_instant(F.col("ingestion_timestamp")))
    published_date = utc_date(publication_instant(F.col("publishedAt")))
    return (
        trusted.select(
            "category",
            ingestion_date.alias("ingestion_date"),
            published_date.alias("published_date"),
        )
        .groupBy("category", "ingestion_date")
        .agg(
            F.count("*").alias("sightings"),
            F.count(
                F.when(
                    F.datediff("ingestion_date", "published_date") >= 2, 1
                )
            ).alias("late"),
            F.count(F.when(F.col("published_date").isNull(), 1)).alias("unparseable"),
        )
    )


def future_dated_articles(trusted: DataFrame) -> DataFrame:
    """Sightings whose publication time is later than their snapshot."""
    ahead = (
        F.unix_micros(publication_instant(F.col("publishedAt")))
        - F.unix_micros(ingestion_instant(F.col("ingestion_timestamp")))
    ) / F.lit(3_600_000_000.0)
    return (
        trusted.select(
            "category", "ingestion_timestamp", "url", "title", "publishedAt", ahead.alias("hours_ahead")
        ).where(F.col("hours_ahead") > 0)
    )


def publication_partitions(trusted: DataFrame) -> DataFrame:
    """Each distinct ``publishedAt`` text with its UTC instant and keys."""
    published = publication_instant(F.col("publishedAt"))
    day = utc_date(F.col("published_utc"))
    return (
        trusted.select("publishedAt")
        .distinct()
        .withColumn("published_utc", published)
        .select(
            "publishedAt",
            "published_utc",
            F.date_format(day, "yyyy-MM").alias("y"),
            F.date_format(day, "dd").alias("d"),
        )
    )


# Query parameters that only track where a reader came from.
TRACKING_PARAMETER = r"^(utm_[^=]*|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """One key for the variants of an article URL.

    Drops the scheme, lower-cases the host, removes tracking parameters
    (``utm_*``, ``ref``) and the fragment, keeps other parameters in their
    order, and drops trailing slashes of the path.
    """
    base = F.regexp_extract(url, r"^([^?#]*)", 1)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    no_scheme = F.regexp_replace(base, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(no_scheme, r"^([^/]*)", 1))
    path = F.regexp_replace(F.regexp_extract(no_scheme, r"^[^/]*(.*)$", 1), r"/+$", "")
    kept = F.array_join(
        F.filter(
            F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)
        ),
        "&",
    )
    return F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def url_variants(trusted: DataFrame) -> DataFrame:
    """Articles listed under two or more URL variants, by canonical URL:
    variant count, sightings, categories and first and last snapshot."""
    return (
        trusted.where(F.col("url").isNotNull())
        .select(
            canonical_url(F.col("url")).alias("canonical_url"),
            "url",
            "category",
            ingestion_instant(F.col("ingestion_timestamp")).alias("seen_at"),
        )
        .groupBy("canonical_url")
        .agg(
            F.count_distinct("url").alias("variants"),
            F.count("*").alias("sightings"),
            F.sort_array(F.collect_set("category")).alias("categories"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
        .where(F.col("variants") >= 2)
    )
