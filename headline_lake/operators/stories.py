"""Grouping the articles that report the same story.

Articles with the same headline terms are merged first: those listed at most a window
apart, one after the other, form a *run* with a start and an end. Two runs hold linked
articles exactly if their terms are alike and the gap between them is within the
window. So a headline that thousands of articles carry is compared as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_lake.operators.analytics import article_sighting_history, latest_article_versions
from headline_lake.operators.headlines import headline_terms
from headline_lake.operators.links import durable, link_by_keys

HOUR = 3_600_000_000
SPANS = 4


def _runs(articles: DataFrame, window: int) -> DataFrame:
    """The runs of each set of terms: ``terms``, ``start``, ``end`` and a number, ``id``.

    Only the different times at which a set was seen are put in order. The numbers
    hold once the runs are saved.
    """
    by_time = Window.partitionBy("terms").orderBy("seen")
    times = articles.where(F.size("terms") > 0).select("terms", "seen").distinct()
    gap = F.col("seen") - F.lag("seen").over(by_time)
    numbered = times.withColumn("new", F.coalesce(gap > window, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("run", F.sum("new").over(by_time))
    runs = numbered.groupBy("terms", "run").agg(F.min("seen").alias("start"), F.max("seen").alias("end"))
    return runs.select("terms", "start", "end", F.monotonically_increasing_id().alias("id"))


def _signs(runs: DataFrame) -> DataFrame:
    """What runs are compared by: ``id`` and ``sign``, with the run's ``start``, its
    ``end`` and its ``terms`` as numbers, the rarest first."""
    terms = runs.select("id", F.explode("terms").alias("term"))
    common = terms.groupBy("term").agg(F.count("*").alias("n"))
    common = durable(common.withColumn("number", F.monotonically_increasing_id()))
    ranked = terms.join(common, "term").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "number"))).alias("rare"))
    return runs.join(ranked, "id").select("id", F.struct(F.col("rare.number").alias("terms"), "start", "end").alias("sign"))


def _keys(signs: DataFrame, window: int, alike: float) -> DataFrame:
    """Keys that linked runs share: a rare term and a span of time.

    Of two sets that are ``alike``, each has a term of the other among its rarest,
    if so many are taken that too few are left for the likeness. Spans are several
    windows long, and a run has those that it touches when it is widened by half a
    window on either side.
    """
    size = F.size("sign.terms")
    rarest = F.slice("sign.terms", F.lit(1), size - F.ceil(size * alike - 1e-9).cast("int") + 1)
    ends = (F.col("sign.start") - window / 2, F.col("sign.end") + window / 2)
    first, last = (F.floor(at / (SPANS * window)) for at in ends)
    return (
        signs.select("id", F.explode(rarest).alias("term"), first.alias("first"), last.alias("last"))
        .select(F.explode(F.sequence("first", "last")).alias("span"), "term", "id")
        .select(F.struct("term", "span").alias("key"), "id")
    )


def group_stories(trusted: DataFrame, hours: int = 72, alike: float = 0.6) -> DataFrame:
    """Name the story of every article, with the article that had it first.

    Two articles are linked if they were first seen at most ``hours`` apart and the
    terms that their latest titles share are at least the share ``alike`` of all terms
    that either has. A story is all that links join. The result has a row per ``url``
    with ``story_url`` (the first seen, the smallest of several), ``articles`` and
    ``outlets``, the story's articles and different source names. An article without
    terms in its title, or without a title, is a story of its own.
    """
    window = hours * HOUR
    seen = article_sighting_history(trusted).select("url", F.unix_micros("first_seen").alias("seen"))
    titles = latest_article_versions(trusted).select("url", F.sort_array(headline_terms("title")).alias("terms"))
    articles = durable(titles.join(seen, "url").withColumn("terms", F.coalesce("terms", F.array().cast("array<string>"))))
    runs = durable(_runs(articles, window))

    def close(a: Column, b: Column) -> Column:
        shared = F.size(F.array_intersect(a["terms"], b["terms"]))
        either = F.size(a["terms"]) + F.size(b["terms"]) - shared
        near = (a["start"] - b["end"] <= window) & (b["start"] - a["end"] <= window)
        return near & (shared >= either * alike - 1e-9)

    signs = durable(_signs(runs))
    groups = link_by_keys(_keys(signs, window, alike), close, signs=signs)
    grouped = runs.join(groups, "id", "left").select(
        F.col("terms").alias("words"), "start", "end", F.coalesce("component", "id").alias("story")
    )
    in_run = (F.col("terms") == F.col("words")) & F.col("seen").between(F.col("start"), F.col("end"))
    # Articles without terms are named by their url, after a sign that no number has.
    story = F.coalesce(F.col("story").cast("string"), F.concat(F.lit("-"), "url"))
    placed = articles.join(grouped, in_run, "left").select("url", "seen", story.alias("story"))
    placed = durable(placed)
    outlets = (
        trusted.select("url", "source_name")
        .distinct()
        .join(placed, "url")
        .select("story", "source_name")
        .distinct()
        .groupBy("story")
        .agg(F.count("source_name").alias("outlets"))
    )
    stories = placed.groupBy("story").agg(
        F.min(F.struct("seen", "url"))["url"].alias("story_url"), F.count("*").alias("articles")
    )
    return placed.join(stories.join(outlets, "story"), "story").select("url", "story_url", "articles", "outlets")
