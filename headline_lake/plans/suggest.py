"""Suggesting a topical category for articles that only the general feed lists."""

from __future__ import annotations

import dataclasses
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_lake.operators.analytics import article_sighting_history, latest_article_versions
from headline_lake.operators.headlines import headline_terms
from headline_lake.operators.links import durable

log = logging.getLogger(__name__)

GENERAL = "general"
MOST_TERMS = 1 << 18


@dataclasses.dataclass(frozen=True)
class HeldOut:
    """Shares of right answers on articles that the judged model never saw."""

    articles: int
    suggested: float
    commonest: float


def labelled_articles(trusted: DataFrame) -> DataFrame:
    """``url``, headline ``terms`` and ``category`` of articles in one topical feed, or
    in none: those have a null category. Articles in several are left out."""
    feeds = article_sighting_history(trusted).select("url", F.array_remove("categories", GENERAL).alias("topics"))
    titles = latest_article_versions(trusted).select("url", headline_terms("title").alias("terms"))
    return feeds.where(F.size("topics") < 2).join(titles, "url", "left").select(
        "url",
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
        F.try_element_at("topics", F.lit(1)).alias("category"),
    )


def _suggest(known: DataFrame, unknown: DataFrame) -> DataFrame:
    """``unknown`` with ``suggested`` and ``score``, learned from the ``known`` articles."""
    index = StringIndexer(inputCol="category", outputCol="label", stringOrderType="frequencyDesc").fit(known)
    count = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=MOST_TERMS, binary=True)
    # A first term that every article has keeps the vocabulary from being empty.
    padded = F.concat(F.array(F.lit("")), F.col("terms"))
    model = Pipeline(stages=[
        count,
        LogisticRegression(regParam=1e-5, maxIter=50),
        IndexToString(inputCol="prediction", outputCol="suggested", labels=index.labels),
    ]).fit(index.transform(known).withColumn("terms", padded))
    judged = model.transform(unknown.withColumn("terms", padded))
    return judged.select(*unknown.columns, "suggested", F.array_max(vector_to_array("probability")).alias("score"))


def held_out_shares(known: DataFrame) -> HeldOut | None:
    """Learn from nine tenths of the known articles and judge the others."""
    tenth = F.pmod(F.xxhash64("url"), F.lit(10)) == 0
    learned = known.where(~tenth)
    commonest = learned.groupBy("category").count().orderBy(F.desc("count"), "category").first()
    if commonest is None:
        return None
    right = F.avg((F.col("suggested") == F.col("category")).cast("int"))
    same = F.avg((F.col("category") == commonest["category"]).cast("int"))
    row = _suggest(learned, known.where(tenth)).agg(F.count("*"), right, same).first()
    return HeldOut(*row) if row[0] else None


def suggest_categories(trusted: DataFrame) -> DataFrame:
    """Suggest a category for every article whose only category is the general one.

    A logistic regression on headline terms learns from articles that exactly one
    topical feed lists. The result has ``url``, ``suggested`` and ``score``, its
    probability; both are null if there is nothing to learn from. Articles without a
    title get what is likeliest without one. Terms beyond the 262,144 most frequent are
    left out, so the model has a bounded size. How often suggestions are right on
    held-out articles is logged, beside always naming the commonest category.
    """
    articles = durable(labelled_articles(trusted))
    known, unknown = articles.where("category IS NOT NULL"), articles.where("category IS NULL").select("url", "terms")
    if known.isEmpty():
        return unknown.select("url", F.lit(None).cast("string").alias("suggested"), F.lit(None).cast("double").alias("score"))
    log.info("suggested categories: %s", held_out_shares(known))
    return _suggest(known, unknown).select("url", "suggested", "score")
