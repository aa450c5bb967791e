"""The refined layer: one typed row per article, kept up to date with the trusted layer.

Articles are gathered in two steps. The rows of each trusted partition are first
reduced to one part per article, stored by the same partition; then all parts are
merged. A refresh reduces only partitions whose files have changed since the last
one, and merges small parts instead of reading the trusted layer again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_lake.functions.timefmt import ingestion_instant, publication_instant
from headline_lake.operators.analytics import canonical_url
from headline_lake.plans.lake import Lake, partition_files
from headline_lake.plans.swap import finish_swaps, swap_partitions
from headline_lake.schemas import TRUSTED_PARTITIONS
from headline_lake.sources.trusted import partition_filter, path_exists, read_trusted

TEXTS = ["title", "description", "author", "source_name"]
BUCKETS = 16
LEDGER = "category string, y string, d string, files string, turn long"


def _latest(value: Column, seen_at: Column) -> Column:
    """The value at the latest instant at which it is not null, the smallest of several."""
    return F.min(F.when(value.isNotNull(), F.struct((-F.unix_micros(seen_at)).alias("age"), value.alias("value"))))


def article_parts(trusted: DataFrame) -> DataFrame:
    """One row per article and trusted partition, from which articles can be merged."""
    rows = trusted.select(
        canonical_url(F.col("url")).alias("canonical_url"),
        ingestion_instant(F.col("ingestion_timestamp")).alias("seen_at"),
        publication_instant(F.col("publishedAt")).alias("published_at"),
        *TEXTS,
        *TRUSTED_PARTITIONS,
    ).where(F.col("canonical_url").isNotNull() & F.col("seen_at").isNotNull())
    latest = [_latest(F.col(name), F.col("seen_at")).alias(name) for name in [*TEXTS, "published_at"]]
    return rows.groupBy("canonical_url", *TRUSTED_PARTITIONS).agg(
        *latest,
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count("*").alias("sightings"),
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """Articles from their parts."""
    merged = parts.groupBy("canonical_url").agg(
        *[F.min(name).alias(name) for name in [*TEXTS, "published_at"]],
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    )
    values = [F.col(f"{name}.value").alias(name) for name in [*TEXTS, "published_at"]]
    return merged.select("canonical_url", *values, "categories", "first_seen", "last_seen", "sightings")


def read_refined(spark: SparkSession, lake: Lake) -> DataFrame:
    """The refined layer as the last refresh left it."""
    finish_swaps(spark, lake.refined)
    return spark.read.parquet(lake.refined).drop("bucket")


def refresh_articles(spark: SparkSession, lake: Lake) -> int:
    """Bring the refined layer up to the trusted one; return how many partitions changed.

    The ledger of partitions is written last, so a refresh that stops is done again.
    """
    finish_swaps(spark, lake.trusted)
    known: dict[tuple, str] = {}
    turn = 0
    if path_exists(spark, f"{lake.refined}_ledger"):
        for row in spark.read.schema(LEDGER).parquet(f"{lake.refined}_ledger").orderBy("turn").collect():
            known[tuple(row)[:3]], turn = row["files"], row["turn"]
    files = {
        partition: hashlib.sha256("/".join(sorted(names)).encode()).hexdigest()
        for partition, names in partition_files(spark, lake.trusted).items()
    }
    changed = {p for p in files.keys() | known.keys() if files.get(p, "") != known.get(p, "")}
    if not changed and turn:
        return 0
    rows = read_trusted(spark, lake.trusted).where(partition_filter(list(changed)))
    swap_partitions(spark, article_parts(rows), f"{lake.refined}_parts", changed)
    parts = spark.read.schema(article_parts(rows).schema).parquet(f"{lake.refined}_parts")
    articles = merge_parts(parts).withColumn("bucket", F.pmod(F.xxhash64("canonical_url"), F.lit(BUCKETS)).cast("int"))
    swap_partitions(spark, articles, lake.refined, {(str(n),) for n in range(BUCKETS)}, ("bucket",))
    entries = [(*partition, files.get(partition, ""), turn + 1) for partition in changed]
    spark.createDataFrame(entries, LEDGER).coalesce(1).write.mode("append").parquet(f"{lake.refined}_ledger")
    return len(changed)
