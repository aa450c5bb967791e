"""Grouping near-equal items by the links between them.

``connected_components`` turns links into groups. ``link_by_keys`` finds the
links between items that share a key without writing out every pair of a
group: a bucket that holds thousands of near-equal items costs one link per
item, and items already known to belong together are not paired again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_lake.workspace import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, in the cluster's shared checkpoint folder.

    What was shuffled for it is deleted at once. Otherwise the shuffles of all steps
    of a long job would stay on disk together.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A table keeps the setting that it was made under, so this makes a new one.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _state(links: DataFrame) -> tuple:
    row = links.agg(
        F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked item to the smallest item it can reach.

    ``links`` has two columns of one orderable type. The result has ``id`` and
    ``component`` for every item that a link joins to a smaller one; an item
    without a row is alone or the smallest of its group. Links with a null end
    and links of an item to itself say nothing.

    Each round points all larger neighbours of an item at its smallest
    neighbour, then all smaller ones, until nothing changes. The number of
    rounds grows with the logarithm of the longest chain. Minima are taken by
    partial aggregation, so one item with very many links is no obstacle.
    """
    a, b = links.columns
    stars = durable(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component"))
        .distinct()
    )
    before = _state(stars)
    while before[0]:
        both = stars.union(stars.select("component", "id"))
        smallest = both.groupBy("id").agg(F.min("component").alias("m"))
        hooked = (
            both.where("component > id")
            .join(smallest, "id")
            .select(F.col("component").alias("id"), F.least("id", "m").alias("component"))
            .distinct()
        )
        root = hooked.groupBy("id").agg(F.min("component").alias("m"))
        stars = durable(
            hooked.join(root, "id")
            .where("component <> m")
            .select(F.col("component").alias("id"), F.col("m").alias("component"))
            .union(root)
            .distinct()
        )
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars


def link_by_keys(
    keyed: DataFrame,
    close: Callable[[Column, Column], Column],
    confirm: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    signs: DataFrame | None = None,
) -> DataFrame:
    """Group the items that share a key and are close.

    ``keyed`` has ``key`` and ``id``, one row per key of an item. ``signs`` has
    ``id`` and ``sign``, one row per item; without it, the id is the sign.
    ``close(sign, sign)`` is the condition on two items of a key; ``confirm``
    gets the pairs that meet it (columns ``a`` and ``b``) and returns those
    that hold. The result is that of ``connected_components``: no two close
    items that share a key are left in different groups.

    First every item is compared with the smallest of its key. Then only items
    outside the largest group of a key are compared with the rest of the key,
    so a key filled by one group gives no further pairs. Signs can be long, so
    they join different pairs in the first step and don't travel with each key.

    Spark takes a table of exploded keys for as small as the table of their items,
    so joins on keys ask for a merge. Otherwise all keys could be broadcast.
    """
    common = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key").hint("merge")
    members = keyed.join(common, "key").groupBy("id").agg(F.collect_list("key").alias("keys"))
    members = durable(members if signs is None else members.join(signs, "id"))
    sign = "id" if signs is None else "sign"
    shared = members.select(F.explode("keys").alias("key"), "id")
    hubs = shared.groupBy("key").agg(F.min("id").alias("a")).hint("merge")
    pairs = shared.join(hubs, "key").where("a <> id").select("a", F.col("id").alias("b")).distinct()
    if signs is None:
        pairs = pairs.where(close(F.col("a"), F.col("b")))
    else:
        left, right = (members.select(F.col("id").alias(end), F.col("sign").alias(f"sign_{end}")) for end in "ab")
        pairs = pairs.join(left, "a").join(right, "b").where(close(F.col("sign_a"), F.col("sign_b")))
    groups = connected_components(confirm(pairs.select("a", "b")))
    # Items meet their group as one row each, before their keys are dealt out again.
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = (
        placed.select(F.explode("keys").alias("key"), "component")
        .groupBy("key", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("key", F.col("top.component").alias("top"))
        .hint("merge")
    )
    placed = placed.select(F.explode("keys").alias("key"), *dict.fromkeys(["id", sign, "component"]))
    others = placed.join(largest, "key").where("component <> top").alias("o")
    rest = placed.alias("p").hint("merge")
    pairs = others.join(
        rest,
        (F.col("o.key") == F.col("p.key"))
        & (F.col("o.component") != F.col("p.component"))
        & ((F.col("p.component") == F.col("o.top")) | (F.col("o.id") < F.col("p.id")))
        & close(F.col(f"o.{sign}"), F.col(f"p.{sign}")),
    ).select(F.col("o.id").alias("a"), F.col("p.id").alias("b"))
    return connected_components(groups.union(confirm(pairs.distinct())))
