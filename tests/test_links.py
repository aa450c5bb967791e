"""Grouping by shared keys, on numbers made up here."""

import time

from pyspark.sql import functions as F

from headline_lake.operators import links


def test_keys_of_few_items_are_not_broadcast(spark, monkeypatch):
    """Each item has 400 keys, and Spark doesn't foresee that they outgrow the items."""
    plans = []

    def durable(df):
        kept = df.checkpoint()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return kept

    monkeypatch.setattr(links, "durable", durable)
    items = spark.range(1000).repartition(4).distinct()
    keys = F.transform(F.sequence(F.lit(0), F.lit(399)), lambda k: k * 1000 + F.floor(F.col("id") / 2))
    keyed = items.select(F.explode(keys).alias("key"), "id")
    groups = {r.id: r.component for r in links.link_by_keys(keyed, lambda a, b: a != b).collect()}
    assert groups == {i: i - 1 for i in range(1, 1000, 2)}
    assert "SortMergeJoin" in plans[0] and "BroadcastHashJoin" not in plans[0]


def test_shuffles_leave_the_disk_once_a_table_is_durable(spark):
    def shuffled():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {name for name in blocks.mkString(" ").split() if name.startswith("shuffle_")}

    before = shuffled()
    numbers = spark.range(1000).repartition(4, "id")
    kept = links.durable(numbers)
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert kept.count() == numbers.count() == 1000
