"""Replacing partitions of a stored table so that a stopped write can be finished.

The new content of all partitions that change is first written beside the table,
under ``<table>_swaps/<id>/new``. Then a plan lists every changed partition with the
files that it has afterwards. From that moment the swap counts: old files move to ``<id>/old``, new ones
into the table. A write that stops before the plan leaves the table as it was. One that
stops later is finished by ``finish_swaps``, which moves what has not moved yet.

Files only move, one by one and under names that no other write uses, so moves can
be repeated, and stores that cannot rename a folder at once do no harm. One
writer works on a table at a time.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from headline_lake.schemas import TRUSTED_PARTITIONS
from headline_lake.sources.store import Store

MOVERS = 16

Partition = tuple[str | None, ...]


def partition_folders(spark: SparkSession, by: tuple[str, ...], partitions: set[Partition]) -> list[str]:
    """Folders of partitions, such as ``category=<c>/y=<y>/d=<d>``, as Spark names them."""
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    folder = cache(lambda column, value: names.getPartitionPathString(column, value))
    return ["/".join(map(folder, by, partition)) for partition in partitions]


def _finish(store: Store, root: str, swap: str) -> None:
    """Move what the plan of one swap has left to move, then mark it as done."""

    def change(item: tuple[str, list[str]]) -> None:
        folder, new = item
        old = [name for name in store.names(f"{root}/{folder}") if name not in new]
        if old:
            store.make_folder(f"{swap}/old/{folder}")
        for name in old:
            store.move(f"{root}/{folder}/{name}", f"{swap}/old/{folder}/{name}")
        waiting = set(store.names(f"{swap}/new/{folder}"))
        if waiting:
            store.make_folder(f"{root}/{folder}")
        for name in new:
            if name in waiting:
                store.move(f"{swap}/new/{folder}/{name}", f"{root}/{folder}/{name}")

    store.make_folder(root)
    plan = json.loads(store.read(f"{swap}/plan"))
    with ThreadPoolExecutor(MOVERS) as movers:
        list(movers.map(change, plan.items()))
    store.write(f"{swap}/done", "")


def finish_swaps(spark: SparkSession, root: str) -> int:
    """Finish swaps of the table at ``root`` that stopped after their plan.

    Afterwards the table has all of a swap or nothing of it. Returns how many were
    finished. What they replaced stays under ``<root>_swaps``, outside the table.
    """
    store = Store(spark, root)
    open_swaps = [
        f"{root}_swaps/{name}"
        for name in sorted(store.names(f"{root}_swaps"))
        if store.exists(f"{root}_swaps/{name}/plan") and not store.exists(f"{root}_swaps/{name}/done")
    ]
    for swap in open_swaps:
        _finish(store, root, swap)
    return len(open_swaps)


def swap_partitions(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    changed: set[Partition],
    by: tuple[str, ...] = TRUSTED_PARTITIONS,
    rebalance: bool = True,
    form: str = "parquet",
    add: bool = False,
) -> dict[str, int]:
    """Make ``rows`` the whole content of the ``changed`` partitions.

    Partitions that ``rows`` has beyond these change too, and changed ones without
    rows end up empty. With ``add``, those beyond keep the files they have and get
    their rows beside them. ``rows`` may be read from the table itself. They are first
    rebalanced by partition: adaptive execution then writes a small partition as one
    file and splits a hot one across tasks. Without ``rebalance`` they stay in the
    tasks they are in, which suits rows that come straight from the table's files.
    ``form`` is the format of the table's files.
    """
    finish_swaps(spark, root)
    store = Store(spark, root)
    swap = f"{root}_swaps/{uuid.uuid4().hex}"
    dealt = rows.hint("rebalance", *by) if rebalance else rows
    dealt.write.mode("append").partitionBy(*by).format(form).save(f"{swap}/new")
    plan: dict[str, list[str]] = {folder: [] for folder in partition_folders(spark, by, changed)}
    for path in store.found("/".join([f"{swap}/new", *[f"{column}=*" for column in by], "*"])):
        *folders, name = path.split("/")[-len(by) - 1 :]
        folder = "/".join(folders)
        if folder not in plan:
            plan[folder] = store.names(f"{root}/{folder}") if add else []
        plan[folder].append(name)
    store.write(f"{swap}/plan", json.dumps(plan))
    _finish(store, root, swap)
    store.remove(swap)
    written = sum(map(bool, plan.values()))
    return {"partitions_written": written, "partitions_emptied": len(plan) - written}
