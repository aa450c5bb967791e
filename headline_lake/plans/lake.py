"""Folders of one lake and the writes that change the trusted layer.

A lake has a raw root, a trusted root, a state root for the cursor log, a
quarantine root and a staging root. Trusted writes touch only the
``(category, y, d)`` partitions that change. Partitions that lose rows are written
anew from their old rows (a partition filter prunes the listing); those that only
gain rows get files beside the ones they have. All is written beside the table first
and swapped in (see ``plans/swap.py``), so that a write that stops midway can be
finished.

Only the partition list and the snapshot list reach the driver; both grow
with runs and days, not with rows.
"""

from __future__ import annotations

import dataclasses
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_lake.operators.envelopes import publication_keys
from headline_lake.plans.swap import Partition, finish_swaps, swap_partitions
from headline_lake.schemas import TRUSTED_COLUMNS, TRUSTED_PARTITIONS
from headline_lake.sources.cursors import append_cursor_rows
from headline_lake.sources.raw import raw_lines, write_raw
from headline_lake.sources.store import Store
from headline_lake.sources.tables import read_table
from headline_lake.sources.trusted import (
    partition_filter,
    path_exists,
    read_trusted,
    write_trusted,
)
from headline_lake.workspace import new_work_dir

@dataclasses.dataclass(frozen=True)
class Lake:
    """Folder roots of one lake."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def trusted(self) -> str:
        return f"{self.root}/trusted"

    @property
    def refined(self) -> str:
        return f"{self.root}/refined"

    @property
    def state(self) -> str:
        return f"{self.root}/state/cursors"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def loaded_runs(self) -> str:
        return f"{self.root}/state/loaded_runs"

    @property
    def snapshot_index(self) -> str:
        return f"{self.root}/state/snapshot_index"

    def staging(self, purpose: str) -> str:
        return f"{self.root}/staging/{purpose}-{uuid.uuid4().hex}"


def new_lake(spark: SparkSession, purpose: str) -> Lake:
    """A lake in a fresh folder under the session's checkpoint root."""
    return Lake(new_work_dir(spark, purpose))


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back, cutting lineage.

    The batch is then read, not recomputed, by every later action, and a
    lost executor only re-reads staged files.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _collect_partitions(df: DataFrame) -> set[Partition]:
    return {
        (r["category"], r["y"], r["d"])
        for r in df.select(*TRUSTED_PARTITIONS).distinct().collect()
    }


def replace_partitions(
    spark: SparkSession, batch: DataFrame, trusted_root: str, index_root: str | None = None
) -> dict:
    """Write the batch, replacing every partition it touches wholesale.

    This is the plain overwrite mode: older rows of touched partitions are
    gone, late articles included. Untouched partitions are not rewritten.
    ``batch`` is computed twice, so it should be stored.
    """
    if index_root is not None:
        complete_snapshot_index(spark, trusted_root, index_root)
        append_snapshot_index(batch, index_root)
    return swap_partitions(spark, batch, trusted_root, set())


def append_snapshot_index(df: DataFrame, index_root: str) -> None:
    """Record which partitions hold rows of which snapshots.

    The index has one row per ``(category, ingestion_timestamp, y, d)``; it
    is append-only, so it may list a partition that no longer holds a
    snapshot's rows, never the reverse. Merges use it to find candidate
    partitions instead of scanning the trusted table.
    """
    df.select("category", "ingestion_timestamp", "y", "d").distinct().write.mode("append").parquet(
        index_root
    )


def complete_snapshot_index(spark: SparkSession, trusted_root: str, index_root: str) -> None:
    """Index the whole trusted table if the lake has no index yet, so that rows
    from before the index are found too."""
    if not path_exists(spark, f"{index_root}/_SUCCESS"):
        append_snapshot_index(read_trusted(spark, trusted_root), index_root)


def _snapshot_homes(
    spark: SparkSession,
    existing: DataFrame,
    replaced: DataFrame,
    categories: list[str],
    stamps: list[str],
    index_root: str | None,
) -> set[Partition]:
    """Partitions that hold rows of the replaced snapshots today."""
    candidates = existing
    if index_root is not None and path_exists(spark, index_root):
        listed = _collect_partitions(
            spark.read.schema(
                "category string, ingestion_timestamp string, y string, d string"
            )
            .parquet(index_root)
            .where(F.col("category").isin(categories))
            .where(F.col("ingestion_timestamp").isin(stamps))
            .join(replaced, ["category", "ingestion_timestamp"], "left_semi")
        )
        if not listed:
            return set()
        candidates = existing.where(partition_filter(sorted(listed, key=str)))
    # The stamp list reaches the Parquet reader, whose row-group statistics
    # and dictionaries skip data of other snapshots; the semi-join is exact.
    return _collect_partitions(
        candidates.where(F.col("category").isin(categories))
        .where(F.col("ingestion_timestamp").isin(stamps))
        .select("category", "ingestion_timestamp", *TRUSTED_PARTITIONS[1:])
        .join(replaced, ["category", "ingestion_timestamp"], "left_semi")
    )


def merge_by_snapshot(
    spark: SparkSession,
    batch: DataFrame,
    trusted_root: str,
    staging_root: str,
    snapshots: DataFrame | None = None,
    index_root: str | None = None,
    stored: bool = False,
) -> dict:
    """Upsert ``batch`` into the trusted layer by snapshot.

    A snapshot is ``(category, ingestion_timestamp)``. Every existing row of a
    batch snapshot is replaced by the batch's rows; rows of other snapshots
    stay, even in partitions the batch writes, so late articles of earlier
    snapshots survive. Replaying the same batch gives the same table.

    Spark jobs: stage the batch, list its snapshots and partitions, find
    where those snapshots live today (index lookup, then a pruned scan of
    narrow columns), then write the kept rows of those partitions plus the
    batch once and swap them in. Partitions without rows of these snapshots keep
    their files, so many small merges cost no more than what they bring and
    replace. Kept rows are not shuffled. A ``stored`` batch comes straight from
    files and is not staged again.
    """
    finish_swaps(spark, trusted_root)
    batch = batch.select(*TRUSTED_COLUMNS)
    staged = batch if stored else stage(spark, batch, f"{staging_root}/batch")
    batch_keys = staged.select("category", "ingestion_timestamp", "y", "d").distinct().collect()
    batch_partitions = {(r["category"], r["y"], r["d"]) for r in batch_keys}
    snapshot_list = sorted({(r["category"], r["ingestion_timestamp"]) for r in batch_keys})
    if snapshots is not None:
        snapshot_list = sorted(
            set(snapshot_list)
            | {tuple(r) for r in snapshots.select("category", "ingestion_timestamp").distinct().collect()}
        )
    if not snapshot_list:
        return {"partitions_written": 0, "partitions_emptied": 0, "batch_partitions": set()}
    replaced = spark.createDataFrame(
        snapshot_list, "category string, ingestion_timestamp string"
    )
    categories = sorted({c for c, _ in snapshot_list})
    existing = read_trusted(spark, trusted_root)
    if index_root is not None:
        complete_snapshot_index(spark, trusted_root, index_root)
    stamps = sorted({stamp for _, stamp in snapshot_list})
    homes = _snapshot_homes(spark, existing, replaced, categories, stamps, index_root)
    kept = existing.where(partition_filter(sorted(homes, key=str))).join(
        F.broadcast(replaced), ["category", "ingestion_timestamp"], "left_anti"
    )
    if index_root is not None:
        append_snapshot_index(
            spark.createDataFrame(
                [tuple(r) for r in batch_keys],
                "category string, ingestion_timestamp string, y string, d string",
            ),
            index_root,
        )
    rows = kept.unionByName(staged.hint("rebalance", *TRUSTED_PARTITIONS))
    report = swap_partitions(spark, rows, trusted_root, homes, rebalance=False, add=True)
    return {**report, "batch_partitions": batch_partitions}


def rekey_partitions(
    spark: SparkSession, trusted_root: str, index_root: str | None = None
) -> dict:
    """Move rows to the partitions their publication time calls for.

    Only partitions that lose or gain rows are rewritten: a row that moves
    leaves an old partition and enters a new one, and every row entering an
    affected partition comes from an affected partition, so reading the
    affected partitions alone gives their complete new content.
    """
    finish_swaps(spark, trusted_root)
    existing = read_trusted(spark, trusted_root)
    expected_y, expected_d = publication_keys()
    moves = (
        existing.select(
            "category", "y", "d", expected_y.alias("ey"), expected_d.alias("ed")
        )
        .where(~(F.col("y").eqNullSafe(F.col("ey")) & F.col("d").eqNullSafe(F.col("ed"))))
        .distinct()
        .collect()
    )
    affected = {(r["category"], r["y"], r["d"]) for r in moves} | {
        (r["category"], r["ey"], r["ed"]) for r in moves
    }
    if not affected:
        return {"partitions_written": 0, "partitions_emptied": 0}
    rekeyed = (
        existing.where(partition_filter(sorted(affected, key=str)))
        .drop("y", "d")
        .select("*", *publication_keys())
        .select(*TRUSTED_COLUMNS)
    )
    if index_root is not None:
        complete_snapshot_index(spark, trusted_root, index_root)
        append_snapshot_index(rekeyed, index_root)
    return swap_partitions(spark, rekeyed, trusted_root, affected)


def partition_files(spark: SparkSession, root: str) -> dict[Partition, list[str]]:
    """The file names of every stored partition, from the listing alone."""
    found: dict[Partition, list[str]] = {}
    for path in Store(spark, root).found(f"{root}/category=*/y=*/d=*/*.parquet"):
        *folders, name = path.split("/")[-4:]
        found.setdefault(tuple(_partition_value(f.split("=", 1)[1]) for f in folders), []).append(name)
    return found


def partition_file_stats(spark: SparkSession, root: str) -> list[tuple[Partition, int, int]]:
    """``((category, y, d), files, bytes)`` per stored partition, from the
    file listing only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    stats = []
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/category=*/y=*/d=*/*.parquet")
    grouped: dict[Partition, list[int]] = {}
    for status in fs.globStatus(pattern) or []:
        parts = status.getPath().getParent().toString().split("/")[-3:]
        values = [_partition_value(p.split("=", 1)[1]) for p in parts]
        key = (values[0], values[1], values[2])
        entry = grouped.setdefault(key, [0, 0])
        entry[0] += 1
        entry[1] += status.getLen()
    for key, (files, size) in grouped.items():
        stats.append((key, files, size))
    return stats


def _partition_value(text: str) -> str | None:
    if text == "__HIVE_DEFAULT_PARTITION__":
        return None
    return unquote(text)


def compact(spark: SparkSession, trusted_root: str, target_bytes: int = 128 << 20) -> dict:
    """Rewrite partitions holding more files than their size needs.

    A partition of ``b`` bytes needs ``n = ceil(b / target)`` files. Each row
    of a rewritten partition gets a bucket in ``[0, n)`` from a hash of the
    row, and rows are repartitioned by partition and bucket, so a hot
    partition is spread over ``n`` tasks and ends with at most ``n`` files.
    Rows are never changed, dropped or doubled.
    """
    finish_swaps(spark, trusted_root)
    stats = partition_file_stats(spark, trusted_root)
    plan = {
        key: max(1, -(-size // target_bytes))
        for key, files, size in stats
        if files > max(1, -(-size // target_bytes))
    }
    if not plan:
        return {"partitions_compacted": 0}
    buckets = spark.createDataFrame(
        [(c, y, d, n) for (c, y, d), n in plan.items()],
        "category string, y string, d string, n_files int",
    )
    rows = read_trusted(spark, trusted_root).where(partition_filter(sorted(plan, key=str)))
    with_bucket = rows.join(
        buckets,
        [rows[c].eqNullSafe(buckets[c]) for c in TRUSTED_PARTITIONS],
    ).select(
        *(rows[c] for c in TRUSTED_COLUMNS),
        F.pmod(F.xxhash64(*(rows[c] for c in TRUSTED_COLUMNS)), F.col("n_files")).alias(
            "_bucket"
        ),
    )
    dealt = with_bucket.repartition(*TRUSTED_PARTITIONS, "_bucket").drop("_bucket")
    swap_partitions(spark, dealt, trusted_root, set(plan), rebalance=False)
    return {"partitions_compacted": len(plan)}


def stage_tables(
    spark: SparkSession,
    tables_dir: str,
    purpose: str,
    raw: bool = True,
    trusted: bool = True,
    cursors: bool = True,
) -> Lake:
    """Copy the raw, trusted and cursor tables of a data folder into a new
    lake in their stored layouts (text by run partition, Parquet by
    publication partition, append-only cursor log)."""
    lake = new_lake(spark, purpose)
    if raw:
        write_raw(raw_lines(read_table(spark, tables_dir, "raw_envelopes")), lake.raw)
    if trusted:
        rows = read_table(spark, tables_dir, "trusted_articles")
        write_trusted(rows, lake.trusted, mode="all")
        append_snapshot_index(rows, lake.snapshot_index)
    if cursors:
        append_cursor_rows(read_table(spark, tables_dir, "cursor_log"), lake.state)
    return lake
