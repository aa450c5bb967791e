"""Load raw envelope files into the trusted layer as a restartable stream.

The file source's checkpoint says which landed files are done; a restart reads only
the others. Each micro-batch

1. parses its lines once and writes their rows, bad lines and snapshots, each with
   the file it came from, to its own epoch partition of three tables (so a replayed
   epoch replaces, never doubles, what it wrote);
2. looks which earlier files of the same runs are gone: a run that lands again
   replaces its files;
3. merges, for the snapshots of its own lines and of the files that are gone, the rows
   of all present files into the trusted layer, and does the same for the
   quarantine of its runs;
4. appends a trusted cursor per category after that write.

No watermark is used: late articles must be kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from headline_lake.functions.timefmt import run_day
from headline_lake.operators.envelopes import bad_lines, flatten_parsed, parse_envelopes
from headline_lake.plans.lake import Lake, merge_by_snapshot, stage
from headline_lake.plans.load import quarantine, trusted_cursor_rows
from headline_lake.schemas import DEFAULT_RUN_TS, RAW_PARTITIONS, RAW_SCHEMA, TRUSTED_SCHEMA
from headline_lake.sources.cursors import append_cursor_rows
from headline_lake.sources.raw import Run, run_folder
from headline_lake.sources.store import Store

SNAPSHOT = ["category", "ingestion_timestamp"]
SEEN = "category string, ingestion_timestamp string, y string, d string, run string, file string, epoch int"
BAD = "category string, y string, d string, run string, value string, file string, reason string, epoch int"
ROWS = StructType(
    [*TRUSTED_SCHEMA.fields, StructField("source", StringType()), StructField("epoch", IntegerType())]
)


def _source() -> Column:
    """A name for the file that a line came from."""
    return F.concat_ws("/", *RAW_PARTITIONS, "file")



def _epoch_table(df: DataFrame, path: str, epoch: int, schema: str | StructType) -> DataFrame:
    """Write an epoch's part of a table, replacing it if it is there; return the table."""
    writer = df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def _gone(spark: SparkSession, lake: Lake, seen: DataFrame) -> DataFrame:
    """The files of ``seen`` that are no longer in the raw layer, as ``source``."""
    store = Store(spark, lake.raw)
    files: dict[Run, set[str]] = {}
    for row in seen.select(*RAW_PARTITIONS, "file").distinct().collect():
        files.setdefault(tuple(row)[:4], set()).add(row["file"])
    lost = [
        ("/".join([*run, name]),)
        for run, names in files.items()
        for name in names.difference(store.names(run_folder(spark, lake.raw, run)))
    ]
    return spark.createDataFrame(lost, "source string")


def process_micro_batch(
    spark: SparkSession, lake: Lake, lines: DataFrame, epoch: int, run_ts: dt.datetime
) -> None:
    """Merge one micro-batch of raw lines (with their ``file``) into the trusted layer."""
    parsed = stage(spark, parse_envelopes(lines), lake.staging(f"epoch{epoch}"))
    if parsed.isEmpty():
        return
    rows = flatten_parsed(parsed.withColumn("source", _source()), run_ts, "source")
    rows = _epoch_table(rows, f"{lake.root}/stream/rows", epoch, ROWS)
    bad = _epoch_table(bad_lines(parsed, "file"), f"{lake.root}/stream/bad_lines", epoch, BAD)
    lined = parsed.select(*SNAPSHOT, "y", "d", "run", "file").distinct()
    seen = _epoch_table(lined, f"{lake.root}/stream/snapshots", epoch, SEEN)

    own = seen.where(F.col("epoch") == epoch)
    runs = {tuple(row) for row in own.select(*RAW_PARTITIONS).distinct().collect()}
    of_runs = seen.join(own.select(*RAW_PARTITIONS).distinct(), list(RAW_PARTITIONS), "left_semi")
    replaced = _gone(spark, lake, of_runs)
    withdrawn = of_runs.withColumn("source", _source()).join(replaced, "source", "left_semi")
    snapshots = own.select(*SNAPSHOT).union(withdrawn.select(*SNAPSHOT)).dropna().distinct()

    present = bad.join(own.select(*RAW_PARTITIONS).distinct(), list(RAW_PARTITIONS), "left_semi")
    present = present.withColumn("source", _source()).join(replaced, "source", "left_anti")
    quarantine(spark, present.select(*RAW_PARTITIONS, "value", "reason"), lake, runs)

    # Only micro-batches that held lines of these snapshots are read again.
    holding = seen.join(snapshots, SNAPSHOT, "left_semi")
    epochs = [row["epoch"] for row in holding.select("epoch").distinct().collect()]
    # Lists of snapshots and files go to the rows, which so stay in place and need no copy.
    batch = rows.where(F.col("epoch").isin(epochs)).join(F.broadcast(snapshots), SNAPSHOT, "left_semi")
    batch = batch.join(F.broadcast(_gone(spark, lake, holding)), "source", "left_anti")
    report = merge_by_snapshot(
        spark, batch, lake.trusted, lake.staging(f"merge{epoch}"), snapshots, lake.snapshot_index, stored=True
    )
    days = own.groupBy("category").agg(F.max(run_day(F.col("y"), F.col("d"))).alias("day")).collect()
    last_days = {row["category"]: row["day"] for row in days if row["day"] is not None}
    if last_days:
        append_cursor_rows(trusted_cursor_rows(spark, report["batch_partitions"], last_days, run_ts), lake.state)


def load_stream(
    spark: SparkSession,
    lake: Lake,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    max_files_per_trigger: int | None = 1000,
) -> None:
    """Process every raw file present, in micro-batches of at most
    ``max_files_per_trigger`` files, then stop."""
    # A file can be replaced between being listed and being read.
    reader = spark.readStream.schema(RAW_SCHEMA).option("lineSep", "\n").option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.text(lake.raw).select(*RAW_PARTITIONS, "value", F.col("_metadata.file_name").alias("file"))
    query = (
        stream.writeStream.foreachBatch(
            lambda df, epoch: process_micro_batch(spark, lake, df, epoch, run_ts)
        )
        .option("checkpointLocation", f"{lake.root}/stream/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
