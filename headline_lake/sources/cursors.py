"""Cursor state: an append-only Parquet log kept apart from the data folders.

Each row records that one layer of one category reached ``cursor_date``.
Rows are only ever appended; readers take the largest date per layer and
category, so a cursor never moves back and a repeated append is harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_lake.schemas import CURSOR_SCHEMA
from headline_lake.sources.store import file_path


def read_cursor_log(spark: SparkSession, state_root: str) -> DataFrame:
    """All cursor rows under ``state_root``; empty when nothing was written."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(state_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], CURSOR_SCHEMA)
    return spark.read.schema(CURSOR_SCHEMA).parquet(state_root)


def append_cursor_rows(rows: DataFrame, state_root: str) -> None:
    """Append cursor rows; earlier rows are never rewritten."""
    rows.select(*(F.col(f.name).cast(f.dataType) for f in CURSOR_SCHEMA.fields)).coalesce(
        1
    ).write.mode("append").parquet(state_root)


def cursor_rows(
    spark: SparkSession,
    entries: list[tuple[str, str, dt.date, str, dt.date | None]],
    written_at: dt.datetime,
) -> DataFrame:
    """Cursor rows from ``(layer, category, cursor_date, run, max_published)``."""
    return spark.createDataFrame(
        [(*entry, written_at) for entry in entries], CURSOR_SCHEMA
    )


def read_plain_cursor_files(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """Read ``<category>/cursor.txt`` files of one layer's folder as
    ``path, layer, category, body`` rows, one per file, ready for
    :func:`headline_lake.operators.progress.parse_cursor_files`. A category
    without a file has no row: it has no cursor."""
    path = file_path()
    return (
        spark.read.option("wholetext", "true")
        .text(f"{root.rstrip('/')}/*/cursor.txt")
        .select(
            F.concat(
                F.lit(f"{layer}/"), F.regexp_extract(path, r"/([^/]+)/cursor\.txt$", 1),
                F.lit("/cursor.txt"),
            ).alias("path"),
            F.lit(layer).alias("layer"),
            F.regexp_extract(path, r"/([^/]+)/cursor\.txt$", 1).alias("category"),
            F.col("value").alias("body"),
        )
    )
