"""Read the Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Projections and filters applied later reach the Parquet scan, so callers
    select only the columns they use.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
