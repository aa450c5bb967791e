"""The trusted layer: Parquet partitioned by ``category, y, d``, where ``y``
and ``d`` are the UTC publication month and day.

Rows whose publication time does not parse keep null ``y`` and ``d`` and are
stored in Hive's default partition, which reads back as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_lake.schemas import TRUSTED_COLUMNS, TRUSTED_PARTITIONS, TRUSTED_SCHEMA


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that its path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Read the trusted table with its partition keys as strings.

    A new lake has no such folder yet, which reads as a table without rows.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], TRUSTED_SCHEMA).select(*TRUSTED_COLUMNS)
    return spark.read.schema(TRUSTED_SCHEMA).parquet(root).select(*TRUSTED_COLUMNS)


def write_trusted(df: DataFrame, root: str, mode: str = "partitions") -> None:
    """Write trusted rows by ``category, y, d``.

    ``mode="partitions"`` replaces exactly the partitions present in ``df``
    and leaves all others as they are (dynamic partition overwrite);
    ``mode="append"`` adds files; ``mode="all"`` replaces the whole table.
    Rows are rebalanced by partition first: with adaptive execution a small
    partition lands as one file, and a hot one (a day holding a third of the
    rows, or the null partition of unparseable dates) is split across tasks
    instead of loading one task.
    """
    rows = df.select(*TRUSTED_COLUMNS).hint("rebalance", *TRUSTED_PARTITIONS)
    writer = rows.write.partitionBy(*TRUSTED_PARTITIONS)
    if mode == "append":
        writer.mode("append").parquet(root)
    elif mode == "all":
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(root)
    elif mode == "partitions":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)
    else:
        raise ValueError(f"unknown trusted write mode: {mode}")


# Separators for a composite partition key; neither occurs in partition values.
_KEY_SEPARATOR = "\u0001"
_NULL_KEY = "\u0000"


def _partition_key(category, y, d) -> Column:
    return F.concat_ws(
        _KEY_SEPARATOR,
        F.coalesce(category, F.lit(_NULL_KEY)),
        F.coalesce(y, F.lit(_NULL_KEY)),
        F.coalesce(d, F.lit(_NULL_KEY)),
    )


def partition_filter(partitions: list[tuple[str, str | None, str | None]]) -> Column:
    """A filter matching the given ``(category, y, d)`` partitions exactly.

    Null ``y`` and ``d`` match null keys. The filter is one set-membership
    test on a key built from partition columns only, so Spark evaluates it
    against partition values and prunes the listing to those folders.
    """
    if not partitions:
        return F.lit(False)
    keys = sorted(
        {
            _KEY_SEPARATOR.join(_NULL_KEY if v is None else v for v in partition)
            for partition in partitions
        }
    )
    return _partition_key(F.col("category"), F.col("y"), F.col("d")).isin(keys)
