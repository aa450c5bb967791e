"""The raw layer: one JSON envelope per line under
``category=<c>/y=<yyyy-MM>/d=<dd>/run=<run>/``.

Lines are stored byte for byte as text files, so blank and broken lines
survive a round trip and can be quarantined later instead of failing a load.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_lake.schemas import RAW_PARTITIONS, RAW_SCHEMA
from headline_lake.sources.store import Store, file_path


def write_raw(envelopes: DataFrame, root: str) -> None:
    """Land envelope lines under ``root``.

    ``envelopes`` has ``category, y, d, run, value``. Dynamic partition
    overwrite replaces exactly the run partitions present in the batch, so a
    rerun of a run replaces its lines and leaves every other run untouched.
    Rows are rebalanced by run partition first so each run lands as few
    files, while adaptive execution splits an oversized run across tasks.
    """
    (
        envelopes.select("value", *RAW_PARTITIONS)
        .hint("rebalance", *RAW_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .partitionBy(*RAW_PARTITIONS)
        .text(root)
    )


def read_raw_root(
    spark: SparkSession,
    root: str,
    days: dict[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Read raw lines with their partition values, as strings.

    ``days`` maps a category to the ISO run days to read; ``None`` reads all.
    Only existing day folders are listed, so a missed day is skipped rather
    than failing the scan, and no other folder is opened.
    """
    if days is None:
        paths = [root]
    else:
        paths = _existing_day_paths(spark, root, days)
        if not paths:
            return spark.createDataFrame([], RAW_SCHEMA)
    return _read_folders(spark, root, paths)


def _read_folders(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    return (
        spark.read.schema(RAW_SCHEMA)
        .option("basePath", root)
        .option("lineSep", "\n")
        .text(folders)
        .select(*RAW_PARTITIONS, "value")
    )


Run = tuple[str, str, str, str]


def run_folder(spark: SparkSession, root: str, run: Run) -> str:
    """The folder of one run."""
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return "/".join([root, *(f"{column}={escape(value)}" for column, value in zip(RAW_PARTITIONS, run))])


def landed_runs(
    spark: SparkSession, root: str, days: dict[str, Iterable[str]] | None = None
) -> dict[Run, list[str]]:
    """The runs that have landed, as ``(category, y, d, run)`` with their file names.

    ``days`` is as in ``read_raw_root``. A run that lands again has other files.
    """
    store = Store(spark, root)
    unescape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    folders = [f"{root}/category=*/y=*/d=*"] if days is None else _existing_day_paths(spark, root, days)
    runs: dict[Run, list[str]] = {}
    for path in (path for folder in folders for path in store.found(f"{folder}/run=*/*")):
        *parts, name = path.split("/")[-5:]
        runs.setdefault(tuple(unescape(part.split("=", 1)[1]) for part in parts), []).append(name)
    return runs


def read_runs(spark: SparkSession, root: str, runs: Iterable[Run]) -> DataFrame:
    """Read the raw lines of chosen runs; only their folders are opened."""
    folders = [run_folder(spark, root, run) for run in sorted(runs)]
    return _read_folders(spark, root, folders) if folders else spark.createDataFrame([], RAW_SCHEMA)


def _existing_day_paths(
    spark: SparkSession, root: str, days: dict[str, Iterable[str]]
) -> list[str]:
    """Day folders of ``days`` that exist under ``root``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = root_path.getFileSystem(conf)
    folders = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    paths = []
    for category, wanted in sorted(days.items()):
        for day in sorted(set(wanted)):
            folder = f"{root}/category={folders.escapePathName(category)}/y={day[:7]}/d={day[8:10]}"
            if fs.exists(jvm.org.apache.hadoop.fs.Path(folder)):
                paths.append(folder)
    return paths


def raw_lines(df: DataFrame) -> DataFrame:
    """Normalise a raw table to ``category, y, d, run, value``."""
    return df.select(*(F.col(c).cast("string") for c in RAW_PARTITIONS), F.col("value"))


# Plain layout: <category>/y=<yyyy-MM>/d=<dd>/data_<run>.json
_PLAIN_PATH = r"/([^/]+)/y=([^/]+)/d=([^/]+)/data_([^/]+)\.json$"


def plain_run_files(spark: SparkSession, root: str) -> dict[Run, str]:
    """The file of every run under ``root``, by listing alone."""
    found = {}
    for path in Store(spark, root).found(f"{root}/*/y=*/d=*/data_*.json"):
        parts = re.search(_PLAIN_PATH, path)
        if parts:
            found[parts.groups()] = path
    return found


def read_plain_raw(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw lines stored one object per run under
    ``<category>/y=<yyyy-MM>/d=<dd>/data_<run>.json``.

    ``paths`` are files or a folder. The folders are not ``key=value`` at every level,
    so partition discovery is off (recursive lookup) and the values come from each
    file's path.
    """
    if not paths:
        return spark.createDataFrame([], RAW_SCHEMA)
    path = file_path()
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "data_*.json")
        .option("lineSep", "\n")
        .text(paths)
        .select(
            F.regexp_extract(path, _PLAIN_PATH, 1).alias("category"),
            F.regexp_extract(path, _PLAIN_PATH, 2).alias("y"),
            F.regexp_extract(path, _PLAIN_PATH, 3).alias("d"),
            F.regexp_extract(path, _PLAIN_PATH, 4).alias("run"),
            F.col("value"),
        )
    )
