"""Listing and moving files in whatever store their path names."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def file_path() -> Column:
    """The path of the file that a row was read from, as it is written, not as a URL."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


class Store:
    """The store that holds the path ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark.sparkContext._jvm
        # Looked up once: each part of a Java name costs a call.
        self.path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self.path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        return self._fs.exists(self.path(name))

    def names(self, folder: str) -> list[str]:
        """Files and folders in ``folder``; none if it does not exist."""
        if not self.exists(folder):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(self.path(folder))]

    def found(self, pattern: str) -> list[str]:
        return [status.getPath().toString() for status in self._fs.globStatus(self.path(pattern)) or []]

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self.path(source), self.path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self.path(name))

    def write(self, name: str, text: str) -> None:
        """Write a file that is whole as soon as it has its name."""
        draft = f"{name}.draft"
        self.replace(draft, text)
        self.move(draft, name)

    def replace(self, name: str, text: str) -> None:
        """Write a small file in place of the one that has its name."""
        stream = self._fs.create(self.path(name), True)
        stream.write(bytearray(text.encode()))
        stream.close()

    def read(self, name: str) -> str:
        stream = self._fs.open(self.path(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def remove(self, folder: str) -> None:
        self._fs.delete(self.path(folder), True)
