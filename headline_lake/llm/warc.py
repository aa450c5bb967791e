"""WARC archives on shared storage, with a two-level capture index.

Tasks write records, each compressed by itself, into archive files. Captures are
then sorted by URL with the host reversed, so that a site's pages stand together,
and written as compressed blocks of lines. A directory keeps only the first line
of each block. A look-up searches the directory by halving, reads one block, and
reads the record's bytes alone.

Files are reached through Arrow's file systems, so the folder can be local or an
object store. A task that runs twice writes files of new names; only those of
the run that counts are in the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_lake.operators.links import durable

ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 1000
BLOCKS_HELD = 16
INDEX = "key string, page_id long, file string, offset long, length long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: Column) -> Column:
    """A URL as ``com,example,www)/path``; text without a host stays as it is."""
    rest = F.regexp_extract(url, r"(?s)^[^:/?#]*://(.*)$", 1)
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    turned = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*(.*)$", 1)
    return F.coalesce(F.when(host != "", F.concat(turned, F.lit(")"), path)), url, F.lit(""))


def record(kind: str, page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit names the page it repeats and has no payload."""
    target = (url or "").encode("ascii", "backslashreplace").decode().translate({10: "%0A", 13: "%0D"})
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
    ]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    body += f"Content-Length: {len(payload)}\r\n\r\n".encode()
    if kind == "revisit":
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    else:
        body += payload
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The record's fields, those of the HTTP answer, and the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in answer.decode().split("\r\n")[1:]), payload


def arrow_address(folder: str) -> str:
    """The folder as Arrow names it: Hadoop's ``s3a`` is its ``s3``."""
    return "s3" + folder.removeprefix("s3a") if folder.startswith("s3a://") else folder


def write_archives(pages: DataFrame, folder: str, date: datetime = datetime(2024, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Write every page (``page_id``, ``url``, ``html``) as a record.

    Of pages with equal payloads the smallest id gets the response, the others
    revisit it. Null html is an empty payload; rows without an id are left out.
    Archives are files of about 1 GB. Returns the captures: ``key``,
    ``page_id``, ``file``, ``offset`` and ``length``. ``date`` is the capture date.
    """
    stamp = date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.where("page_id is not null").select(
        "page_id", "url", url_key(F.col("url")).alias("key"), F.coalesce("html", F.lit("")).alias("html")
    )
    digest = F.sha1(F.col("html").cast("binary"))
    repeated = (
        rows.groupBy(digest.alias("digest"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = rows.withColumn("digest", digest).join(repeated, "digest", "left").drop("digest")
    rows = rows.withColumn("first", F.coalesce("first", "page_id"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = FileSystem.from_uri(arrow_address(folder))
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                found = []
                for row in batch.itertuples(index=False):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    kind = "response" if row.first == row.page_id else "revisit"
                    data = record(kind, row.page_id, row.url, row.html.encode(), row.first, stamp)
                    data = gzip.compress(data, 6, mtime=0)
                    out.write(data)
                    found.append((row.key, row.page_id, name, at, len(data)))
                    at += len(data)
                yield pd.DataFrame(found, columns=["key", "page_id", "file", "offset", "length"])
        finally:
            if out:
                out.close()

    return durable(rows.mapInPandas(write, INDEX))


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures and write them as blocks; returns the block directory.

    The directory has a row per block: the first ``key`` and ``page_id``, and the
    block's ``file``, ``offset`` and ``length``.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = FileSystem.from_uri(arrow_address(folder))
        store.create_dir(root, recursive=True)
        waiting, name, at = pd.DataFrame(), f"{uuid.uuid4().hex}.index.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:

            def block(rows: pd.DataFrame) -> pd.DataFrame:
                nonlocal at
                data = gzip.compress(json.dumps(rows.to_numpy().tolist()).encode(), 6, mtime=0)
                out.write(data)
                at += len(data)
                place = {"file": name, "offset": at - len(data), "length": len(data)}
                return rows[["key", "page_id"]].head(1).assign(**place)

            for batch in batches:
                waiting = pd.concat([waiting, batch], ignore_index=True)
                while len(waiting) >= BLOCK_LINES:
                    yield block(waiting.head(BLOCK_LINES))
                    waiting = waiting.iloc[BLOCK_LINES:]
            if len(waiting):
                yield block(waiting)

    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(tasks, "key", "page_id").sortWithinPartitions("key", "page_id")
    return durable(ordered.mapInPandas(write, INDEX))


def look_up(wanted: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Read the records of ``wanted`` captures (``key``, ``page_id``).

    Returns per capture found ``page_id``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, and ``html``,
    null for a revisit. The directory and the wanted captures are sorted together
    into ranges, so a task holds only the part of the directory it needs; the
    block before its first is carried over from the range before.
    """
    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = directory.withColumn("entry", F.lit(0))
    asked = wanted.select("key", "page_id").withColumn("entry", F.lit(1))
    both = entries.unionByName(asked, allowMissingColumns=True)
    both = durable(both.repartitionByRange(tasks, "key", "page_id").withColumn("part", F.spark_partition_id()))
    block = F.struct("key", "page_id", "file", "offset", "length")
    last = both.where("entry = 0").groupBy("part").agg(F.max(block).alias("last")).orderBy("part").collect()
    ends = [(row["part"], tuple(row["last"])) for row in last]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = FileSystem.from_uri(arrow_address(folder))

        @lru_cache(BLOCKS_HELD)
        def opened(name: str):
            return store.open_input_file(f"{root}/{name}")

        def part_of(name: str, offset: int, length: int) -> bytes:
            file = opened(name)
            file.seek(int(offset))
            return gzip.decompress(file.read(int(length)))

        @lru_cache(BLOCKS_HELD)
        def lines(name: str, offset: int, length: int) -> tuple[list, list]:
            rows = json.loads(part_of(name, offset, length))
            return [(r[0], r[1]) for r in rows], rows

        blocks: list[tuple[str, int, str, int, int]] = []
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if not blocks:
                    blocks = [block for part, block in ends if part < row.part][-1:]
                if row.entry == 0:
                    blocks.append((row.key, row.page_id, row.file, row.offset, row.length))
                    continue
                at = bisect_right(blocks, (row.key, row.page_id), key=lambda b: b[:2]) - 1
                if at < 0:
                    continue
                keys, rows = lines(*blocks[at][2:])
                place = bisect_right(keys, (row.key, row.page_id)) - 1
                if place < 0 or keys[place] != (row.key, row.page_id):
                    continue
                fields, answer, payload = read_record(part_of(*rows[place][2:]))
                revisit = fields["WARC-Type"] == "revisit"
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if not revisit and payload_digest(payload) != digest:
                    raise ValueError(f"page {row.page_id}: the payload does not match its digest")
                refers_to = int(fields["WARC-Refers-To"][10:-1]) if revisit else None
                html = None if revisit else payload.decode()
                found.append((row.page_id, fields["WARC-Type"], refers_to, int(answer["Content-Length"]), digest, html))
            names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "html"]
            yield pd.DataFrame(found, columns=names).astype({"refers_to": "Int64"})

    schema = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"
    return both.sortWithinPartitions("key", "page_id", "entry").mapInPandas(read, schema)
