"""Column lists and schemas shared by every layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Feed categories the fetch job asks for, one request per category.
CATEGORIES = (
    "business",
    "entertainment",
    "general",
    "health",
    "science",
    "sports",
    "technology",
)

# The twelve trusted columns, in stored order.
TRUSTED_COLUMNS = (
    "source_id",
    "source_name",
    "author",
    "title",
    "description",
    "url",
    "publishedAt",
    "ingestion_timestamp",
    "category",
    "trusted_timestamp",
    "y",
    "d",
)

# The seven article fields copied from each array element.
ARTICLE_FIELDS = (
    "source_id",
    "source_name",
    "author",
    "title",
    "description",
    "url",
    "publishedAt",
)

TRUSTED_SCHEMA = StructType(
    [StructField(name, StringType()) for name in TRUSTED_COLUMNS[:9]]
    + [
        StructField("trusted_timestamp", TimestampType()),
        StructField("y", StringType()),
        StructField("d", StringType()),
    ]
)

# Raw layer rows as a text scan with partition discovery returns them.
RAW_SCHEMA = StructType(
    [
        StructField("value", StringType()),
        StructField("category", StringType()),
        StructField("y", StringType()),
        StructField("d", StringType()),
        StructField("run", StringType()),
    ]
)

RAW_PARTITIONS = ("category", "y", "d", "run")
TRUSTED_PARTITIONS = ("category", "y", "d")

CURSOR_SCHEMA = StructType(
    [
        StructField("layer", StringType()),
        StructField("category", StringType()),
        StructField("cursor_date", DateType()),
        StructField("run", StringType()),
        StructField("max_published_date", DateType()),
        StructField("written_at", TimestampType()),
    ]
)

# Default clock of a trusted load when the caller gives none.
DEFAULT_RUN_TS = dt.datetime(2024, 4, 8, 6, 0, 0, tzinfo=dt.timezone.utc)
