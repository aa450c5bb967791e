"""Time parsing and rendering that never depends on the session time zone.

Publication times arrive as free text and run clocks as instants. Every
expression here goes through epoch microseconds or an explicit UTC offset, so
results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# ISO-8601 date and time of day, 'T' or one space between, optional fraction,
# zone Z or +hh:mm / -hh:mm or none (meaning UTC). Groups: date, time,
# fraction digits, zone.
ISO_INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?\z"
)

# Envelope ingestion stamp 'yyyy-MM-dd HH:mm:ss[.f]+hh:mm'.
STAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})(?:\.(\d+))?([+-]\d{2}:\d{2})\z"

_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# The common layouts, parsed directly: 'T', at most six fraction digits and an
# explicit zone for publication times; the stamp layout for envelopes.
_FAST_ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
_FAST_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_FAST_STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}:\d{2}\z"
_FAST_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]xxx"


def _parse_with(
    text: Column, pattern: str, fast_pattern: str, fast_format: str
) -> Column:
    """Parse ``text`` matching ``pattern`` into an instant, else null.

    Text in the common layout (``fast_pattern``) goes straight to Spark's
    strict parser. Other matching text is rebuilt into one canonical layout
    with a six-digit fraction and an explicit offset first. Either way
    impossible dates such as 2024-02-30 or hour 24 give null.
    """
    date = F.regexp_extract(text, pattern, 1)
    clock = F.regexp_extract(text, pattern, 2)
    fraction = F.rpad(F.substring(F.regexp_extract(text, pattern, 3), 1, 6), 6, "0")
    zone = F.regexp_extract(text, pattern, 4)
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    canonical = F.concat(date, F.lit("T"), clock, F.lit("."), fraction, offset)
    return F.when(
        text.rlike(fast_pattern), F.try_to_timestamp(text, F.lit(fast_format))
    ).when(text.rlike(pattern), F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)))


def publication_instant(text: Column) -> Column:
    """Instant of an article's ``publishedAt`` text, or null when not ISO-8601."""
    return _parse_with(text, ISO_INSTANT_PATTERN, _FAST_ISO_PATTERN, _FAST_ISO_FORMAT)


def ingestion_instant(text: Column) -> Column:
    """Instant of an envelope's ``ingestion_timestamp`` text, or null."""
    return _parse_with(text, STAMP_PATTERN, _FAST_STAMP_PATTERN, _FAST_STAMP_FORMAT)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_wall(ts: Column) -> Column:
    """The instant as a ``timestamp_ntz`` holding its UTC wall-clock time."""
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    seconds = (micros_of_day / F.lit(1_000_000)).cast("decimal(18,6)")
    return utc_date(ts).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds
    )


def month_key(date: Column) -> Column:
    """Partition key ``y``: the month of a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def day_key(date: Column) -> Column:
    """Partition key ``d``: the zero-padded day of month of a date."""
    return F.date_format(date, "dd")


def day_dir(date: Column) -> Column:
    """Directory of one day, ``y=yyyy-MM/d=dd``."""
    return F.concat(F.lit("y="), month_key(date), F.lit("/d="), day_key(date))


def ingestion_stamp(ts: Column) -> Column:
    """Render a run clock as envelope text.

    ``yyyy-MM-dd HH:mm:ss.ffffff+00:00`` in UTC, leaving out ``.ffffff`` when
    the microseconds are zero.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(
        micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise(F.lit(""))
    return F.concat(
        F.date_format(utc_wall(ts), "yyyy-MM-dd HH:mm:ss"), fraction, F.lit("+00:00")
    )


def run_id(ts: Column) -> Column:
    """Run id of a clock, ``yyyyMMdd'T'HHmmss`` in UTC, seconds truncated."""
    return F.date_format(utc_wall(ts), "yyyyMMdd'T'HHmmss")


def run_day(y: Column, d: Column) -> Column:
    """Date named by the raw partition values ``y`` (yyyy-MM) and ``d`` (dd)."""
    return F.try_to_date(F.concat(y, F.lit("-"), d), "yyyy-MM-dd")
