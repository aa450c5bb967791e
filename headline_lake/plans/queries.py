"""Published queries: each takes ``(spark, tables_dir)``, reads the tables it
needs from that folder of Parquet tables and returns a DataFrame.

Queries that write (landing, loading, merging) copy the tables they change
into a new lake under the session's checkpoint folder, run the real job
there, and return the table read back from that lake.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_lake.functions.timefmt import run_day
from headline_lake.operators import analytics, audits, envelopes, headlines, json_fields, progress, responses, stories
from headline_lake.plans import erase
from headline_lake.plans import lake as lake_plans
from headline_lake.plans import load as load_plans
from headline_lake.plans.ingest import IngestFailed, ingest_responses, replay_feed
from headline_lake.plans.refine import read_refined, refresh_articles
from headline_lake.plans.suggest import suggest_categories as suggest
from headline_lake.schemas import DEFAULT_RUN_TS, TRUSTED_COLUMNS
from headline_lake.sources.cursors import append_cursor_rows, read_cursor_log
from headline_lake.sources.raw import raw_lines
from headline_lake.sources.tables import read_table
from headline_lake.sources.trusted import read_trusted
from headline_lake.streaming.stream_load import load_stream

_LOG = logging.getLogger(__name__)

# Clock written on cursor rows appended by queries that take no clock.
DEFAULT_WRITTEN_AT = dt.datetime(2024, 4, 8, 6, 0, 0, tzinfo=dt.timezone.utc)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines(read_table(spark, tables_dir, "raw_envelopes"))


def _trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trusted_articles").select(*TRUSTED_COLUMNS)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def _cursor_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cursor_log")


def run_days_between(lines: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """Raw lines of the run days from ``since`` to ``until``."""
    day = run_day(F.col("y"), F.col("d"))
    return lines.where(day.between(F.lit(since), F.lit(until)))


# Raw layer -----------------------------------------------------------------


def raw_to_trusted(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Flatten every raw envelope into trusted article rows."""
    return envelopes.flatten_envelopes(_raw(spark, tables_dir), run_ts)


def explode_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article element of every envelope, with position and null flag."""
    return envelopes.explode_articles(_raw(spark, tables_dir))


def read_raw(
    spark: SparkSession, tables_dir: str, days: dict[str, list[str]] | None = None
) -> DataFrame:
    """Describe raw lines of the chosen run days (all when ``days`` is None)."""
    lines = _raw(spark, tables_dir)
    if days is not None:
        wanted = [
            (category, day) for category, listed in days.items() for day in listed
        ]
        if not wanted:
            return envelopes.read_envelopes(lines.limit(0))
        keys = sorted({f"{category}/{day[:7]}/{day[8:10]}" for category, day in wanted})
        lines = lines.where(F.concat_ws("/", "category", "y", "d").isin(keys))
    return envelopes.read_envelopes(lines)


def quarantine_bad_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside lines that cannot give trusted rows, in their own folder."""
    lake = lake_plans.new_lake(spark, "quarantine")
    load_plans.quarantine(spark, envelopes.quarantine_reasons(_raw(spark, tables_dir)), lake)
    return _read_quarantine(spark, lake)


def _read_quarantine(spark: SparkSession, lake: lake_plans.Lake) -> DataFrame:
    return (
        spark.read.schema(
            "run string, value string, reason string, category string, y string, d string"
        )
        .parquet(lake.quarantine)
        .select("category", "y", "d", "run", "value", "reason")
    )


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad raw lines per category, run day and reason."""
    return audits.quarantine_summary(_raw(spark, tables_dir))


def publication_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest UTC publication date and row count per category."""
    return audits.publication_high_water(_raw(spark, tables_dir))


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each raw snapshot."""
    return audits.snapshot_inventory(_raw(spark, tables_dir))


def snapshot_page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared and landed articles of each snapshot, to spot truncated runs."""
    return audits.snapshot_page_totals(_raw(spark, tables_dir))


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON field the feed has sent, by path and type, with its first and last day."""
    return json_fields.field_profile(_raw(spark, tables_dir))


def duplicate_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines landed more than once in one run partition."""
    return audits.duplicate_raw_lines(_raw(spark, tables_dir))


def raw_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without raw data inside each category's landed range."""
    return audits.raw_coverage_gaps(_raw(spark, tables_dir))


def orphan_raw_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw days landed after the category's raw cursor."""
    return audits.orphan_raw_days(_raw(spark, tables_dir), _cursor_log(spark, tables_dir))


# Cursors ---------------------------------------------------------------------


def read_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective cursor per layer and category."""
    return progress.effective_cursors(_cursor_log(spark, tables_dir))


def read_cursor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates parsed from plain-text cursor files."""
    return progress.parse_cursor_files(read_table(spark, tables_dir, "cursor_files"))


def stale_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each category's trusted load can be skipped."""
    return progress.stale_categories(_cursor_log(spark, tables_dir))


def pending_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion days each category still has to load."""
    return progress.pending_days(_cursor_log(spark, tables_dir), _raw(spark, tables_dir))


def partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw day folder names of cursor dates."""
    return progress.partition_keys(_cursor_log(spark, tables_dir))


def cursor_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor appends that repeat, move back, or claim too much."""
    return progress.cursor_anomalies(_cursor_log(spark, tables_dir))


def append_cursors(
    spark: SparkSession, tables_dir: str, written_at: dt.datetime = DEFAULT_WRITTEN_AT
) -> DataFrame:
    """Append raw cursors for landed days; effective cursors afterwards."""
    lake = lake_plans.stage_tables(spark, tables_dir, "cursors", raw=False, trusted=False)
    before = progress.effective_cursors(read_cursor_log(spark, lake.state)).select(
        "layer", "category", F.col("cursor_date").alias("before")
    ).collect()
    append_cursor_rows(progress.raw_cursor_appends(_raw(spark, tables_dir), written_at), lake.state)
    prior = spark.createDataFrame(before, "layer string, category string, before date")
    after = progress.effective_cursors(read_cursor_log(spark, lake.state))
    return after.join(prior, ["layer", "category"], "left").select(
        "layer",
        "category",
        "cursor_date",
        F.coalesce(
            F.col("before").isNull() | (F.col("cursor_date") > F.col("before")), F.lit(False)
        ).alias("moved"),
    )


# Responses -------------------------------------------------------------------


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted or failed, with reason, per recorded attempt."""
    return responses.classify_responses(_responses(spark, tables_dir))


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared total, article count and status of each body."""
    return responses.parse_payloads(_responses(spark, tables_dir))


def wrap_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted payloads with their run's ingestion stamp."""
    return responses.wrap_envelopes(_responses(spark, tables_dir))


def serialize_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted payloads rendered as one envelope line each."""
    return responses.serialize_envelopes(_responses(spark, tables_dir))


def snapshot_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run id and folder names per run clock and category."""
    return responses.snapshot_paths(_responses(spark, tables_dir))


def ingestion_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope stamp text of each run clock."""
    return responses.ingestion_stamps(_responses(spark, tables_dir))


def retry_failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final outcome per request after one retry."""
    return responses.retry_failed_fetches(_responses(spark, tables_dir))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and category: pages, successes, attempts, articles, failures."""
    return responses.run_report(_responses(spark, tables_dir))


def fetch_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts per run and category by outcome."""
    return responses.fetch_failure_summary(_responses(spark, tables_dir))


def ingest_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land recorded responses in a new raw layer and move raw cursors.

    Requests that never succeeded are reported in the raised error's message
    and logged; the landed rows are returned either way.
    """
    lake = lake_plans.new_lake(spark, "ingest")
    try:
        return ingest_responses(spark, _responses(spark, tables_dir), lake, DEFAULT_WRITTEN_AT)
    except IngestFailed as failure:
        _LOG.warning("%s", failure)
        return failure.landed


def run_daily_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every recorded fetch run end to end on an empty lake."""
    lake = lake_plans.new_lake(spark, "feed")
    for report in replay_feed(spark, lake, _responses(spark, tables_dir)):
        _LOG.info("%s", report)
    return read_trusted(spark, lake.trusted)


# Trusted analytics -----------------------------------------------------------


def article_sighting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.article_sighting_history(_trusted(spark, tables_dir))


def latest_article_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_article_versions(_trusted(spark, tables_dir))


def url_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles listed under several URL variants, by canonical URL."""
    return analytics.url_variants(_trusted(spark, tables_dir))


def cross_listed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cross_listed_articles(_trusted(spark, tables_dir))


def title_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.title_revisions(_trusted(spark, tables_dir))


def source_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.source_daily_counts(_trusted(spark, tables_dir))


def top_sources_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_sources_per_category(_trusted(spark, tables_dir), k)


def outlet_share_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.outlet_share_per_day(_trusted(spark, tables_dir))


def distinct_articles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distinct_articles_per_day(_trusted(spark, tables_dir))


def approx_distinct_articles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_articles_per_day(_trusted(spark, tables_dir))


def publication_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.publication_lag_quantiles(_trusted(spark, tables_dir))


def late_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.late_sightings(_trusted(spark, tables_dir))


def future_dated_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.future_dated_articles(_trusted(spark, tables_dir))


def publication_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.publication_partitions(_trusted(spark, tables_dir))


def trusted_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.trusted_partition_profile(_trusted(spark, tables_dir))


def validate_trusted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with wrong partition keys; also writes a count report."""
    problems = audits.validate_trusted_keys(_trusted(spark, tables_dir))
    lake = lake_plans.new_lake(spark, "validation")
    audits.key_problem_counts(problems).write.parquet(f"{lake.root}/report")
    return problems


def reconcile_raw_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.reconcile_raw_trusted(_raw(spark, tables_dir), _trusted(spark, tables_dir))


def headline_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines that entered, stayed and dropped out from snapshot to snapshot."""
    return headlines.headline_turnover(_trusted(spark, tables_dir))


def trending_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Headline terms that rise most over the week before."""
    return headlines.trending_terms(_trusted(spark, tables_dir), k)


def group_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's story across outlets and categories, and which article had it first."""
    return stories.group_stories(_trusted(spark, tables_dir))


def suggest_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A topical category for each article that only the general feed lists."""
    return suggest(_trusted(spark, tables_dir))


def article_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wording of each article and how long it held."""
    return headlines.article_versions(_trusted(spark, tables_dir))


def refine_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the refined layer: one typed row per article."""
    lake = lake_plans.stage_tables(spark, tables_dir, "refine", raw=False, cursors=False)
    refresh_articles(spark, lake)
    return read_refined(spark, lake)


# Trusted writes ----------------------------------------------------------------


def load_trusted(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Load pending raw days into the trusted layer, then move cursors."""
    lake = lake_plans.stage_tables(spark, tables_dir, "load")
    load_plans.load_incremental(spark, lake, run_ts)
    return read_trusted(spark, lake.trusted)


def catch_up_trusted(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Load one pending day per category per round until none is left."""
    lake = lake_plans.stage_tables(spark, tables_dir, "catch-up")
    load_plans.catch_up(spark, lake, run_ts)
    return read_trusted(spark, lake.trusted)


def reload_trusted_range(
    spark: SparkSession,
    tables_dir: str,
    since: dt.date = dt.date(2024, 3, 1),
    until: dt.date = dt.date(2024, 3, 31),
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Rebuild the snapshots of a range of run days from raw."""
    lake = lake_plans.stage_tables(spark, tables_dir, "reload", cursors=False)
    load_plans.reload_range(spark, lake, since, until, run_ts)
    return read_trusted(spark, lake.trusted)


def erase_outlet(
    spark: SparkSession,
    tables_dir: str,
    source_id: str = "central-wire",
    source_name: str = "Central Wire",
    since: dt.date = dt.date(2024, 3, 1),
    until: dt.date = dt.date(2024, 3, 31),
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Erase an outlet, then rebuild a range of run days to show that it stays away."""
    lake = lake_plans.stage_tables(spark, tables_dir, "erase", cursors=False)
    erase.erase_outlet(spark, lake, source_id, source_name)
    load_plans.reload_range(spark, lake, since, until, run_ts)
    return read_trusted(spark, lake.trusted)


def merge_trusted_batch(
    spark: SparkSession,
    tables_dir: str,
    since: dt.date = dt.date(2024, 3, 1),
    until: dt.date = dt.date(2024, 3, 10),
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Upsert the rows of a range of run days by snapshot."""
    lake = lake_plans.stage_tables(spark, tables_dir, "merge", raw=False, cursors=False)
    batch = envelopes.flatten_envelopes(
        run_days_between(_raw(spark, tables_dir), since, until), run_ts
    )
    lake_plans.merge_by_snapshot(
        spark, batch, lake.trusted, lake.staging("merge"), index_root=lake.snapshot_index
    )
    return read_trusted(spark, lake.trusted)


def replace_trusted_partitions(
    spark: SparkSession,
    tables_dir: str,
    since: dt.date = dt.date(2024, 3, 1),
    until: dt.date = dt.date(2024, 3, 10),
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Write a batch replacing whole publication partitions it touches."""
    lake = lake_plans.stage_tables(spark, tables_dir, "replace", raw=False, cursors=False)
    batch = envelopes.flatten_envelopes(
        run_days_between(_raw(spark, tables_dir), since, until), run_ts
    )
    staged = lake_plans.stage(spark, batch, lake.staging("batch"))
    lake_plans.replace_partitions(spark, staged, lake.trusted, lake.snapshot_index)
    return read_trusted(spark, lake.trusted)


def repair_trusted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move rows to the partitions their publication time calls for."""
    lake = lake_plans.stage_tables(spark, tables_dir, "repair", raw=False, cursors=False)
    lake_plans.rekey_partitions(spark, lake.trusted, lake.snapshot_index)
    return read_trusted(spark, lake.trusted)


def load_trusted_stream(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Load every landed raw file through a restartable stream."""
    lake = lake_plans.stage_tables(spark, tables_dir, "stream", cursors=False)
    load_stream(spark, lake, run_ts, max_files_per_trigger)
    return read_trusted(spark, lake.trusted)
