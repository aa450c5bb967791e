"""Replays, crashes, catch-up and stream restarts leave the trusted layer as
one clean load would."""

from pyspark.sql import functions as F

from headline_lake.operators.envelopes import flatten_envelopes
from headline_lake.plans import lake as lake_plans
from headline_lake.plans import load as load_plans
from headline_lake.plans import queries
from headline_lake.schemas import DEFAULT_RUN_TS
from headline_lake.sources.raw import raw_lines
from headline_lake.sources.tables import read_table
from headline_lake.sources.trusted import read_trusted
from tests.compare import compare, rows_key


def _table(df):
    return rows_key(tuple(r) for r in df.collect())


def test_merge_replay_changes_nothing(spark, data_root):
    tables_dir = f"{data_root}/odd"
    lake = lake_plans.stage_tables(spark, tables_dir, "replay", raw=False, cursors=False)
    lines = raw_lines(read_table(spark, tables_dir, "raw_envelopes"))
    batch = flatten_envelopes(lines.where(F.col("d") <= "10"))
    lake_plans.merge_by_snapshot(spark, batch, lake.trusted, lake.staging("a"))
    first = _table(read_trusted(spark, lake.trusted))
    lake_plans.merge_by_snapshot(spark, batch, lake.trusted, lake.staging("b"))
    assert _table(read_trusted(spark, lake.trusted)) == first


def test_catch_up_equals_one_load(spark, data_root):
    tables_dir = f"{data_root}/odd"
    compare(queries.catch_up_trusted(spark, tables_dir), tables_dir, "catch_up_trusted")


def test_catch_up_stopped_and_resumed(spark, data_root):
    tables_dir = f"{data_root}/odd"
    lake = lake_plans.stage_tables(spark, tables_dir, "catch-up-resume")
    first = load_plans.catch_up(spark, lake, DEFAULT_RUN_TS, max_rounds=3)
    assert len(first) == 3
    rest = load_plans.catch_up(spark, lake, DEFAULT_RUN_TS)
    assert rest and rest[0]["round"] == 1
    assert load_plans.pending_plan(spark, lake) == {}
    compare(read_trusted(spark, lake.trusted), tables_dir, "catch_up_trusted")
