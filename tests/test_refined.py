"""The refined layer after a refresh equals one built anew."""

from pyspark.sql import functions as F

from headline_lake.operators.envelopes import flatten_envelopes
from headline_lake.plans import refine
from headline_lake.plans.lake import merge_by_snapshot, new_lake
from headline_lake.sources.raw import raw_lines
from headline_lake.sources.tables import read_table
from headline_lake.sources.trusted import read_trusted
from tests.compare import rows_key


def test_refresh_equals_rebuild(spark, data_root):
    lake = new_lake(spark, "refined")
    lines = raw_lines(read_table(spark, f"{data_root}/odd", "raw_envelopes")).where(F.col("category") == "health")
    for until in ("03", "05"):
        batch = flatten_envelopes(lines.where(F.col("d") <= until))
        merge_by_snapshot(spark, batch, lake.trusted, lake.staging("first"), index_root=lake.snapshot_index)
        assert refine.refresh_articles(spark, lake) > 0
    # A snapshot whose articles are gone leaves the refined layer too.
    stamps = batch.select("category", "ingestion_timestamp").distinct().orderBy("ingestion_timestamp").limit(1)
    merge_by_snapshot(spark, batch.limit(0), lake.trusted, lake.staging("gone"), stamps, lake.snapshot_index)
    assert refine.refresh_articles(spark, lake) > 0
    assert refine.refresh_articles(spark, lake) == 0
    rebuilt = refine.merge_parts(refine.article_parts(read_trusted(spark, lake.trusted)))
    found = rows_key(map(tuple, refine.read_refined(spark, lake).collect()))
    assert found and found == rows_key(map(tuple, rebuilt.collect()))
