"""Physical plan shape: flattening streams through the scan, and readers
touch only the folders they need."""

from pyspark.sql import functions as F

from headline_lake.operators.envelopes import flatten_envelopes
from headline_lake.plans.lake import new_lake
from headline_lake.sources.raw import raw_lines, read_raw_root, write_raw
from headline_lake.sources.tables import read_table
from headline_lake.sources.trusted import partition_filter, read_trusted, write_trusted


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_has_no_shuffle_and_no_python(spark, data_root):
    lines = raw_lines(read_table(spark, f"{data_root}/sf0.01", "raw_envelopes"))
    plan = _plan(flatten_envelopes(lines))
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "Generate" in plan


def test_raw_reader_lists_only_chosen_days(spark, data_root):
    lake = new_lake(spark, "plan-raw")
    lines = raw_lines(read_table(spark, f"{data_root}/sf0.01", "raw_envelopes"))
    write_raw(lines, lake.raw)
    first = lines.orderBy("category", "y", "d").first()
    day = f"{first.y}-{first.d}"
    chosen = read_raw_root(spark, lake.raw, {first.category: [day], "science": ["1999-01-01"]})
    files = chosen.inputFiles()
    folder = f"category={first.category}/y={first.y}/d={first.d}/"
    assert files and all(folder in f for f in files)
    expected = lines.where(
        (F.col("category") == first.category) & (F.col("y") == first.y) & (F.col("d") == first.d)
    ).count()
    assert chosen.count() == expected


def test_trusted_partition_filter_prunes(spark, data_root):
    lake = new_lake(spark, "plan-trusted")
    write_trusted(read_table(spark, f"{data_root}/sf0.01", "trusted_articles"), lake.trusted, "all")
    df = read_trusted(spark, lake.trusted).where(
        partition_filter([("sports", "2024-02", "10"), ("health", None, None)])
    )
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    rows = df.select("category", "y", "d").distinct().collect()
    assert {tuple(r) for r in rows} <= {("sports", "2024-02", "10"), ("health", None, None)}
