"""A write that stops midway leaves the old table or, once finished, the new one."""

import pytest

from headline_lake.plans import lake as lake_plans
from headline_lake.plans import swap
from headline_lake.schemas import TRUSTED_SCHEMA
from headline_lake.sources.store import Store
from headline_lake.sources.trusted import read_trusted


def rows(spark, *items):
    """Made-up rows of ``(stamp, title, category, day)``."""
    data = [
        (None, None, None, title, None, None, None, stamp, category, None, day and "2024-03", day)
        for stamp, title, category, day in items
    ]
    return spark.createDataFrame(data, TRUSTED_SCHEMA)


def table(spark, lake):
    return sorted(
        (r.ingestion_timestamp, r.title, r.category, r.d or "") for r in read_trusted(spark, lake.trusted).collect()
    )


@pytest.fixture
def lake(spark):
    lake = lake_plans.new_lake(spark, "swap")
    old = [("s1", f"old {day}", "a/b=c %", day) for day in ("01", "02", "03", None)]
    old += [("s2", "kept", "a/b=c %", "02"), ("s2", "kept", "a/b=c %", None), ("s1", "other", "x", "01")]
    swap.swap_partitions(spark, rows(spark, *old), lake.trusted, set())
    return lake


def write(spark, lake, name):
    batch = rows(spark, *[("s1", f"new {day}", "a/b=c %", day) for day in ("02", "04", None)])
    return lake_plans.merge_by_snapshot(spark, batch, lake.trusted, lake.staging(name))


@pytest.mark.parametrize("moves", [0, 1, 2, 4, 6, 99])
def test_stopped_write_is_finished_or_never_happened(spark, lake, monkeypatch, moves):
    before = table(spark, lake)
    move, done = Store.move, []

    def stopping(self, source, target):
        if len(done) >= moves:
            raise InterruptedError
        done.append(target)
        move(self, source, target)

    monkeypatch.setattr(Store, "move", stopping)
    if moves < 99:
        with pytest.raises(InterruptedError):
            write(spark, lake, "stopped")
        if moves > 1:
            with pytest.raises(InterruptedError):  # the recovery stops too
                swap.finish_swaps(spark, lake.trusted)
    monkeypatch.setattr(Store, "move", move)
    new = [("s1", f"new {day}", "a/b=c %", day or "") for day in ("02", "04", None)]
    new = sorted(new + [row for row in before if row[0] == "s2" or row[2] == "x"])
    finished = swap.finish_swaps(spark, lake.trusted)
    assert table(spark, lake) == (new if 0 < moves < 99 else before)
    assert finished == (0 < moves < 99) and swap.finish_swaps(spark, lake.trusted) == 0
    report = write(spark, lake, "again")
    assert table(spark, lake) == new
    assert report["partitions_written"] == 3 and report["partitions_emptied"] == (0 if finished else 2)
    assert not [name for name in Store(spark, lake.trusted).names(lake.trusted) if name[0] in "._"]


def test_merge_leaves_files_without_replaced_rows(spark, lake):
    def files(day):
        return set(lake_plans.partition_files(spark, lake.trusted).get(("a/b=c %", "2024-03", day), []))

    before, first, second = table(spark, lake), files("01"), files("02")
    batch = rows(spark, ("s3", "new", "a/b=c %", "01"), ("s3", "new", "a/b=c %", "05"))
    for name in ("once", "again"):
        lake_plans.merge_by_snapshot(spark, batch, lake.trusted, lake.staging(name))
        assert table(spark, lake) == sorted(before + [("s3", "new", "a/b=c %", "01"), ("s3", "new", "a/b=c %", "05")])
        assert files("02") == second and len(files("05")) == 1
        assert name == "again" or first < files("01")


def test_rows_that_stay_are_not_dealt_out_again(spark, lake, monkeypatch):
    """Only the batch is shuffled, so a merge costs less where much stays."""
    swapped = []

    def swap_partitions(session, kept, *args, **settings):
        swapped.append((kept._jdf.queryExecution().optimizedPlan().toString(), settings.get("rebalance", True)))
        return swap.swap_partitions(session, kept, *args, **settings)

    monkeypatch.setattr(lake_plans, "swap_partitions", swap_partitions)
    write(spark, lake, "batch")
    (plan, rebalance), = swapped
    assert not rebalance and plan.startswith("Union") and plan.count("RebalancePartitions") == 1
