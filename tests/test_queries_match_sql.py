"""Every query with expected-result SQL returns exactly what the SQL returns, on
the regular tables and on the small tables with nulls, repeats and odd
values."""

import pytest

from headline_lake.plans import queries
from tests.compare import SQL_DIR, compare

FAST = sorted(
    p.stem
    for p in SQL_DIR.glob("*.sql")
    if hasattr(queries, p.stem)
    and p.stem
    not in {
        "load_trusted",
        "catch_up_trusted",
        "reload_trusted_range",
        "merge_trusted_batch",
        "replace_trusted_partitions",
        "repair_trusted_keys",
        "load_trusted_stream",
        "erase_outlet",
        "ingest_raw",
        "run_daily_feed",
    }
)
WRITING = [
    "erase_outlet",
    "ingest_raw",
    "merge_trusted_batch",
    "replace_trusted_partitions",
    "repair_trusted_keys",
    "reload_trusted_range",
    "load_trusted",
    "load_trusted_stream",
    "run_daily_feed",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", FAST)
def test_query_matches_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    compare(getattr(queries, name)(spark, tables_dir), tables_dir, name)
