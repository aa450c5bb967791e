"""Approximate distinct counts and quantiles stay within their stated error,
checked against exact computations over the same rows."""

import math

from pyspark.sql import functions as F

from headline_lake.functions.timefmt import ingestion_instant, publication_instant
from headline_lake.operators.analytics import (
    approx_distinct_articles_per_day,
    distinct_articles_per_day,
    publication_lag_quantiles,
)
from headline_lake.sources.tables import read_table


def test_approx_distinct_within_error(spark, data_root):
    trusted = read_table(spark, f"{data_root}/sf0.1", "trusted_articles")
    exact = {
        (r.category, r.published_date): r.distinct_urls
        for r in distinct_articles_per_day(trusted).collect()
    }
    approx = approx_distinct_articles_per_day(trusted).collect()
    assert len(approx) == len(exact)
    within5 = 0
    for row in approx:
        e = exact[(row.category, row.published_date)]
        if e <= 100:
            assert abs(row.approx_distinct_urls - e) <= 3
        assert abs(row.approx_distinct_urls - e) <= 0.15 * max(e, 1)
        within5 += abs(row.approx_distinct_urls - e) <= 0.05 * max(e, 1)
    assert within5 >= 0.95 * len(approx)


def test_lag_quantiles_are_actual_values_near_rank(spark, data_root):
    trusted = read_table(spark, f"{data_root}/sf0.01", "trusted_articles")
    lag = (
        F.unix_micros(ingestion_instant(F.col("ingestion_timestamp")))
        - F.unix_micros(publication_instant(F.col("publishedAt")))
    ) / F.lit(3_600_000_000.0)
    lags = {}
    for r in trusted.select("category", lag.alias("h")).where("h IS NOT NULL").collect():
        lags.setdefault(r.category, []).append(r.h)
    for row in publication_lag_quantiles(trusted).collect():
        values = sorted(lags[row.category])
        n = len(values)
        assert row.rows == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks, (row.category, q)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
