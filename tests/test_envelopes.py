"""Envelope parsing on hand-written lines: unknown fields, null elements,
bad dates, cut lines and non-object JSON."""

import datetime as dt

from pyspark.sql import functions as F

from headline_lake.operators.envelopes import (
    explode_articles,
    flatten_envelopes,
    quarantine_reasons,
    read_envelopes,
)
from headline_lake.schemas import TRUSTED_COLUMNS

RUN_TS = dt.datetime(2024, 2, 6, 6, 0, tzinfo=dt.timezone.utc)

# Lines made up for the test.
LINES = [
    '{"metadata":{"ingestion_timestamp":"2024-02-01 09:10:00.123456+00:00"},"data":{"totalResults":40,"extra":true,"articles":[{"source":{"id":"s1","name":"One"},"author":"A","title":"A\\u00e7\\u00e3o","description":"x","url":"https://one.example.com/1","publishedAt":"2024-01-31T23:59:59Z","extra":"dropped"},{"source":{"id":null,"name":"Two"},"title":"Offset","publishedAt":"2024-01-31T23:30:00-03:00"}]}}',
    '{"metadata":{"ingestion_timestamp":"2024-02-01 15:00:00+00:00"},"data":{"totalResults":2,"articles":[{"title":"Late","publishedAt":"2024-01-05T00:00:00Z"},{"title":"Late","publishedAt":"2024-01-05T00:00:00Z"}]}}',
    '{"metadata":{"ingestion_timestamp":"2024-02-02 09:10:00+00:00"},"data":{"articles":[{"title":"Bad","publishedAt":"not-a-date"},{"title":"Time only","publishedAt":"10:30:00"},null]}}',
    '{"metadata":{"ingestion_timestamp":"2024-02-04 09:10:00+00:00"},"data":{"totalResults":0,"articles":[]}}',
    '{"metadata":{"ingestion_timestamp":"2024-02-05 09:10:00+00:00"},"data":{}}',
    '{"metadata":{"ingestion_timestamp":',
    '{"metadata":{"ingestion_timestamp":5},"data":{"articles":[{"title":"numeric stamp"}]}}',
    '{"metadata":{"ingestion_timestamp":"2024-02-05 09:10:00+00:00"},"data":{"articles":[{"title":"t"}]}} trailing',
    '[{"metadata":{"ingestion_timestamp":"2024-02-05 09:10:00+00:00"}}]',
    "   ",
    "",
]


def _lines(spark):
    return spark.createDataFrame(
        [("business", "2024-02", f"{i:02d}", f"run{i}", v) for i, v in enumerate(LINES)],
        "category string, y string, d string, run string, value string",
    )


def test_flatten_rows_and_keys(spark):
    rows = flatten_envelopes(_lines(spark), RUN_TS).collect()
    assert len(rows) == 7
    assert [tuple(r.asDict()) for r in rows[:1]] == [TRUSTED_COLUMNS]
    keys = sorted((r.title or "", r.y, r.d) for r in rows)
    assert keys == sorted(
        [
            ("Ação", "2024-01", "31"),
            ("Offset", "2024-02", "01"),
            ("Late", "2024-01", "05"),
            ("Late", "2024-01", "05"),
            ("Bad", None, None),
            ("Time only", None, None),
            ("", None, None),
        ]
    )
    assert all(r.trusted_timestamp == RUN_TS.replace(tzinfo=None) for r in rows)


def test_explode_keeps_null_elements_and_positions(spark):
    rows = explode_articles(_lines(spark)).collect()
    null_rows = [r for r in rows if r.is_null]
    assert len(null_rows) == 1 and null_rows[0].position == 2
    assert sorted(r.position for r in rows if r.run == "run0") == [0, 1]
    numeric = [r for r in rows if r.title == "numeric stamp"]
    assert numeric and numeric[0].ingestion_timestamp is None


def test_read_flags_broken_lines(spark):
    rows = {r.run: r for r in read_envelopes(_lines(spark)).collect()}
    assert "run9" not in rows and "run10" not in rows
    assert rows["run5"].broken and rows["run7"].broken and rows["run8"].broken
    assert rows["run5"].article_count is None
    assert rows["run0"].total_results == 40 and rows["run0"].article_count == 2
    assert rows["run2"].has_null_element is True and rows["run3"].has_null_element is False
    assert rows["run4"].article_count is None


def test_quarantine_reasons(spark):
    got = sorted((r.run, r.reason) for r in quarantine_reasons(_lines(spark)).collect())
    assert got == [
        ("run5", "unparseable"),
        ("run6", "no_ingestion_timestamp"),
        ("run7", "unparseable"),
        ("run8", "unparseable"),
    ]


def test_read_raw_reads_only_chosen_days(spark, data_root):
    import duckdb

    from headline_lake.plans.queries import read_raw

    tables_dir = f"{data_root}/sf0.01"
    first = duckdb.sql(
        f"SELECT category, y, d FROM read_parquet('{tables_dir}/raw_envelopes.parquet') "
        "ORDER BY category, y, d LIMIT 1"
    ).fetchall()[0]
    days = {first[0]: [f"{first[1]}-{first[2]}", "1999-01-01"], "no-such-category": ["2024-03-05"]}
    rows = read_raw(spark, tables_dir, days).collect()
    expected = duckdb.sql(
        f"SELECT count(*) FROM read_parquet('{tables_dir}/raw_envelopes.parquet') "
        f"WHERE category = '{first[0]}' AND y = '{first[1]}' AND d = '{first[2]}' "
        "AND NOT regexp_full_match(value, '\\s*')"
    ).fetchall()[0][0]
    assert len(rows) == expected
    assert {(r.category, r.y, r.d) for r in rows} == {first}


def test_only_json_nulls_count_as_null_elements(spark):
    # A line made up for the test.
    line = '{"metadata":{"ingestion_timestamp":"x"},"data":{"articles":["str",5,null,{},{"title":"t"}]}}'
    lines = _lines(spark).limit(1).withColumn("value", F.lit(line))
    found = explode_articles(lines).orderBy("position").collect()
    assert [r.is_null for r in found] == [False, False, True, False, False]
    assert [r.title for r in found] == [None, None, None, None, "t"]
    assert read_envelopes(lines).first().has_null_element
