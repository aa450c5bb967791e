"""Run a query and its DuckDB SQL over the same tables and compare the
results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "headline_lake" / "plans" / "sql"

TABLES = ("raw_envelopes", "trusted_articles", "responses", "cursor_log", "cursor_files")


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_key(rows):
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def duckdb_rows(tables_dir: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')"
        )
    sql = (SQL_DIR / f"{name}.sql").read_text()
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def compare(df, tables_dir: str, name: str):
    spark_rows = [tuple(r) for r in df.collect()]
    columns, sql_rows = duckdb_rows(tables_dir, name)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    left, right = rows_key(spark_rows), rows_key(sql_rows)
    if left != right:
        only_spark = [r for r in left if r not in right][:3]
        only_sql = [r for r in right if r not in left][:3]
        raise AssertionError(
            f"{name}: {len(left)} rows vs {len(right)}; only in Spark {only_spark}; "
            f"only in SQL {only_sql}"
        )
