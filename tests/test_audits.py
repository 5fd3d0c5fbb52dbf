"""Broker and index audits against their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest
from conftest import assert_same_rows

from visitflow.plans import index

TABLES = ("broker_messages", "consumer_offsets", "visit_index", "sites", "index_mappings", "export_files")


def duck_rows(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, row)) for row in rel.fetchall()]


def test_offset_gaps_finds_planted_holes(spark):
    rows = [("t", 0, o) for o in (5, 6, 7, 10, 11, 2_000_000)] + [("t", 1, 3), ("t", 1, 3)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    from visitflow.operators.audit import offset_gaps, offset_ranges

    assert_same_rows(offset_gaps(df, bucket_bits=2), [("t", 0, 8, 10), ("t", 0, 12, 2_000_000)])
    assert_same_rows(offset_ranges(df), [("t", 0, 5, 2_000_001, 6), ("t", 1, 3, 4, 1)])


def test_repeated_keys_and_rows(spark):
    from visitflow.operators.audit import repeated_keys, rows_with_repeated_key

    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, ""), (5, "")], "id long, visitId string")
    assert_same_rows(repeated_keys(df), [("a", 2)])
    assert_same_rows(rows_with_repeated_key(df), [(1, "a"), (2, "a")], ["id", "visitId"])
