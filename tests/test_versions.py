"""Versioned tables: several writers, repeated loads, merges by key and compaction."""

from __future__ import annotations

import pytest

from visitflow.plans.exports import export_visits
from visitflow.plans.index import parallel_index_load, visit_index, visit_index_load
from visitflow.plans.inputs import visit_rows
from visitflow.schemas import VISIT_COLUMNS


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), "k string, v int, t int")


def test_both_index_loads_are_kept(spark, sf, scratch):
    found = parallel_index_load(spark, sf, target=scratch)
    parts = [visit_index(spark, sf), visit_rows(spark, sf), export_visits(spark, sf)]
    want = parts[0].select(*VISIT_COLUMNS)
    for part in parts[1:]:
        want = want.unionByName(part.select(*VISIT_COLUMNS))
    assert found.count() == want.count()
    assert found.exceptAll(want).count() == 0
    assert parallel_index_load(spark, sf, target=scratch).count() == want.count()


def test_a_named_index_load_counts_once(spark, sf, scratch):
    counts = [visit_index_load(spark, sf, target=scratch, load="march").count() for _ in range(2)]
    assert counts[0] == counts[1] == visit_index(spark, sf).count() + visit_rows(spark, sf).count()
