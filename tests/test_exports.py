"""Export framing: hand-made files, then every file of the test tables."""

from __future__ import annotations

import brute_force as bf
from conftest import assert_same_rows

from visitflow.operators.exports import export_inventory, export_messages, frame_export
from visitflow.sources.export_folder import frame_lines
from visitflow.sources.tables import read_table

HEADER = '<?xml version="1.0" encoding="utf-8" ?>\n<result>\n'
RECORD_A = "\t<row>\n\t\t<idVisit>101</idVisit>\n\t\t<serverDate>2024-01-05</serverDate>\n\t</row>\n"
RECORD_B = "\t<row>\n\t\t<serverDate>2024-01-06</serverDate>\n\t\t<idVisit>102</idVisit>\n\t</row>\n"

FILES = {
    "plain.xml": HEADER + RECORD_A + RECORD_B + "</result>\n",
    "crlf.xml": (HEADER + RECORD_A + RECORD_B + "</result>").replace("\n", "\r\n"),
    "bom.xml": "﻿" + HEADER + RECORD_A + "</result>",
    "empty-page.xml": HEADER + "</result>\n",
    "empty.xml": "",
    "spaces.xml": HEADER + RECORD_A.replace("\t", "    ") + "</result>\n",
    # A file cut off in the middle of its second record.
    "cut.xml": HEADER + RECORD_A + "\t<row>\n\t\t<idVisit>10",
    "blank-lines.xml": HEADER + RECORD_A.replace("\t</row>", "\n\t</row>") + "</result>\n",
}


def _files(spark):
    rows = [(path, content, len(content.encode("utf-8"))) for path, content in FILES.items()]
    return spark.createDataFrame(rows, "path string, content string, length long")


def test_framing_matches_line_by_line_reading(spark):
    got = {r.path: (r.rejected, list(r.records)) for r in frame_export(_files(spark)).collect()}
    for path, content in FILES.items():
        assert got[path] == bf.frame_export(content), path


def test_keys_and_rejections(spark):
    messages = {(r.path, r.key) for r in export_messages(_files(spark)).collect()}
    assert ("plain.xml", "101") in messages and ("plain.xml", "102") in messages
    assert ("cut.xml", "") in messages
    assert not any(path == "spaces.xml" for path, _ in messages)
    inventory = {r.path: r for r in export_inventory(_files(spark).withColumnRenamed("length", "length")).collect()}
    assert inventory["spaces.xml"].status == "rejected"
    assert inventory["empty-page.xml"].status == "empty"
    assert inventory["cut.xml"].records == 2 and inventory["cut.xml"].bad == 1
    assert inventory["plain.xml"].firstDate == "2024-01-05" and inventory["plain.xml"].lastDate == "2024-01-06"
    assert all(r.bytesOk for r in inventory.values())


def test_table_files_match_line_by_line_reading(spark, sf):
    files = read_table(spark, sf, "export_files")
    got = {r.path: (r.rejected, list(r.records)) for r in frame_export(files).collect()}
    for r in files.select("path", "content").collect():
        assert got[r.path] == bf.frame_export(r.content), r.path


def test_folder_framing_across_small_splits(spark, scratch):
    """Files landed as text and read in 700-byte splits frame like whole files."""
    import os

    from visitflow.sources.export_folder import read_export_folder

    root = scratch.removeprefix("file:")
    big = HEADER + (RECORD_A + RECORD_B) * 40 + "</result>\n"
    files = {**FILES, "big.xml": big, "big-crlf.xml": big.replace("\n", "\r\n")}
    for name, content in files.items():
        os.makedirs(f"{root}/in", exist_ok=True)
        with open(f"{root}/in/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(content)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        records, rejected = read_export_folder(spark, f"{root}/in")
        got: dict[str, dict[int, str]] = {}
        for r in records.collect():
            got.setdefault(r.path, {})[r.record] = r.value
        rejected_paths = {r.path for r in rejected.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    for name, content in files.items():
        want_rejected, want = bf.frame_export(content)
        path = f"/{name}"
        assert (path in rejected_paths) == want_rejected, name
        assert [got.get(path, {})[k] for k in sorted(got.get(path, {}))] == want, name


def test_folder_framing_reads_lines_for_splits_and_records_only(spark):
    # Made-up lines of files in splits at 0 and 100: "/late" has a row before its first record, "/fine" after it.
    start = "\t<row>"
    rows = [
        ("/late", 0, 0, "\ttext"), ("/late", 100, 1, "\t\t<row/>"), ("/late", 100, 2, start),
        ("/fine", 0, 3, "\ttext"), ("/fine", 0, 4, start), ("/fine", 100, 5, "\t\t<row/>"), ("/fine", 100, 6, start), ("/fine", 100, 7, start),
        ("/none", 0, 8, ""), ("/none", 100, 9, "\t<row"), ("/bare", 0, 10, "\ttext"),
    ]
    lines = spark.createDataFrame(rows, "path string, block long, idx long, line string")
    records, rejected = frame_lines(lines)
    assert_same_rows(records, [("/fine", 1, "<row>\n\t<row/>"), ("/fine", 2, "<row>"), ("/fine", 3, "<row>")])
    assert_same_rows(rejected.select("path"), [("/late",), ("/none",)])
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (records, rejected)]
    assert [plan.count("LogicalRDD") for plan in plans] == [2, 1]


def test_inventory_counts_every_record(spark, sf):
    want = []
    for f in read_table(spark, sf, "export_files").collect():
        rejected, records = bf.frame_export(f.content)
        visits = [bf.parse_visit(text) for text in records]
        dates = [v["serverDate"] for v in visits if v and v["serverDate"] != ""]
        status = "rejected" if rejected else "ok" if records else "empty"
        size_right = f.length == len(f.content.encode())
        want.append((f.path, status, len(records), visits.count(None), min(dates, default=None), max(dates, default=None), size_right))
    assert_same_rows(export_inventory(read_table(spark, sf, "export_files")), want)
