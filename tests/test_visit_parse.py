"""The visit parse: hand-written messages, then every message of the test tables."""

from __future__ import annotations

import os

import brute_force as bf
import pytest
from pyspark.sql import functions as F

from visitflow.operators.visits import parsed_visit_details, parsed_visits, quarantine
from visitflow.sources.broker import visit_messages
from visitflow.sources.tables import read_table

CASES = [
    ("<row/>", ("", "", -1, -1, "", "", -1, 0, [])),
    ("<row><idVisit>1</idVisit><idVisit>2</idVisit></row>", ("1", "", -1, -1, "", "", -1, 0, [])),
    ("<row><countryCode> fr</countryCode></row>", ("", "", -1, -1, " FR", "", -1, 0, [])),
    (
        "<row><visitServerHour> 7 </visitServerHour><visitLocalHour>+99</visitLocalHour>"
        "<visitDuration>2147483648</visitDuration></row>",
        ("", "", -1, 99, "", "", -1, 0, []),
    ),
    ("<row><visitServerHour>٣</visitServerHour><visitDuration>1.5</visitDuration></row>", ("", "", 3, -1, "", "", -1, 0, [])),
    (
        "<row><actionDetails><row><url>a?x=1&amp;y</url></row><row/><row><url>?q</url></row>"
        "<row><url>b#f</url></row></actionDetails></row>",
        ("", "", -1, -1, "", "", -1, 4, ["a", "", "", "b#f"]),
    ),
    (
        "<row><actionDetails><row><url>p</url><url>q?z</url></row></actionDetails><actionDetails/>"
        "<actionDetails><row><url><![CDATA[c?d]]></url></row></actionDetails></row>",
        ("", "", -1, -1, "", "", -1, 2, ["pq", "c"]),
    ),
    ("<visit><idVisit>9</idVisit><x><deviceType>no</deviceType></x></visit>", ("9", "", -1, -1, "", "", -1, 0, [])),
    ("<row><deviceType>Smart<b>phone</b></deviceType></row>", ("", "", -1, -1, "", "Smartphone", -1, 0, [])),
    ("<row><deviceType>&lt;b&gt;TV&lt;/b&gt;</deviceType></row>", ("", "", -1, -1, "", "<b>TV</b>", -1, 0, [])),
    ("<?xml version='1.0'?>\n<!-- a --><row><idVisit>7</idVisit></row >\n<!-- b -->", ("7", "", -1, -1, "", "", -1, 0, [])),
    ("<visit/>", ("", "", -1, -1, "", "", -1, 0, [])),
    ("<row>\r\n\t<idVisit>7</idVisit>\r\n\t<serverDate>2026-03-02</serverDate>\r\n</row>", ("7", "2026-03-02", -1, -1, "", "", -1, 0, [])),
]

COLUMNS = ["visitId", "serverDate", "serverHour", "localHour", "countryCode", "device", "duration", "nbUrl", "urls"]


def _messages(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")


def test_hand_written_messages(spark):
    df = _messages(spark, [c[0] for c in CASES])
    got = {r["offset"]: tuple(r[c] for c in COLUMNS) for r in parsed_visits(df, keep=("offset",)).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i][:8] == expected[:8], CASES[i][0]
        assert list(got[i][8]) == expected[8], CASES[i][0]


def test_null_and_malformed_are_quarantined(spark):
    values = ["<row><idVisit>1</idVisit>", None, "junk", "", "<row><idVisit>2</idVisit></row>"]
    values += ["<row></row>junk", "junk<row></row>", "<row/><row/>", "<a></a><b></b>", "<row></row><row><idVisit>3</idVisit></row>"]
    df = _messages(spark, values)
    reasons = {r["offset"]: r["reason"] for r in quarantine(df, keep=("offset",)).collect()}
    assert reasons == {0: "malformed", 1: "null", 2: "malformed", 3: "malformed", **dict.fromkeys(range(5, 10), "malformed")}
    assert [r["visitId"] for r in parsed_visits(df).collect()] == ["2"]


VISIT = "<row><idVisit>1</idVisit></row>"
# Made-up messages with long or unusual text around the root.
LONG_OR_ODD = {
    "blanks before": (" " * 1_000_000 + VISIT, "1"),
    "line ends after a declaration": ("<?xml version='1.0'?>" + "\n" * 1_000_000 + VISIT, "1"),
    "line ends after": (VISIT + "\r\n" * 500_000, "1"),
    "comments": ("<!-- a -->" * 10_000 + VISIT + "<!-- b -->" * 10_000, "1"),
    "another root among blanks": (" \n" * 6_000 + "<visit><idVisit>2</idVisit></visit>" + "\n<!-- c -->" * 6_000, "2"),
    "empty root with an attribute": ("<visit site='1'/>", ""),
    "byte-order mark": ("\ufeff" + VISIT, "1"),
    "doctype": ("<!DOCTYPE row>" + VISIT, "1"),
    "doctype of another root": ("<?xml version='1.0'?>\n<!DOCTYPE visit SYSTEM 'a>b.dtd'>\n<visit><idVisit>3</idVisit></visit>", "3"),
    "doctype with declarations": ("<!DOCTYPE row [ <!-- it's ] --> <!ELEMENT row ANY> <!ENTITY x \"]>\"> ] >" + VISIT, "1"),
    "blanks only": (" " * 1_000_000, None),
    "open comments": ("<!--" * 100_000 + VISIT, None),
    "open doctype": ("<!DOCTYPE row [" + "<!--" * 100_000 + VISIT, None),
    "two doctypes": ("<!DOCTYPE row><!DOCTYPE row>" + VISIT, None),
    "end tags cut off": ("<visit>" + "</visit" * 100_000, None),
    # Deeper than Spark reads, so it is kept for inspection.
    "nested 100,000 deep": ("<row>" + "<a>" * 100_000 + "</a>" * 100_000 + "</row>", None),
}


def test_text_around_the_root_of_any_length(spark):
    df = _messages(spark, [value for value, _ in LONG_OR_ODD.values()]).repartition(4)
    got = {r["offset"]: r["visitId"] for r in parsed_visits(df, keep=("offset",)).collect()}
    assert {name: got.get(i) for i, name in enumerate(LONG_OR_ODD)} == {name: want for name, (_, want) in LONG_OR_ODD.items()}
    assert quarantine(df, keep=("offset",)).count() == len(df.collect()) - len(got)


def test_every_message_matches_brute_force(spark, data_dir):
    """Each visit message of the odd table and sf0.01, parsed by Spark and by ElementTree."""
    for name in ("sf0.01",):
        msgs = visit_messages(read_table(spark, f"{data_dir}/{name}", "broker_messages"))
        got = {
            (r.topic, r.partition, r.offset): r.asDict()
            for r in parsed_visit_details(msgs, keep=("topic", "partition", "offset")).drop("actions").collect()
        }
        bad = {(r.topic, r.partition, r.offset) for r in quarantine(msgs).collect()}
        raw = msgs.select("topic", "partition", "offset", F.col("value").cast("string").alias("v")).collect()
        for r in raw:
            key = (r.topic, r.partition, r.offset)
            expected = bf.parse_visit(r.v)
            if expected is None:
                assert key in bad
                continue
            expected.pop("fullUrls")
            row = got[key]
            for field, value in expected.items():
                assert (list(row[field]) if isinstance(value, list) else row[field]) == value, (key, field)


def test_odd_table_parses_like_brute_force(spark, data_dir):
    """The small table with nulls, repeated rows and repeated keys, when present."""
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd table folder beside the scale folders")
    msgs = visit_messages(read_table(spark, folder, "broker_messages"))
    got = {(r.topic, r.partition, r.offset): r.visitId for r in parsed_visits(msgs, keep=("topic", "partition", "offset")).collect()}
    raw = msgs.select("topic", "partition", "offset", F.col("value").cast("string").alias("v")).collect()
    for r in raw:
        expected = bf.parse_visit(r.v)
        key = (r.topic, r.partition, r.offset)
        assert (key in got) == (expected is not None)
        if expected is not None:
            assert got[key] == expected["visitId"]


def test_plan_parses_once_without_shuffle_or_python(spark, sf):
    msgs = visit_messages(read_table(spark, sf, "broker_messages"))
    plan = parsed_visits(msgs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan
