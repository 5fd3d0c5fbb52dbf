"""The index, the archive and the gaps between exports and topics."""

from __future__ import annotations

import datetime as dt

import brute_force as bf
from conftest import assert_same_rows
from pyspark.sql import functions as F
from test_streams import DRAIN, T0, drops_of_visits, land, visit_xml

from visitflow.operators import exports as export_rules
from visitflow.operators import index as index_rules
from visitflow.operators.audit import group_start_positions
from visitflow.operators.mapping import parse_mapping
from visitflow.operators.visits import parse_raw, visit_records
from visitflow.plans import exports, index
from visitflow.sinks.writers import read_batches
from visitflow.sources.broker import read_topic_stream, visit_messages
from visitflow.sources.tables import read_table
from visitflow.streaming.__main__ import main as run_stream
from visitflow.streaming.common import StreamTargets
from visitflow.streaming.feeds import recorded_positions, start_group_consume, starting_offsets
from visitflow.streaming.ingest import read_archive, start_document_index, start_topic_archive

TOPICS = ["visit-log", "visit-log-backfill"]
MAPPING = '{"visit": {"properties": {"visitId": {"type": "string"}, "nbUrl": {"type": "integer"}}}}'


def stream(spark, landing):
    return read_topic_stream(spark, TOPICS, source_format="parquet", path=landing, options={"maxFilesPerTrigger": "1"})


def test_documents_stay_the_same_when_messages_are_read_again(spark, scratch):
    landing = land(spark, f"{scratch}/landing", drops_of_visits())
    for run in ("one", "two"):
        targets = StreamTargets(f"{scratch}/index", f"{scratch}/{run}", f"{scratch}/bad")
        start_document_index(stream(spark, landing), targets, parse_mapping(MAPPING), fmt="json", options=DRAIN).awaitTermination()
    got = spark.read.json(f"{scratch}/index").select("docId", "visitId", "nbUrl")
    want = [("visit-log/0/1", "v1", 1), ("visit-log/0/2", "v2", 1), ("visit-log-backfill/0/5", "v1", 2), ("visit-log/0/9", "v3", 1)]
    assert_same_rows(got, want)
    assert {r.reason for r in read_batches(spark, f"{scratch}/bad").collect()} == {"null", "malformed"}


def test_messages_with_a_document_are_not_parsed_again(spark, scratch, monkeypatch):
    landing, parsed = land(spark, f"{scratch}/landing", drops_of_visits()), []

    def counted(messages):
        parsed.append(messages.count())
        return parse_raw(messages)

    monkeypatch.setattr("visitflow.streaming.ingest.parse_raw", counted)
    sums = []
    for run in ("one", "two"):
        targets = StreamTargets(f"{scratch}/index", f"{scratch}/{run}", f"{scratch}/bad")
        start_document_index(stream(spark, landing), targets, parse_mapping(MAPPING), options=DRAIN).awaitTermination()
        sums.append(sum(parsed) - sum(sums))
    rejected = read_batches(spark, f"{scratch}/bad").count()
    assert spark.read.parquet(f"{scratch}/index").count() == 4
    assert sums[1] == rejected / 2 < sums[0]


def test_each_message_is_parsed_once_in_a_run(spark, scratch, monkeypatch):
    # A made-up message without an offset can't be found again, so each run adds its document.
    drops = [*drops_of_visits(), [("v9", visit_xml("v9"), "visit-log", 0, None, T0)]]
    landing, read = land(spark, f"{scratch}/landing", drops), spark.sparkContext.accumulator(0)

    def seen(batches):
        for rows in batches:
            read.add(rows.num_rows)
            yield rows

    monkeypatch.setattr("visitflow.streaming.ingest.parse_raw", lambda messages: parse_raw(messages.mapInArrow(seen, messages.schema)))
    sums = []
    for run in ("one", "two"):
        targets = StreamTargets(f"{scratch}/index", f"{scratch}/{run}", f"{scratch}/bad")
        start_document_index(stream(spark, landing), targets, parse_mapping(MAPPING), options=DRAIN).awaitTermination()
        sums.append(read.value - sum(sums))
    # The second run finds the others in the index, but for the two that are no visits.
    assert sums == [8, 3]
    assert sorted(r.offset for r in read_batches(spark, f"{scratch}/bad").collect()) == [7, 7, 8, 8]
    assert_same_rows(spark.read.parquet(f"{scratch}/index").select("offset"), [(1,), (2,), (5,), (9,), (None,), (None,)])


def test_archive_holds_each_message_once(spark, scratch):
    landing = land(spark, f"{scratch}/landing", drops_of_visits())
    for run in ("one", "two"):
        start_topic_archive(stream(spark, landing), StreamTargets(f"{scratch}/archive", f"{scratch}/{run}"), DRAIN).awaitTermination()
    want = spark.read.parquet(landing).distinct().select("topic", "partition", "offset", "value", F.to_date("timestamp").alias("day"))
    got = read_archive(spark, f"{scratch}/archive").select(want.columns)
    assert got.count() == 6 and got.exceptAll(want).isEmpty()


def test_streams_start_from_the_command_line(spark, scratch):
    landing = land(spark, f"{scratch}/landing", drops_of_visits())
    run_stream(["topic_archive", f"{scratch}/archive", f"{scratch}/cp", "--source", "parquet", "--landing", landing, "--once"])
    assert read_archive(spark, f"{scratch}/archive").count() == 6


def test_group_goes_on_from_the_positions_it_recorded(spark, scratch):
    first, second = drops_of_visits()
    landing, positions, seen = f"{scratch}/landing", f"{scratch}/positions", []
    commits = spark.createDataFrame([], "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    for run, drop in enumerate([first, second]):
        land(spark, landing, [drop])
        starts = group_start_positions(commits, spark.read.parquet(landing), "g", TOPICS)
        targets = StreamTargets(f"{scratch}/out{run}", f"{scratch}/cp{run}")
        start_group_consume(stream(spark, landing), starts, "g", targets, positions, DRAIN, console=False).awaitTermination()
        seen.append(sorted((r.topic, r.partition, r.offset) for r in read_batches(spark, targets.output).collect()))
        commits = recorded_positions(spark, positions)
    assert seen == [
        [("visit-log", 0, 1), ("visit-log", 0, 2), ("visit-log", 1, 7)],
        [("visit-log", 0, 9), ("visit-log", 1, 8), ("visit-log-backfill", 0, 5)],
    ]
    assert starting_offsets(starts) == '{"visit-log": {"0": 3, "1": 8}, "visit-log-backfill": {"0": 5}}'


def test_backfill_publishes_what_the_topics_lack(spark, sf):
    got = exports.export_backfill(spark, sf)
    on_topics = {r.visitId for r in visit_records(visit_messages(read_table(spark, sf, "broker_messages"))).collect()}
    best: dict[str, tuple] = {}
    for f in read_table(spark, sf, "export_files").orderBy(F.col("modified_at").desc(), "path").collect():
        for text in bf.frame_export(f.content)[1]:
            visit = bf.parse_visit(text)
            if visit and visit["visitId"] not in ("", *on_topics):
                best.setdefault(visit["visitId"], ("visit-log-backfill", visit["visitId"], text, f.path))
    assert_same_rows(got, list(best.values()), ["topic", "key", "value", "path"])


def test_nothing_is_lacking_once_it_is_published(spark):
    found = spark.createDataFrame(
        [("a", "old", "p2", 0, 1), ("a", "new", "p1", 4, 2), ("a", "later", "p1", 5, 2), ("", "x", "p", 0, 1), ("b", "y", "p", 1, 1)],
        "visitId string, value string, path string, record int, modified_at int",
    )
    lacking = export_rules.lacking_visits(found, found.where("visitId = 'b'"))
    assert [(r.visitId, r.value) for r in lacking.collect()] == [("a", "new")]
    assert export_rules.lacking_visits(found, found).isEmpty()


def test_erasure_takes_all_documents_of_a_visitor(spark, sf):
    visitor = "7c1e9a04d2b85f36"
    texts = visit_messages(read_table(spark, sf, "broker_messages")).select(F.col("value").cast("string")).collect()
    theirs = {v["visitId"] for v in map(bf.parse_visit, (r[0] for r in texts)) if v and v["visitorId"] == visitor} - {""}
    docs = read_table(spark, sf, "visit_index").select("doc_id", "visitId").collect()
    left = {r.doc_id for r in index.visitor_erasure(spark, sf, [visitor]).collect()}
    assert left == {r.doc_id for r in docs if r.visitId not in theirs} and len(left) < len(docs)
    assert index.visitor_erasure(spark, sf, []).count() == len(docs)


def test_index_freshness(spark):
    hour = dt.timedelta(hours=1)
    visits = spark.createDataFrame([("a", 1, T0), ("b", 1, T0 + hour), ("c", 2, T0)], "visitId string, idSite int, timestamp timestamp")
    docs = spark.createDataFrame(
        [("a", T0 + hour + dt.timedelta(microseconds=1)), ("a", T0), ("z", T0), ("", T0)], "visitId string, indexed_at timestamp"
    )
    got = index_rules.index_freshness(visits, docs).select("idSite", "lagSeconds")
    assert_same_rows(got, [(1, -1), (2, None)])
