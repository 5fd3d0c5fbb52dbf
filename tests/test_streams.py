"""Streaming jobs on small landed inputs built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from visitflow.operators.visits import visit_records
from visitflow.schemas import BROKER_RECORD, VISIT_COLUMNS
from visitflow.sinks.writers import read_batches
from visitflow.sources.broker import read_topic_stream
from visitflow.streaming.common import RunOptions, StreamTargets, ingest_counts, run_batches
from visitflow.streaming.feeds import ranges_per_batch, report_from_batches, start_envelope_ingest, start_offset_report
from visitflow.streaming.ingest import start_visit_ingest
from visitflow.streaming.progress import OffsetListener

DRAIN = RunOptions(available_now=True)
T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def visit_xml(vid: str, device: str = "Desktop", urls: tuple[str, ...] = ("https://a.example/p?x=1",)) -> str:
    actions = "".join(f"<row><type>action</type><url>{u.replace('&', '&amp;')}</url></row>" for u in urls)
    return f"<row><idVisit>{vid}</idVisit><deviceType>{device}</deviceType><actionDetails>{actions}</actionDetails></row>"


def land(spark, folder: str, drops: list[list[tuple]]) -> str:
    """Write each drop as one Parquet file, in order."""
    for rows in drops:
        records = [
            (k.encode() if k is not None else None, v.encode() if v is not None else None, t, p, o, ts, 0)
            for (k, v, t, p, o, ts) in rows
        ]
        spark.createDataFrame(records, BROKER_RECORD).coalesce(1).write.mode("append").parquet(folder)
    return folder


def drops_of_visits():
    # Made-up visit messages; offset 3 is a stored copy of offset 2, and "v1"
    # is redelivered later at offset 5 with one more action.
    first = [
        ("v1", visit_xml("v1"), "visit-log", 0, 1, T0),
        ("v2", visit_xml("v2", "Tablet"), "visit-log", 0, 2, T0 + dt.timedelta(minutes=1)),
        ("v2", visit_xml("v2", "Tablet"), "visit-log", 0, 2, T0 + dt.timedelta(minutes=1)),
        ("bad", "<row><idVisit>9", "visit-log", 1, 7, T0 + dt.timedelta(minutes=2)),
    ]
    second = [
        ("nil", None, "visit-log", 1, 8, T0 + dt.timedelta(minutes=30)),
        ("v1", visit_xml("v1", urls=("https://a.example/p", "https://a.example/q")), "visit-log-backfill", 0, 5, T0 + dt.timedelta(days=3)),
        ("v3", visit_xml("v3"), "visit-log", 0, 9, T0 + dt.timedelta(days=3, minutes=5)),
    ]
    return [first, second]


def test_ingest_restart_writes_each_message_once(spark, scratch):
    landing = land(spark, f"{scratch}/landing", drops_of_visits())
    targets = StreamTargets(f"{scratch}/out", f"{scratch}/cp", f"{scratch}/q")

    def stream():
        return read_topic_stream(spark, ["visit-log", "visit-log-backfill"], source_format="parquet", path=landing,
                                 options={"maxFilesPerTrigger": "1"})

    def stop_after_first(batch_id: int) -> None:
        if batch_id == 0:
            raise RuntimeError("planned stop after the write of batch 0")

    with pytest.raises(StreamingQueryException):
        start_visit_ingest(stream(), targets, options=RunOptions(available_now=True, after_write=stop_after_first)).awaitTermination()
    start_visit_ingest(stream(), targets, options=DRAIN).awaitTermination()
    expected = visit_records(spark.read.parquet(landing).where(F.col("topic").startswith("visit-log")))
    assert_same_rows(read_batches(spark, targets.output).select(*VISIT_COLUMNS), [r.asDict() for r in expected.collect()])
    reasons = sorted((r.offset, r.reason) for r in read_batches(spark, targets.quarantine).collect())
    assert reasons == [(7, "malformed"), (8, "null")]


def test_ingest_goes_on_after_messages_full_of_blanks(spark, scratch):
    # Made-up messages: a very long prolog, nothing but blanks, and a plain visit in the next batch.
    drops = [
        [("v1", "\n" * 50_000 + visit_xml("v1"), "visit-log", 0, 1, T0), ("v2", " " * 50_000, "visit-log", 0, 2, T0)],
        [("v3", "<!DOCTYPE row>" + visit_xml("v3"), "visit-log", 0, 3, T0)],
    ]
    landing = land(spark, f"{scratch}/landing", drops)
    targets = StreamTargets(f"{scratch}/out", f"{scratch}/cp", f"{scratch}/q")
    stream = read_topic_stream(spark, ["visit-log"], source_format="parquet", path=landing, options={"maxFilesPerTrigger": "1"})
    start_visit_ingest(stream, targets, options=DRAIN).awaitTermination()
    assert sorted(r.visitId for r in read_batches(spark, targets.output).collect()) == ["v1", "v3"]
    assert [(r.offset, r.reason) for r in read_batches(spark, targets.quarantine).collect()] == [(2, "malformed")]


def test_a_copy_in_a_later_batch_counts_once(spark, scratch):
    # Made-up messages: offset 2 and offset 40,000 arrive in both batches, each batch also has a new one.
    row = lambda offset, minutes=0: ("v", visit_xml("v"), "visit-log", 0, offset, T0 + dt.timedelta(minutes=minutes))
    landing = land(spark, f"{scratch}/landing", [[row(1), row(2), row(40_000)], [row(2), row(40_000), row(32_768)]])
    stream = read_topic_stream(spark, ["visit-log"], source_format="parquet", path=landing, options={"maxFilesPerTrigger": "1"})
    targets = StreamTargets(f"{scratch}/ranges", f"{scratch}/cp")
    start_offset_report(stream, targets, DRAIN, console=False).awaitTermination()
    batches = read_batches(spark, targets.output)
    assert_same_rows(report_from_batches(batches), [("visit-log", 0, 1, 40_001, 4)])
    assert_same_rows(ranges_per_batch(batches), [(0, "visit-log", 0, 1, 40_001, 3), (1, "visit-log", 0, 2, 40_001, 3)])


def test_listener_hears_of_every_batch(spark, scratch):
    landing = land(spark, f"{scratch}/landing", drops_of_visits())
    heard = []

    class Heard(OffsetListener):
        def record(self, query, batch_id, sources):
            heard.append((batch_id, len(sources)))

    listener = Heard(spark, "heard", scratch)
    spark.streams.addListener(listener)
    try:
        stream = read_topic_stream(spark, ["visit-log"], source_format="parquet", path=landing, options={"maxFilesPerTrigger": "1"})
        run_batches(stream, lambda batch, _: batch.count(), f"{scratch}/cp", DRAIN, name="heard").awaitTermination()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    finally:
        spark.streams.removeListener(listener)
    assert {(0, 1), (1, 1)} <= set(heard)


def test_counts_equal_the_outputs(spark, scratch):
    landing = land(spark, f"{scratch}/landing", drops_of_visits())
    targets = StreamTargets(f"{scratch}/out", f"{scratch}/cp", f"{scratch}/q", f"{scratch}/counts")

    def stop_once(batch_id: int, stops: list = []) -> None:
        if not stops:
            stops.append(batch_id)
            raise RuntimeError("planned stop after the counts of the first batch")

    def run() -> None:
        stream = read_topic_stream(spark, ["visit-log", "visit-log-backfill"], source_format="parquet", path=landing,
                                   options={"maxFilesPerTrigger": "1"})
        start_visit_ingest(stream, targets, options=RunOptions(available_now=True, after_write=stop_once)).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run()
    run()
    counts = ingest_counts(read_batches(spark, targets.counts))
    assert_same_rows(counts, [("visit-log", 6, 4, 1, 1), ("visit-log-backfill", 1, 1, 0, 0)])
    assert sum(r.indexed for r in counts.collect()) == read_batches(spark, targets.output).count()
    assert sum(r.nulls + r.malformed for r in counts.collect()) == read_batches(spark, targets.quarantine).count()


def test_envelopes_feed_both_outputs(spark, scratch):
    # Made-up log envelopes, two of them invalid.
    rows = [
        (None, '{"schema":{"type":"string","optional":false},"payload":"2026/03/02 03:09:33 INFO a x"}', "connect-lines", 0, 1, T0),
        (None, '{"payload":"a\\"b","schema":null}', "connect-lines", 0, 2, T0),
        (None, '{"payload":42}', "connect-lines", 0, 3, T0),
        (None, '{"payload":null}', "connect-lines", 0, 4, T0),
        (None, "nope", "connect-lines", 0, 5, T0),
        (None, '{"payload":"cut', "connect-lines", 0, 6, T0),
        (None, '{"payload":"a"} junk', "connect-lines", 0, 7, T0),
        (None, '{"payload":"a"}{"payload":"b"}', "connect-lines", 0, 8, T0),
        (None, "{'payload':'a'}", "connect-lines", 0, 9, T0),
    ]
    landing = land(spark, f"{scratch}/landing", [rows])
    targets = StreamTargets(f"{scratch}/docs", f"{scratch}/cp", f"{scratch}/q", f"{scratch}/counts")
    stream = read_topic_stream(spark, ["connect-lines"], source_format="parquet", path=landing)
    start_envelope_ingest(stream, targets, DRAIN, console=False).awaitTermination()
    docs = sorted((r.input is None, r.input) for r in read_batches(spark, targets.output).collect())
    assert docs == [(False, "2026/03/02 03:09:33 INFO a x"), (False, "42"), (False, 'a"b'), (True, None)]
    assert sorted(r.offset for r in read_batches(spark, targets.quarantine).collect()) == [5, 6, 7, 8, 9]
    assert_same_rows(ingest_counts(read_batches(spark, targets.counts)), [("connect-lines", 9, 4, 0, 5)])


def visit_at(vid: str, visitor: str, start: int, site: int = 1) -> str:
    """A made-up visit with one action."""
    return (
        f"<row><idVisit>{vid}</idVisit><idSite>{site}</idSite><visitorId>{visitor}</visitorId>"
        f"<actionDetails><row><type>action</type><timestamp>{start}</timestamp></row></actionDetails></row>"
    )
