"""Streams that move or report broker records as they are: envelopes, offsets, groups.

Every job uses one ``foreachBatch`` that persists the batch while it feeds
several outputs (documents and console, ranges and console), so each batch
is read and computed once. Outputs are replaced per batch id.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitflow.operators.audit import offset_bitmaps, ranges_of_bitmaps
from visitflow.operators.envelopes import parse_envelopes
from visitflow.schemas import LINES_TOPIC
from visitflow.session import shared_dir
from visitflow.sinks.writers import print_rows, read_batches, write_batch, writer_id
from visitflow.sources.broker import POSITION, utf8
from visitflow.streaming.common import RunOptions, StreamTargets, count_messages, run_batches

# Largest start-position table (rows = topic partitions) sent to every task.
MAX_BROADCAST_ROWS = 100_000


def start_envelope_ingest(
    messages: DataFrame,
    targets: StreamTargets,
    options: RunOptions = RunOptions(),
    console: bool = True,
    topics: Sequence[str] = (LINES_TOPIC,),
) -> StreamingQuery:
    """Unwrap JSON envelopes into ``input`` documents: index target and console.

    Invalid envelopes go to the quarantine target with their position. Messages of ``topics``
    are counted in ``targets.counts``.
    """
    writer = writer_id(targets.checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        status = F.when(F.col("value").isNull(), "null").when(F.col("_ok"), "ok").otherwise("malformed")
        counted, counts = count_messages(parse_envelopes(batch), status, topics)
        parsed = counted.persist()
        try:
            documents = parsed.where("_ok").select(F.col("_env.value.payload").alias("input"))
            write_batch(documents, targets.output, batch_id, writer)
            if console:
                print_rows(documents)
            if targets.quarantine:
                bad = parsed.where(~F.col("_ok")).select(*POSITION, F.col("_text").alias("value"))
                write_batch(bad, targets.quarantine, batch_id, writer)
            if targets.counts:
                write_batch(counts(), targets.counts, batch_id, writer)
        finally:
            parsed.unpersist()

    return run_batches(messages, each_batch, targets.checkpoint, options, name=f"envelope_ingest_{writer}")


def start_offset_report(
    messages: DataFrame, targets: StreamTargets, options: RunOptions = RunOptions(), console: bool = True
) -> StreamingQuery:
    """Note the offsets read from each topic partition, and print the messages.

    The output holds bitmaps of offsets. :func:`report_from_batches` and :func:`ranges_per_batch` turn them
    into ranges; stored copies of a record (same position) count once, also if they arrive in different batches.
    """
    writer = writer_id(targets.checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates(list(POSITION)).persist()
        try:
            write_batch(offset_bitmaps(once).withColumn("batchId", F.lit(batch_id).cast("long")), targets.output, batch_id, writer)
            if console:
                print_rows(once.select(*POSITION, utf8("key").alias("key"), utf8("value").alias("value")))
        finally:
            once.unpersist()

    return run_batches(messages, each_batch, targets.checkpoint, options, name=f"offset_report_{writer}")


def report_from_batches(batches: DataFrame) -> DataFrame:
    """The offsets read from each topic partition over all batches: first, one past the last, and how many."""
    return ranges_of_bitmaps(batches)


def ranges_per_batch(batches: DataFrame) -> DataFrame:
    """:func:`report_from_batches` for each batch of its own."""
    return ranges_of_bitmaps(batches, "batchId")


def recorded_positions(spark: SparkSession, positions: str) -> DataFrame:
    """The positions that a group recorded over all its runs: one past the furthest offset read.

    Pass them to :func:`visitflow.operators.audit.group_start_positions` to go on from there.
    """
    return read_batches(spark, positions).groupBy("group_id", "topic", "partition").agg(
        F.max("committed_offset").alias("committed_offset"), F.max("committed_at").alias("committed_at")
    )


def starting_offsets(starts: DataFrame) -> str:
    """Start positions (one row per topic partition) as Kafka's ``startingOffsets`` option."""
    offsets: dict[str, dict[str, int]] = {}
    for topic, partition, offset in starts.select("topic", "partition", "startOffset").collect():
        offsets.setdefault(topic, {})[str(partition)] = offset
    return json.dumps(offsets, sort_keys=True)


def start_group_consume(
    messages: DataFrame,
    starts: DataFrame,
    group: str,
    targets: StreamTargets,
    positions: str,
    options: RunOptions = RunOptions(),
    console: bool = True,
) -> StreamingQuery:
    """Consume as ``group`` from its start positions; print and keep what is read.

    ``starts`` holds ``topic, partition, startOffset``; records before a
    partition's start are skipped (a stream-static join against a table with
    one row per partition, broadcast after a size check). After each batch
    the group's new positions (one past the last offset read) are appended
    to ``positions``.
    """
    writer = writer_id(targets.checkpoint)
    shared_dir(starts.sparkSession)
    # Settled once: a plan over the whole topic would run again in every batch.
    starts = starts.checkpoint(eager=True)
    # One row per topic partition: broadcast when the count is within bounds.
    small = starts.count() <= MAX_BROADCAST_ROWS
    positions_side = F.broadcast(starts) if small else starts
    from_start = messages.join(positions_side, ["topic", "partition"]).where(F.col("offset") >= F.col("startOffset"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        read = batch.dropDuplicates(list(POSITION)).select(
            *POSITION, utf8("key").alias("key"), utf8("value").alias("value")
        ).persist()
        try:
            write_batch(read, targets.output, batch_id, writer)
            if console:
                print_rows(read)
            advanced = read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
            commits = advanced.select(
                F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
                F.current_timestamp().alias("committed_at"), F.lit(f"batch {batch_id}").alias("metadata"),
            )
            write_batch(commits, positions, batch_id, writer)
        finally:
            read.unpersist()

    return run_batches(from_start.drop("startOffset"), each_batch, targets.checkpoint, options, name=f"group_{group}_{writer}")
