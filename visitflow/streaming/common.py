"""Pieces shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchHook = Callable[[int], None]


@dataclass(frozen=True)
class StreamTargets:
    """Where a streaming job writes: its output, checkpoint, quarantine and counts of messages.

    One checkpoint belongs to one output: replacing the output means starting
    a new checkpoint, or rows already consumed would be lost.
    """

    output: str
    checkpoint: str
    quarantine: str | None = None
    counts: str | None = None


@dataclass(frozen=True)
class RunOptions:
    """How a stream runs: ``available_now`` drains what is there and stops;
    otherwise micro-batches fire every ``interval``.

    ``shuffle_partitions`` sets the query's shuffle and state-store partitions.
    Spark fixes them when a query first starts (they are kept in its
    checkpoint), so size them for the expected batch, not the session default.
    """

    available_now: bool = False
    interval: str = "5 seconds"
    after_write: BatchHook | None = None
    shuffle_partitions: int | None = None

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def count_messages(parsed: DataFrame, status: Column, topics: Sequence[str]) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Count the messages of each topic by ``status`` (``ok``, ``null`` or ``malformed``) while they are written.

    Returns the messages to write, and a function that gives the counts once the first output is written:
    ``topic, read, indexed, nulls, malformed``. The messages aren't read another time for it.
    """
    seen = Observation()
    names = {"read": F.lit(True), "indexed": status == "ok", "nulls": status == "null", "malformed": status == "malformed"}
    counts = [F.count_if((F.col("topic") == topic) & held).alias(f"{i}_{name}") for i, topic in enumerate(topics) for name, held in names.items()]
    observed = parsed.observe(seen, *counts)

    def counted() -> DataFrame:
        found = seen.get
        rows = [(topic, *(found[f"{i}_{name}"] for name in names)) for i, topic in enumerate(topics)]
        return parsed.sparkSession.createDataFrame(rows, "topic string, read long, indexed long, nulls long, malformed long")

    return observed, counted


def ingest_counts(batches: DataFrame) -> DataFrame:
    """Messages read, indexed and rejected over all batches, per topic that had any."""
    names = ("read", "indexed", "nulls", "malformed")
    return batches.groupBy("topic").agg(*[F.sum(n).alias(n) for n in names]).where(F.col("read") > 0)


def run_batches(
    stream: DataFrame,
    each_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    options: RunOptions,
    name: str | None = None,
    output_mode: str = "append",
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` writer and a checkpoint.

    ``options.after_write`` runs after a batch's outputs are written and
    before its progress is committed. ``settings`` are session settings that hold for this query only.
    """

    def wrapped(batch: DataFrame, batch_id: int) -> None:
        each_batch(batch, batch_id)
        if options.after_write is not None:
            options.after_write(batch_id)

    writer = stream.writeStream.foreachBatch(wrapped).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    settings = dict(settings or {})
    if options.shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(options.shuffle_partitions)
    # The query clones the session's settings when it starts.
    conf = stream.sparkSession.conf
    previous = {name: conf.get(name, None) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        return options.apply(writer).start()
    finally:
        for name, value in previous.items():
            conf.unset(name) if value is None else conf.set(name, value)
