"""Sessions of visitors, emitted once they are closed.

Two stateful steps follow each other. The first holds the latest copy of every visit until a timer says that
no other copy is expected any more. The second joins the visits of a visitor into sessions and emits each when
nothing can be added to it. Both keep their state in the checkpoint, so a stopped stream goes on where it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from visitflow.session import use_utc
from visitflow.sinks.versions import append_batch
from visitflow.sinks.writers import writer_id
from visitflow.streaming.common import RunOptions, StreamTargets, run_batches
from visitflow.streaming.upserts import visit_copies
from visitflow.tasks import ship_with_tasks

# Timers need a state store that can look states up by time.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


class LatestCopy(StatefulProcessor):
    """Of each visit, hold the copy with the largest position and pass it on when the watermark reaches its time."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.copy = handle.getValueState("copy", "micros long, partition int, offset long, due long, seconds long, visitorId string")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        held = tuple(self.copy.get()) if self.copy.exists() else None
        best = held
        for frame in rows:
            for row in zip(*(frame[c].tolist() for c in ("micros", "partition", "offset", "due", "seconds", "visitorId"))):
                if best is None or row[:3] > best[:3]:
                    best = row
        if best != held:
            if held is not None:
                self.handle.deleteTimer(held[3])
            self.copy.update(best)
            self.handle.registerTimer(best[3])
        return iter(())

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        *_, seconds, visitor = self.copy.get()
        self.copy.clear()
        known = seconds >= 0 and visitor != ""
        yield _starts([visitor] * known, [seconds] * known)

    def close(self) -> None:
        pass


def _starts(visitors: list[str], seconds: list[int]) -> pd.DataFrame:
    start = pd.to_datetime(pd.Series(seconds, dtype="int64"), unit="s")
    return pd.DataFrame({"visitorId": pd.Series(visitors, dtype=str), "start": start})


def _sessions(visits: DataFrame, gap_seconds: int) -> DataFrame:
    # Windows that touch are joined, so starts exactly the gap apart share a session.
    sessions = visits.groupBy("visitorId", F.session_window("start", f"{gap_seconds} seconds").alias("s")).agg(
        F.min("start").alias("sessionStart"), F.max("start").alias("sessionEnd"), F.count(F.lit(1)).alias("visits")
    )
    return sessions.select("visitorId", "sessionStart", "sessionEnd", "visits")


def visitor_sessions(visits: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions in a table of visits (``visitorId, start``): starts are at most ``gap_seconds`` apart.

    Visits without a start or a visitor are left out.
    """
    return _sessions(visits.where(F.col("start").isNotNull() & (F.col("visitorId") != "")), gap_seconds)


def closed_sessions(messages: DataFrame, gap_seconds: int = 1800, lateness: str = "15 days") -> DataFrame:
    """The sessions in a stream of visit messages, each when it can no longer change.

    A visit counts as its latest copy has it. Copies are waited for until visits ``lateness`` newer have
    arrived; whatever comes later is left out.
    """
    seconds: Column = F.unix_seconds("start")
    copies = visit_copies(messages).select(
        "visitId",
        F.coalesce("visitorId", F.lit("")).alias("visitorId"),
        F.coalesce(seconds, F.lit(-1)).alias("seconds"),
        F.coalesce("start", "timestamp").alias("time"),
        F.unix_micros("timestamp").alias("micros"),
        "partition",
        "offset",
    )
    timed = copies.withColumn("due", F.unix_millis("time")).withWatermark("time", lateness)
    settled = timed.groupBy("visitId").transformWithStateInPandas(
        LatestCopy(), "visitorId string, start timestamp", "Append", "EventTime", eventTimeColumnName="start"
    )
    return _sessions(settled, gap_seconds)


def start_visitor_sessions(
    messages: DataFrame, targets: StreamTargets, gap_seconds: int = 1800, lateness: str = "15 days", options: RunOptions = RunOptions()
) -> StreamingQuery:
    """Append every closed session to the table ``targets.output``, each once, also after a stop and restart."""
    use_utc(messages.sparkSession)
    writer = writer_id(targets.checkpoint)
    return run_batches(
        closed_sessions(messages, gap_seconds, lateness),
        lambda batch, batch_id: append_batch(batch, targets.output, batch_id, writer),
        targets.checkpoint,
        options,
        name=f"visitor_sessions_{writer}",
        settings=STATE_STORE,
    )


ship_with_tasks(__name__)
