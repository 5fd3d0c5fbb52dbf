"""What a running stream has read from each partition, as its source reports it.

Ranges counted from messages can't show a partition without new ones. A Kafka source
states in every progress event where it stands on all partitions.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from visitflow.sinks.versions import append_rows

RANGES = "batchId long, topic string, partition int, fromOffset long, untilOffset long"


def source_ranges(batch_id: int, start: str | None, end: str | None) -> list[tuple]:
    """Rows of :data:`RANGES` from a Kafka source's start and end offsets: ``{"topic": {"0": 5}}``.

    Partitions without new messages have ``fromOffset`` equal to ``untilOffset``. A partition that the start
    lacks was found during the batch and began at 0. Other sources have no such offsets and give no rows.
    """
    begun, ended = (json.loads(offsets) if offsets else {} for offsets in (start, end))
    return [
        (batch_id, topic, int(partition), begun.get(topic, {}).get(partition, 0), until)
        for topic, partitions in ended.items()
        if isinstance(partitions, dict)
        for partition, until in partitions.items()
    ]


class OffsetListener(StreamingQueryListener):
    """Add the ranges of every batch of the query ``name`` to ``table``, each batch once.

    Register it with ``spark.streams.addListener`` before the query starts. Read the table with
    :func:`visitflow.sinks.versions.read_version`.
    """

    def __init__(self, spark: SparkSession, name: str, table: str) -> None:
        self.spark, self.name, self.table = spark, name, table

    def onQueryStarted(self, event: StreamingQueryListener.QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: StreamingQueryListener.QueryProgressEvent) -> None:
        progress = event.progress
        if progress.name == self.name:
            self.record(str(progress.id), progress.batchId, [(s.startOffset, s.endOffset) for s in progress.sources])

    def record(self, query: str, batch_id: int, sources: list[tuple[str | None, str | None]]) -> None:
        rows = [row for start, end in sources for row in source_ranges(batch_id, start, end)]
        if rows:
            append_rows(self.spark.createDataFrame(rows, RANGES), self.table, load=query, batch=batch_id)

    def onQueryIdle(self, event: StreamingQueryListener.QueryIdleEvent) -> None:
        pass

    def onQueryTerminated(self, event: StreamingQueryListener.QueryTerminatedEvent) -> None:
        pass
