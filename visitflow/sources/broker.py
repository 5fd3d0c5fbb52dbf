"""Broker records as batch tables and as streams.

A broker dump is a table with the columns of Spark's Kafka source. Live
topics are read with ``format("kafka")``; landed dumps with the file source.
Either way the result has :data:`visitflow.schemas.BROKER_RECORD` columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.schemas import BROKER_RECORD, LINES_TOPIC, VISIT_TOPICS

POSITION = ("topic", "partition", "offset")


def read_broker_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed broker dump (Parquet) with the declared record schema."""
    return spark.read.schema(BROKER_RECORD).parquet(path)


def on_topics(messages: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Keep the records of the given topics (pushed down to the scan)."""
    return messages.where(F.col("topic").isin(list(topics)))


def visit_messages(messages: DataFrame) -> DataFrame:
    """Records of both visit topics."""
    return on_topics(messages, VISIT_TOPICS)


def line_messages(messages: DataFrame) -> DataFrame:
    """Records of the connector's log-line topic."""
    return on_topics(messages, (LINES_TOPIC,))


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a stored copy of a record counts once.

    Rows equal in position are whole copies, so any of them represents it.
    """
    return messages.dropDuplicates(list(POSITION))


def utf8(col: str | Column) -> Column:
    """Binary key or value as UTF-8 text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def read_topic_stream(
    spark: SparkSession,
    topics: Iterable[str],
    *,
    source_format: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read topics as a stream of broker records, from the earliest offset.

    With ``source_format="kafka"`` the options are Kafka's (``kafka.bootstrap.servers``,
    ``maxOffsetsPerTrigger`` ...) and the stream subscribes to ``topics``.
    With a file format (``parquet``), ``path`` is a landing folder of broker
    dumps; the declared schema is applied and the topics are filtered.
    """
    topics = list(topics)
    opts = dict(options or {})
    if source_format == "kafka":
        opts.setdefault("subscribe", ",".join(topics))
        opts.setdefault("startingOffsets", "earliest")
        reader = spark.readStream.format("kafka").options(**opts)
        return reader.load().select(*[f.name for f in BROKER_RECORD.fields])
    if path is None:
        raise ValueError("a file source needs a path")
    reader = spark.readStream.format(source_format).schema(BROKER_RECORD).options(**opts)
    return reader.load(path).where(F.col("topic").isin(topics))
