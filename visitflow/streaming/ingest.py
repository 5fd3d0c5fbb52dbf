"""The main ingest jobs: visit topics -> visit records -> index target, and the raw archive.

Each micro-batch is parsed once (the parsed batch is persisted while both
outputs are written), visits are conformed to the index mapping and written
to the target, and messages that are not visits go to a quarantine target
with their position and a reason. Outputs are replaced per batch id, and the
query's checkpoint records progress, so a stop at any point followed by a
restart from the same checkpoint writes every message exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitflow.operators.mapping import IndexMapping, conform_to_mapping
from visitflow.operators.visits import STATUS, parse_raw, visits_of_parsed
from visitflow.schemas import ARCHIVED_MESSAGE, VISIT_COLUMNS, VISIT_TOPICS
from visitflow.session import use_utc
from visitflow.sinks.writers import append_missing, missing_rows, write_batch, writer_id
from visitflow.sources.broker import POSITION, utf8
from visitflow.streaming.common import RunOptions, StreamTargets, count_messages, run_batches


BatchWriter = Callable[[DataFrame, str, int, str], None]

# Spark's own file sinks. They add rows but can't replace a document by its id.
FILE_FORMATS = ("parquet", "orc", "json", "avro")


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """The messages of a parsed batch that are not visits, with the reason."""
    return parsed.where(F.col(STATUS) != "ok").select(
        *POSITION, utf8("key").alias("key"), F.col(STATUS).alias("reason"), utf8("value").alias("value")
    )


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    targets: StreamTargets,
    mapping: IndexMapping | None,
    write: BatchWriter = write_batch,
    topics: Sequence[str] = VISIT_TOPICS,
) -> None:
    """Parse one micro-batch and write visits, quarantined messages and counts."""
    writer = writer_id(targets.checkpoint)
    counted, counts = count_messages(parse_raw(batch), F.col(STATUS), topics)
    parsed = counted.persist()
    try:
        visits = visits_of_parsed(parsed)
        if mapping is not None:
            visits = conform_to_mapping(visits, mapping)
        write(visits, targets.output, batch_id, writer)
        if targets.quarantine:
            write_batch(rejected_messages(parsed), targets.quarantine, batch_id, writer)
        if targets.counts:
            write_batch(counts(), targets.counts, batch_id, writer)
    finally:
        parsed.unpersist()


def write_documents(documents: DataFrame, target: str, fmt: str, options: dict[str, str], looked_up: bool = False) -> None:
    """Write documents under their ids; writing them again changes nothing.

    A search index replaces documents by id: its connector's ``options`` name ``docId`` as the id.
    Files can't, so there only documents that the target lacks are added, and their positions are kept.
    ``looked_up`` says that files lack all of these documents.
    """
    if fmt in FILE_FORMATS:
        append_missing(documents, target, key=POSITION, within=("offset",), fmt=fmt, options=options, looked_up=looked_up)
    else:
        documents.drop(*POSITION).write.format(fmt).options(**options).mode("append").save(target)


def start_document_index(
    messages: DataFrame,
    targets: StreamTargets,
    mapping: IndexMapping,
    fmt: str = "parquet",
    target_options: dict[str, str] | None = None,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Keep one document per visit message in an index of any Spark sink format.

    ``docId`` is the message's position, the same in every run. A missing target is created by
    the first batch, with the field types of ``mapping``. Messages that are not visits are quarantined.
    Where files are the target, messages that have their document there already aren't parsed again.
    """
    writer = writer_id(targets.checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if fmt in FILE_FORMATS:
            batch = missing_rows(batch, targets.output, POSITION, ("offset",), fmt, target_options)
        parsed = parse_raw(batch).persist()
        try:
            visits = conform_to_mapping(visits_of_parsed(parsed, keep=POSITION), mapping)
            documents = visits.select(*POSITION, F.concat_ws("/", *POSITION).alias("docId"), *VISIT_COLUMNS)
            # The documents come last: Spark drops persisted rows that depend on a folder once it is written to.
            if targets.quarantine:
                write_batch(rejected_messages(parsed), targets.quarantine, batch_id, writer)
            write_documents(documents, targets.output, fmt, target_options or {}, looked_up=True)
        finally:
            parsed.unpersist()

    return run_batches(messages, each_batch, targets.checkpoint, options, name=f"document_index_{writer}")


def start_topic_archive(messages: DataFrame, targets: StreamTargets, options: RunOptions = RunOptions()) -> StreamingQuery:
    """Archive raw messages by topic and UTC day, each once, whatever they hold.

    Messages already archived are skipped, also when a batch is repeated or another run reads them again.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        use_utc(batch.sparkSession)
        rows = batch.withColumn("day", F.to_date("timestamp")).select(*ARCHIVED_MESSAGE.names).persist()
        try:
            append_missing(rows, targets.output, key=POSITION, within=("day", "offset"), partition_by=("topic", "day"))
        finally:
            rows.unpersist()

    return run_batches(messages, each_batch, targets.checkpoint, options, name=f"topic_archive_{writer_id(targets.checkpoint)}")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived messages, with the day they were archived under."""
    use_utc(spark)
    return spark.read.schema(ARCHIVED_MESSAGE).parquet(archive).select(*ARCHIVED_MESSAGE.names)


def start_visit_ingest(
    messages: DataFrame,
    targets: StreamTargets,
    mapping: IndexMapping | None = None,
    options: RunOptions = RunOptions(),
    write: BatchWriter = write_batch,
    topics: Sequence[str] = VISIT_TOPICS,
) -> StreamingQuery:
    """Start the ingest stream over broker records of the visit topics.

    Messages of ``topics`` are counted in ``targets.counts``: how many were read, indexed and rejected.

    With :func:`visitflow.sinks.versions.append_batch` as ``write``, the index is a versioned table,
    which can be compacted while the stream goes on.
    """
    return run_batches(
        messages,
        lambda batch, batch_id: ingest_batch(batch, batch_id, targets, mapping, write, topics),
        targets.checkpoint,
        options,
        name=f"visit_ingest_{writer_id(targets.checkpoint)}",
    )
