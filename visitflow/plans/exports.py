"""Jobs over XML export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import exports
from visitflow.operators.visits import parse_raw, visits_of_parsed
from visitflow.plans import inputs
from visitflow.session import new_run_dir
from visitflow.sinks.writers import publish_keyed
from visitflow.sources.export_folder import read_export_folder


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files, one row per file."""
    return inputs.table(spark, folder, "export_files")


def export_to_messages(
    spark: SparkSession,
    folder: str,
    sink_format: str = "parquet",
    target: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish one keyed message per visit record of the export files (topic visit-log).

    Rejected files are listed below ``target``, beside the published messages. With a
    file sink the published rows are read back and returned; with Kafka the framed rows
    are returned as they were sent.
    """
    target = target or new_run_dir(spark, "export_messages")
    framed = exports.frame_export(export_files(spark, folder)).persist()
    records = framed.select("path", F.explode("records").alias("value"))
    messages = records.select(F.lit("visit-log").alias("topic"), exports.record_key(F.col("value")).alias("key"), "value", "path")
    try:
        _list_rejected(framed, target)
        return _publish(messages, "visit-log", sink_format, target, options)
    finally:
        framed.unpersist()


def _list_rejected(framed: DataFrame, target: str) -> None:
    rejected = framed.where("rejected").select("path", F.lit(exports.REJECT_REASON).alias("reason"))
    rejected.write.mode("overwrite").parquet(f"{target}/rejected")


def _list_malformed(parsed: DataFrame, target: str) -> None:
    bad = parsed.where(F.col("_status") != "ok").select("path", "record", F.col("_status").alias("reason"), "value")
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")


def _publish(messages: DataFrame, topic: str, sink_format: str, target: str, options: dict[str, str] | None) -> DataFrame:
    publish_keyed(messages, topic, sink_format=sink_format, path=f"{target}/messages", options=options, extra=("path",))
    if sink_format == "kafka":
        return messages
    sent = messages.sparkSession.read.format(sink_format).schema(messages.schema).load(f"{target}/messages")
    return sent.select("topic", "key", "value", "path")


def export_backfill(
    spark: SparkSession,
    folder: str,
    sink_format: str = "parquet",
    target: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish the visits that export files hold and the topics lack (topic visit-log-backfill).

    Each visit goes out once, as the latest changed file has it. Rejected files and
    malformed records are listed below ``target``. Once the topics hold these messages,
    another run publishes nothing.
    """
    target = target or new_run_dir(spark, "export_backfill")
    framed = exports.frame_export(export_files(spark, folder), keep=("modified_at",)).persist()
    parsed = parse_raw(framed.select("path", "modified_at", F.posexplode("records").alias("record", "value"))).persist()
    try:
        _list_rejected(framed, target)
        _list_malformed(parsed, target)
        found = visits_of_parsed(parsed, keep=("path", "modified_at", "record", "value"))
        lacking = inputs.reused(exports.lacking_visits(found, inputs.visit_rows(spark, folder)))
    finally:
        parsed.unpersist()
        framed.unpersist()
    messages = lacking.select(F.lit("visit-log-backfill").alias("topic"), F.col("visitId").alias("key"), "value", "path")
    return _publish(messages, "visit-log-backfill", sink_format, target, options)


def export_visits(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The nine-field visit table straight from export files, with each row's file.

    Visits, malformed records (path, ordinal, reason, text) and rejected files
    are written below ``target`` (a new folder below the shared checkpoint
    folder when not given); the visits are read back and returned.
    """
    target = target or new_run_dir(spark, "export_visits")
    framed = exports.frame_export(export_files(spark, folder)).persist()
    parsed = parse_raw(framed.select("path", F.posexplode("records").alias("record", "value"))).persist()
    try:
        visits_of_parsed(parsed, keep=("path",)).write.mode("overwrite").parquet(f"{target}/visits")
        _list_malformed(parsed, target)
        _list_rejected(framed, target)
    finally:
        parsed.unpersist()
        framed.unpersist()
    return spark.read.parquet(f"{target}/visits")


def export_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Framing status, records, bad records and date range of every export file."""
    return exports.export_inventory(export_files(spark, folder))


def export_topic_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Visits in exports versus visits on the broker topics."""
    ex = export_visits(spark, folder).where(F.col("visitId") != "").groupBy("visitId").agg(F.count(F.lit(1)).alias("inExports"))
    on = inputs.visit_rows(spark, folder).where(F.col("visitId") != "").groupBy("visitId").agg(F.count(F.lit(1)).alias("onTopics"))
    joined = ex.join(on, "visitId", "full")
    state = (
        F.when(F.col("onTopics").isNull(), "exports only")
        .when(F.col("inExports").isNull(), "topics only")
        .otherwise("both")
    )
    return joined.select(
        "visitId",
        F.coalesce("inExports", F.lit(0)).cast("long").alias("inExports"),
        F.coalesce("onTopics", F.lit(0)).cast("long").alias("onTopics"),
        state.alias("state"),
    )


def export_duplicate_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits found in more than one export file, with the files and whether copies agree."""
    rows = export_visits(spark, folder).where(F.col("visitId") != "")
    values = F.struct(*[c for c in rows.columns if c != "path"])
    per_visit = rows.groupBy("visitId").agg(
        F.count_distinct("path").alias("files"),
        F.array_sort(F.collect_set("path")).alias("paths"),
        (F.count_distinct(F.sha2(F.to_json(values), 256)) == 1).alias("identical"),
    )
    return per_visit.where(F.col("files") >= 2)


def export_folder_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of export files landed as text below ``root``, framed line by line.

    Large files are split over many tasks; ``path`` is the file's path below
    ``root``. Rejected files and malformed records give no rows.
    """
    records, _ = read_export_folder(spark, root)
    return visits_of_parsed(parse_raw(records), keep=("path",))
