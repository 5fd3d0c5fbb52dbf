"""Export files landing in a watched folder, streamed into the visit table.

The file source records every file it has processed in its checkpoint, so
each file is framed and parsed once, also across restarts. Files are read as
lines, so a large file is split over many tasks, and framed exactly as a
batch export (:mod:`visitflow.sources.export_folder`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitflow.operators.visits import STATUS, parse_raw, visits_of_parsed
from visitflow.sinks.writers import write_batch, writer_id
from visitflow.sources.export_folder import export_lines, frame_lines, with_file_columns
from visitflow.streaming.common import RunOptions, StreamTargets, run_batches


def watch_export_folder(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the lines of each new file below ``folder``, with file path and split start."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_file_columns(reader.load(folder.rstrip("/")))


def start_export_files(
    lines: DataFrame, folder: str, targets: StreamTargets, options: RunOptions = RunOptions()
) -> StreamingQuery:
    """Frame, parse and write the visits of each new export file below ``folder``.

    Malformed records go to the quarantine target with path and reason;
    rejected files are listed there with reason ``rejected``.
    """
    writer = writer_id(targets.checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = export_lines(batch, folder).persist()
        records, rejected = frame_lines(lines)
        parsed = parse_raw(records).persist()
        try:
            write_batch(visits_of_parsed(parsed, keep=("path",)), targets.output, batch_id, writer)
            if targets.quarantine:
                bad = parsed.where(F.col(STATUS) != "ok").select("path", "record", F.col(STATUS).alias("reason"))
                files = rejected.select("path", F.lit(None).cast("long").alias("record"), F.lit("rejected").alias("reason"))
                write_batch(bad.unionByName(files), targets.quarantine, batch_id, writer)
        finally:
            parsed.unpersist()
            lines.unpersist()

    return run_batches(lines, each_batch, targets.checkpoint, options, name=f"export_files_{writer}")
