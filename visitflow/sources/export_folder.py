"""Export files landed as text, framed line by line so one large file spreads over many tasks.

Spark's text source splits a large file into byte ranges, each read by its
own task, and a line belongs to the split where it starts. Records are
numbered without ordering a whole file in one place:

1. each line gets its split start and its rank within the split
   (``monotonically_increasing_id`` grows along a task's rows);
2. a small table with a row per split holds the number of record starts in
   all earlier splits of the file (a prefix sum), and if the file is rejected;
3. that number, plus a running count of record-start lines inside the split,
   gives every line its record number;
4. lines are grouped by (file, record) and joined in order.

Line rules equal :mod:`visitflow.operators.exports`: CR before LF dropped,
a leading byte-order mark ignored, wrapper lines dropped, a record starts at
a line that is exactly a tab then ``<row>``, record lines lose their first
character, and a file with ``<row`` before its first record is rejected.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.operators.exports import REJECT_REASON
from visitflow.sources.files import decoded_path

RECORD_START = "\t<row>"
WRAPPER_PREFIXES = ("<?xml", "<result", "</result>")


def with_file_columns(lines: DataFrame) -> DataFrame:
    """Keep the text source's file path and split start beside each line."""
    return lines.select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("file_block"),
    )


def export_lines(lines: DataFrame, root: str) -> DataFrame:
    """Rows of ``value, file_path, file_block`` as ``path, block, idx, line``."""
    below = re.escape(root.rstrip("/").removeprefix("file:")) + "(/.*)$"
    block = F.col("file_block")
    text = F.regexp_replace("value", "\r$", "")
    text = F.when(block == 0, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    out = lines.select(
        decoded_path(F.regexp_extract(F.col("file_path"), below, 1)).alias("path"),
        block.alias("block"),
        F.monotonically_increasing_id().alias("idx"),
        text.alias("line"),
    )
    wrapper = F.lit(False)
    for prefix in WRAPPER_PREFIXES:
        wrapper = wrapper | F.col("line").startswith(prefix)
    return out.where(~wrapper)


def file_splits(lines: DataFrame) -> DataFrame:
    """One row per split of a file: ``path, block``, records that start in ``earlier`` splits, and if the file is ``rejected``.

    A record start has ``<row`` in it, so a file is rejected if its first such line is not one.
    """
    start, row = F.col("line") == RECORD_START, F.col("line").contains("<row")
    splits = lines.groupBy("path", "block").agg(
        F.count_if(start).alias("_starts"),
        F.min(F.when(start, F.col("idx"))).alias("_first_start"),
        F.min(F.when(row, F.col("idx"))).alias("_first_row"),
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("earlier", F.coalesce(F.sum("_starts").over(before), F.lit(0)))
    stray = (F.col("earlier") == 0) & ~F.col("_first_row").eqNullSafe(F.col("_first_start"))
    return splits.select("path", "block", "earlier", F.bool_or(stray).over(Window.partitionBy("path")).alias("rejected"))


def number_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``record`` to the lines of ``splits``: 0 for lines before a file's first record, then 1, 2, ..."""
    start = (F.col("line") == RECORD_START).cast("long")
    in_block = Window.partitionBy("path", "block").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    local = lines.withColumn("_local", F.sum(start).over(in_block))
    numbered = local.join(splits.select("path", "block", "earlier"), ["path", "block"])
    return numbered.withColumn("record", F.col("earlier") + F.col("_local")).drop("earlier", "_local")


def frame_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records (``path, record, value``) and rejected files (``path, reason``)."""
    splits = file_splits(lines)
    rejected = splits.where("rejected").select("path").distinct().withColumn("reason", F.lit(REJECT_REASON))
    body = number_records(lines, splits.where("not rejected")).where(F.col("record") > 0).select(
        "path", "record", F.struct("block", "idx", F.substring("line", 2, 1 << 30).alias("text")).alias("_l")
    )
    records = body.groupBy("path", "record").agg(F.array_sort(F.collect_list("_l")).alias("_ls"))
    return records.select("path", "record", F.array_join(F.transform("_ls", lambda x: x["text"]), "\n").alias("value")), rejected


def read_export_folder(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Frame every export file below ``root``: (records, rejected files)."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(root.rstrip("/"))
    return frame_lines(export_lines(with_file_columns(lines), root))
