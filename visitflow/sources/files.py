"""Plain text files as lines paired with their file."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def decoded_path(path: Column) -> Column:
    """A file's path as it is named; Spark reports it with blanks and other characters as ``%20`` and so on."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def lines_with_path(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root``, with the file's path below ``root``.

    Lines end at LF; a CR before the LF is dropped; a last line without LF
    counts; an empty file gives no line; blank lines are kept as ``""``.
    Large files are split across tasks by the text source.
    """
    base = root.rstrip("/")
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(base)
    below = re.escape(base.removeprefix("file:")) + "(/.*)$"
    return lines.select(
        decoded_path(F.regexp_extract(F.col("_metadata.file_path"), below, 1)).alias("name"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
