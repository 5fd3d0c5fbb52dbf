"""XML export files -> one record per visit.

An export is an ``<?xml ...?>`` line, ``<result>``, the visits (a visit
starts at a line that is exactly a tab then ``<row>``) and ``</result>``.
Framing runs on each file's text with built-in string functions (JVM side):

1. lines end at LF; a CR before LF and a leading byte-order mark are
   dropped, and a final line break adds no empty line;
2. lines starting with ``<?xml``, ``<result`` or ``</result>`` are dropped;
3. records are cut at each record-start line, up to the next one or the end;
4. each record line loses its first character (one indent level); lines are
   joined by LF.

A file whose lines before its first record contain ``<row`` (such as a file
indented with spaces) cannot be framed and is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.visits import RAW, STATUS, parse_raw, visits_of_parsed

REJECT_REASON = "record markup before the first record start"


def normalized_text(content: Column) -> Column:
    """The file as LF-terminated lines: BOM dropped, CR before LF dropped.

    Every line, the last one included, ends with exactly one LF, so lines can
    be matched and removed with line-anchored patterns. An empty file stays empty.
    """
    text = F.regexp_replace(content, "^\ufeff", "")
    text = F.regexp_replace(text, "\r(\n|\\z)", "$1")
    text = F.when(text.endswith("\n") | (text == ""), text).otherwise(F.concat(text, F.lit("\n")))
    return text


# Whole lines of the export wrapper (patterns in UNIX_LINES + MULTILINE mode).
WRAPPER_LINE = "(?md)^(?:<\\?xml|<result|</result>)[^\n]*\n"
# Zero-width cut before each record-start line.
RECORD_CUT = "(?md)(?=^\t<row>\n)"


def frame_export(
    files: DataFrame, content: str = "content", path: str = "path", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per file: ``path``, ``records`` (array of record texts), ``rejected`` and ``keep``.

    Linear-time regular expressions over the file text: wrapper lines are
    removed, the text is cut before every record-start line (the first piece
    is the header, which starts with an extra LF so that it always exists),
    and each record loses the first character of every line and its final
    LF. Rejected files get an empty record list.
    """
    body = F.regexp_replace(normalized_text(F.col(content)), WRAPPER_LINE, "")
    pieces = F.split(F.concat(F.lit("\n"), body), RECORD_CUT, -1)
    framed = files.select(F.col(path).alias("path"), *keep, pieces.alias("_pieces"))
    rejected = F.get("_pieces", 0).contains("<row")
    chunks = F.slice("_pieces", 2, F.greatest(F.size("_pieces") - 1, F.lit(0)))
    records = F.transform(
        chunks,
        lambda chunk: F.regexp_replace(F.regexp_replace(chunk, "(?md)^[^\n]", ""), "\n\\z", ""),
    )
    records = F.when(rejected, F.array().cast("array<string>")).otherwise(records)
    return framed.select("path", *keep, records.alias("records"), rejected.alias("rejected"))


def record_key(record: Column) -> Column:
    """Text between the record's first ``<idVisit>`` and the next ``</idVisit>``, else ``""``."""
    return F.regexp_extract(record, r"(?s)<idVisit>(.*?)</idVisit>", 1)


def export_records(files: DataFrame, content: str = "content", path: str = "path") -> DataFrame:
    """One row per framed record: ``path``, ``record`` (ordinal in file) and ``value``."""
    framed = frame_export(files, content, path)
    return framed.select("path", F.posexplode("records").alias("record", "value"))


def rejected_files(files: DataFrame, content: str = "content", path: str = "path") -> DataFrame:
    """Files that cannot be framed, with a reason."""
    framed = frame_export(files, content, path)
    return framed.where("rejected").select("path", F.lit(REJECT_REASON).alias("reason"))


def export_messages(files: DataFrame, topic: str = "visit-log", content: str = "content", path: str = "path") -> DataFrame:
    """Keyed messages, one per record: ``topic``, ``key``, ``value``, ``path``."""
    records = export_records(files, content, path)
    return records.select(F.lit(topic).alias("topic"), record_key(F.col("value")).alias("key"), "value", "path")


def export_visits(files: DataFrame, content: str = "content", path: str = "path") -> DataFrame:
    """Visit records of every well-formed record, with the file it came from."""
    parsed = parse_raw(export_records(files, content, path))
    return visits_of_parsed(parsed, keep=("path",))


def lacking_visits(found: DataFrame, published: DataFrame) -> DataFrame:
    """Visits of export records (``visitId, value, path, record, modified_at``) that ``published`` lacks.

    One row per visit, from the file changed last (ties: smaller path, then the earlier record).
    """
    rows = found.where(F.col("visitId") != "").select("visitId", "value", "path", "record", "modified_at")
    order = Window.partitionBy("visitId").orderBy(F.col("modified_at").desc(), "path", "record")
    newest = rows.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")
    return newest.join(published.where(F.col("visitId") != "").select("visitId").distinct(), "visitId", "left_anti")


def export_quarantine(files: DataFrame, content: str = "content", path: str = "path") -> DataFrame:
    """Records that are not well-formed XML, with path, ordinal and reason."""
    parsed = parse_raw(export_records(files, content, path))
    return parsed.where(F.col("_status") != "ok").select("path", "record", F.col("_status").alias("reason"), "value")


def export_inventory(files: DataFrame) -> DataFrame:
    """Per file: framing status, records, malformed records, server dates, length check.

    Each record is a row of its own while it is parsed, so no task holds the parsed visits of a whole file.
    """
    framed = frame_export(files.withColumn("bytesOk", F.col("length") == F.octet_length("content")), keep=("bytesOk",))
    parsed = parse_raw(framed.select("path", "rejected", "bytesOk", F.explode_outer("records").alias("value")))
    date = F.when(F.col(STATUS) == "ok", F.get(F.col(RAW)["serverDate"], 0))
    totals = parsed.withColumn("date", F.when(date != "", date)).groupBy("path", "rejected", "bytesOk").agg(
        F.count("value").alias("records"),
        F.count_if(F.col(STATUS) == "malformed").alias("bad"),
        F.min("date").alias("firstDate"),
        F.max("date").alias("lastDate"),
    )
    status = F.when(F.col("rejected"), "rejected").when(F.col("records") == 0, "empty").otherwise("ok")
    return totals.select("path", status.alias("status"), "records", "bad", "firstDate", "lastDate", "bytesOk")
