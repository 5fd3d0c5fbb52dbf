"""Parse XML visit messages into visit records.

One ``from_xml`` per message, with every leaf declared as a list of texts:

- the first of repeated tags wins (element 0),
- text is entity-decoded, CDATA is text, nothing is trimmed,
- fields come from direct children of the root, whatever its name,
- absent fields take a sentinel (``""``, ``-1``, ``0``, ``[]``), never null.

A value that is null or not one well-formed XML document is not a visit: it is
routed to a quarantine with its position and a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.xml_fields import (
    action_full_url,
    action_rows,
    action_types,
    action_urls,
    first_int,
    first_text,
    flat_text,
)
from visitflow.schemas import CORRUPT_COLUMN, RAW_VISIT, VISIT_COLUMNS, VISIT_FACT_COLUMNS

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "ignoreSurroundingSpaces": "false",
}

# What may stand before and after the root: blanks, comments and processing instructions. The
# possessive repeats (``++``, ``*+``) run as loops. A plain ``(...)*`` takes a stack frame for each
# round, so one message with some thousand blanks or comments would end the whole process.
MISC = r"(?:[ \t\r\n]++|<!--.*?-->|<\?.*?\?>)*+"
QUOTED = r"""\"[^\"]*+\"|'[^']*+'"""
DOCTYPE = (
    rf"<!DOCTYPE(?:[^\[\"'>]++|{QUOTED})*+"
    rf"(?:\[(?:[^\]\"'<]++|{QUOTED}|<!--.*?-->|<\?.*?\?>|<(?!!--|\?))*+\][ \t\r\n]*+)?+>"
)
PROLOG = rf"(?s)\A\uFEFF?+{MISC}(?:{DOCTYPE}{MISC})?+"
# A document with its root: an empty element, or one from its start tag to its end tag.
EMPTY_ROOT = rf"{PROLOG}<[^\s/>!?]++((?:\s[^<]*)?/>{MISC})\z"
FILLED_ROOT = rf"{PROLOG}<([^\s/>!?]++)([\s>].*</)\1(\s*+>{MISC})\z"

# from_xml reads the first element and ignores what follows. Inside this wrapper it sees
# every element and all text beside them.
WRAPPED = T.StructType(
    [
        T.StructField("row", T.ArrayType(T.StructType([f for f in RAW_VISIT.fields if f.name != CORRUPT_COLUMN]))),
        T.StructField("_VALUE", T.StringType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

RAW = "_visit"
PLAIN_DEVICE = "_plain_device"
ACTIONS = "_actions"
STATUS = "_status"


def parse_raw(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed tree ``_visit`` and ``_status`` (``ok``, ``null``, ``malformed``).

    The tree passes through a one-element ``explode``: filters on the status
    then stay above the parse instead of being pushed below it, where each
    would evaluate ``from_xml`` again.
    """
    text = F.col(value).cast("string")
    # A prolog can't stand inside the wrapper, and the root gets the name that its layout expects.
    bare = F.regexp_replace(F.regexp_replace(text, EMPTY_ROOT, "<row$1"), FILLED_ROOT, "<row$2row$3")
    body = F.when(text.rlike(r"\A<row[\s/>]"), text).otherwise(bare)
    document = F.from_xml(F.concat(F.lit("<doc>"), body, F.lit("</doc>")), WRAPPED, XML_OPTIONS)
    parsed = messages.withColumn("_doc", F.explode(F.array(document)))
    whole = (F.size("_doc.row") == 1) & (F.trim(F.coalesce("_doc._VALUE", F.lit(""))) == "") & F.col(f"_doc.{CORRUPT_COLUMN}").isNull()
    status = (
        F.when(F.col(value).isNull(), F.lit("null"))
        .when(F.coalesce(whole, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
    plain = text.rlike(r"<deviceType>[^<]*</deviceType>")
    return parsed.withColumns({RAW: F.get("_doc.row", 0), STATUS: status, PLAIN_DEVICE: plain}).drop("_doc")


def _record_columns(raw: Column, actions: Column) -> list[Column]:
    return [
        first_text(raw["idVisit"]).alias("visitId"),
        first_text(raw["serverDate"]).alias("serverDate"),
        first_int(raw["visitServerHour"]).alias("serverHour"),
        first_int(raw["visitLocalHour"]).alias("localHour"),
        F.upper(first_text(raw["countryCode"])).alias("countryCode"),
        # Markup that was escaped is text; only real child elements are flattened.
        F.when(F.col(PLAIN_DEVICE), first_text(raw["deviceType"])).otherwise(flat_text(raw["deviceType"])).alias("device"),
        first_int(raw["visitDuration"]).alias("duration"),
        F.size(actions).alias("nbUrl"),
        action_urls(actions).alias("urls"),
    ]


def _fact_extra_columns(raw: Column, actions: Column) -> list[Column]:
    return [
        first_int(raw["idSite"]).alias("idSite"),
        first_text(raw["visitorId"]).alias("visitorId"),
        first_text(raw["userId"]).alias("userId"),
        first_text(raw["referrerType"]).alias("referrerType"),
        first_int(raw["visitConverted"]).alias("converted"),
        action_types(actions).alias("actionTypes"),
    ]


def _with_actions(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(ACTIONS, action_rows(F.col(RAW)))


def visits_of_parsed(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Visit records of the well-formed rows of a :func:`parse_raw` result."""
    ok = _with_actions(parsed.where(F.col(STATUS) == "ok"))
    return ok.select(*keep, *_record_columns(F.col(RAW), F.col(ACTIONS)))


def parsed_visits(messages: DataFrame, keep: tuple[str, ...] = (), value: str = "value") -> DataFrame:
    """Parse messages and return ``keep`` columns followed by the nine visit columns.

    Only well-formed messages give rows; see :func:`quarantine` for the rest.
    """
    return visits_of_parsed(parse_raw(messages, value), keep)


def parsed_visit_details(messages: DataFrame, keep: tuple[str, ...] = (), value: str = "value") -> DataFrame:
    """Like :func:`parsed_visits` with the wide columns of the visit table.

    Adds ``idSite``, ``visitorId``, ``userId``, ``referrerType``, ``converted``,
    ``actionTypes`` and, for jobs that look inside actions, ``actions`` (each
    action's full url, type, timestamp and generationTime texts).
    """
    parsed = _with_actions(parse_raw(messages, value).where(F.col(STATUS) == "ok"))
    raw, actions = F.col(RAW), F.col(ACTIONS)
    details = F.transform(
        actions,
        lambda a: F.struct(
            action_full_url(a).alias("url"),
            first_text(a["type"]).alias("type"),
            F.get(a["timestamp"], 0).alias("timestamp"),
            F.get(a["generationTime"], 0).alias("generationTime"),
        ),
    ).alias("actions")
    return parsed.select(*keep, *_record_columns(raw, actions), *_fact_extra_columns(raw, actions), details)


def quarantine(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset"), value: str = "value") -> DataFrame:
    """Messages that are not visits, with ``reason`` ``null`` or ``malformed``."""
    parsed = parse_raw(messages, value)
    return parsed.where(F.col(STATUS) != "ok").select(*keep, F.col(STATUS).alias("reason"))


def latest_per_visit(visits: DataFrame, order: tuple[str, ...] = ("timestamp", "partition", "offset")) -> DataFrame:
    """One row per non-empty visitId: the delivery that sorts last by ``order``.

    ``row_number() = 1`` lets Spark insert a per-partition group limit before
    the shuffle, so redeliveries are reduced map-side.
    """
    w = Window.partitionBy("visitId").orderBy(*[F.col(c).desc() for c in order])
    return (
        visits.where(F.col("visitId") != "")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def earliest_per_visit(visits: DataFrame, order: tuple[str, ...] = ("timestamp", "partition", "offset")) -> DataFrame:
    """One row per non-empty visitId: the delivery that sorts first by ``order``."""
    w = Window.partitionBy("visitId").orderBy(*[F.col(c).asc() for c in order])
    return (
        visits.where(F.col("visitId") != "")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def visit_records(messages: DataFrame) -> DataFrame:
    """The nine-field visit record of each well-formed message, nothing else."""
    return parsed_visits(messages).select(*VISIT_COLUMNS)


def visit_facts_from(messages: DataFrame, with_actions: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The wide visit table: one current row per visit (latest delivery).

    ``keep`` adds columns of that delivery's position: ``timestamp``, ``partition`` or ``offset``.
    """
    detailed = parsed_visit_details(messages, keep=("timestamp", "partition", "offset"))
    latest = latest_per_visit(detailed)
    cols = [*VISIT_FACT_COLUMNS, *keep] + (["actions"] if with_actions else [])
    return latest.select(*cols)
