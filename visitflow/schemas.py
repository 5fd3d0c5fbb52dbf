"""Record layouts used throughout the library.

Every reader declares its schema; nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
TEXTS = T.ArrayType(T.StringType())

# Topics carried by the broker.
VISIT_TOPICS = ("visit-log", "visit-log-backfill")
LINES_TOPIC = "connect-lines"

# A broker record, as Spark's Kafka source delivers it.
BROKER_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", STR),
        T.StructField("partition", INT),
        T.StructField("offset", LONG),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", INT),
    ]
)

# Direct children of a visit's root element that jobs read. Every leaf is
# declared as a list of texts so that the first of repeated tags can be taken
# (a scalar declaration would keep the last one).
VISIT_LEAVES = (
    "idVisit",
    "serverDate",
    "visitServerHour",
    "visitLocalHour",
    "countryCode",
    "deviceType",
    "visitDuration",
    "idSite",
    "visitorId",
    "userId",
    "referrerType",
    "visitConverted",
)

# Children of one action row that jobs read.
ACTION_LEAVES = ("url", "type", "timestamp", "generationTime")

ACTION_ROW = T.StructType([T.StructField(name, TEXTS) for name in ACTION_LEAVES])

CORRUPT_COLUMN = "_corrupt_record"

RAW_VISIT = T.StructType(
    [T.StructField(name, TEXTS) for name in VISIT_LEAVES]
    + [
        T.StructField(
            "actionDetails",
            T.ArrayType(T.StructType([T.StructField("row", T.ArrayType(ACTION_ROW))])),
        ),
        T.StructField(CORRUPT_COLUMN, STR),
    ]
)

# The nine-field visit record that the index receives.
VISIT_RECORD = T.StructType(
    [
        T.StructField("visitId", STR, False),
        T.StructField("serverDate", STR, False),
        T.StructField("serverHour", INT, False),
        T.StructField("localHour", INT, False),
        T.StructField("countryCode", STR, False),
        T.StructField("device", STR, False),
        T.StructField("duration", INT, False),
        T.StructField("nbUrl", INT, False),
        T.StructField("urls", T.ArrayType(STR, False), False),
    ]
)
VISIT_COLUMNS = tuple(f.name for f in VISIT_RECORD.fields)

# The wide visit table (one current row per visit) that reports read.
VISIT_FACT = T.StructType(
    [
        VISIT_RECORD["visitId"],
        T.StructField("idSite", INT, False),
        T.StructField("visitorId", STR, False),
        T.StructField("userId", STR, False),
        T.StructField("referrerType", STR, False),
        T.StructField("converted", INT, False),
        *VISIT_RECORD.fields[1:],
        T.StructField("actionTypes", T.ArrayType(STR, False), False),
    ]
)
VISIT_FACT_COLUMNS = tuple(f.name for f in VISIT_FACT.fields)

# A raw message in the archive, under its UTC day.
ARCHIVED_MESSAGE = T.StructType(
    [
        *[BROKER_RECORD[c] for c in ("topic", "partition", "offset", "key", "value", "timestamp")],
        T.StructField("day", T.DateType()),
    ]
)

# A JSON envelope written by a connector: the schema member is ignored.
ENVELOPE = T.StructType(
    [
        T.StructField(
            "schema",
            T.StructType([T.StructField("type", STR), T.StructField("optional", T.BooleanType())]),
        ),
        T.StructField("payload", STR),
    ]
)

OFFSET_RANGE = T.StructType(
    [
        T.StructField("topic", STR),
        T.StructField("partition", INT),
        T.StructField("fromOffset", LONG),
        T.StructField("untilOffset", LONG),
    ]
)
