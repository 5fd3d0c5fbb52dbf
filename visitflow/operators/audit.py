"""Audits of a broker dump: positions, offsets, sizes, keys and repeats.

All of them aggregate on the executors; results are small summary tables.
Whole-row copies of a record (same topic, partition and offset) count once
wherever a report is about positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.times import valid_day
from visitflow.operators.visits import parsed_visits, quarantine
from visitflow.sources.broker import POSITION, distinct_positions, utf8

# Offsets are compared within buckets of 2**OFFSET_BUCKET_BITS positions, so
# that no task ever has to order a whole topic partition.
OFFSET_BUCKET_BITS = 20


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic and partition with rows: first offset, one past the last, and count.

    ``untilOffset`` is exclusive. Copies of a record count once.
    """
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("fromOffset"),
        (F.max("offset") + 1).alias("untilOffset"),
        F.count_distinct("offset").alias("messages"),
    )


def offset_bitmaps(messages: DataFrame) -> DataFrame:
    """The offsets read, as a bitmap for every 32,768 offsets of a topic partition.

    Bitmaps of several batches can be merged, so that copies of a record count once wherever they turn up.
    """
    return messages.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).agg(
        F.min("offset").alias("fromOffset"),
        (F.max("offset") + 1).alias("untilOffset"),
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets"),
    )


def ranges_of_bitmaps(bitmaps: DataFrame, *by: str) -> DataFrame:
    """:func:`offset_ranges` of the messages behind :func:`offset_bitmaps`, for each value of the columns ``by``."""
    merged = bitmaps.groupBy(*by, "topic", "partition", "block").agg(
        F.min("fromOffset").alias("fromOffset"), F.max("untilOffset").alias("untilOffset"), F.bitmap_or_agg("offsets").alias("offsets")
    )
    return merged.groupBy(*by, "topic", "partition").agg(
        F.min("fromOffset").alias("fromOffset"),
        F.max("untilOffset").alias("untilOffset"),
        F.sum(F.bitmap_count("offsets")).alias("messages"),
    )


def daily_offset_ranges(messages: DataFrame, bucket_bits: int = OFFSET_BUCKET_BITS) -> DataFrame:
    """What a consumer that runs once a day reads from each partition, also on days without new messages.

    Runs follow the order of offsets: a message belongs to the day of the latest timestamp up to its own offset.
    Every day from the first to the last of all partitions has a run. ``fromOffset`` is where the run before
    ended. Times are compared within offset buckets and across them, so no task has to order a whole partition.
    """
    place, day = ["topic", "partition"], F.to_date("_latest")
    once = messages.groupBy(*place, "offset").agg(F.max("timestamp").alias("timestamp")).withColumn("_bucket", F.shiftright("offset", bucket_bits))
    earlier = Window.partitionBy(*place).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = once.groupBy(*place, "_bucket").agg(F.max("timestamp").alias("_max")).withColumn("_before", F.max("_max").over(earlier)).drop("_max")
    so_far = Window.partitionBy(*place, "_bucket").orderBy("offset")
    latest = F.greatest(F.max("timestamp").over(so_far), F.col("_before"))
    read = once.join(before, [*place, "_bucket"]).withColumn("_latest", latest).groupBy(*place, day.alias("day")).agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_until"), F.count(F.lit(1)).alias("messages")
    )
    # One row per partition and day from here on.
    span = read.agg(F.sequence(F.min("day"), F.max("day")).alias("_days"))
    days = read.select(*place).distinct().crossJoin(F.broadcast(span)).select(*place, F.explode("_days").alias("day"))
    runs = days.join(read, [*place, "day"], "left")
    by_day = Window.partitionBy(*place).orderBy("day")
    first = F.min("_first").over(Window.partitionBy(*place))
    until = F.coalesce(F.max("_until").over(by_day), first)
    ended = F.coalesce(F.max("_until").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), first)
    return runs.select(
        "day", *place, ended.alias("fromOffset"), until.alias("untilOffset"), F.coalesce("messages", F.lit(0)).alias("messages")
    )


def offset_gaps(messages: DataFrame, bucket_bits: int = OFFSET_BUCKET_BITS) -> DataFrame:
    """Holes in each partition's offset sequence: ``[gapStart, gapEnd)``.

    Neighbours are found inside fixed offset buckets with a window, and across
    bucket edges from a per-bucket summary, so the work splits over many tasks
    even when one partition holds most of the data.
    """
    offsets = messages.select("topic", "partition", "offset").distinct()
    offsets = offsets.withColumn("_bucket", F.shiftright("offset", bucket_bits))
    inner_w = Window.partitionBy("topic", "partition", "_bucket").orderBy("offset")
    inner = (
        offsets.withColumn("_prev", F.lag("offset").over(inner_w))
        .where(F.col("offset") > F.col("_prev") + 1)
        .select("topic", "partition", (F.col("_prev") + 1).alias("gapStart"), F.col("offset").alias("gapEnd"))
    )
    edges = offsets.groupBy("topic", "partition", "_bucket").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    edge_w = Window.partitionBy("topic", "partition").orderBy("_bucket")
    across = (
        edges.withColumn("_prev_hi", F.lag("_hi").over(edge_w))
        .where(F.col("_lo") > F.col("_prev_hi") + 1)
        .select("topic", "partition", (F.col("_prev_hi") + 1).alias("gapStart"), F.col("_lo").alias("gapEnd"))
    )
    return inner.unionByName(across)


def partition_skew(messages: DataFrame) -> DataFrame:
    """Messages and bytes per topic partition, share of the topic and rank in it.

    Lengths are taken before copies are dropped, so no message body is shuffled.
    """
    sized = messages.select(*POSITION, F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"))
    per_partition = distinct_positions(sized).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_bytes").cast("long").alias("bytes"),
    )
    topic_w = Window.partitionBy("topic")
    rank_w = Window.partitionBy("topic").orderBy(F.col("messages").desc(), F.col("partition").asc())
    return per_partition.select(
        "topic",
        "partition",
        "messages",
        "bytes",
        (F.col("messages") / F.sum("messages").over(topic_w)).alias("share"),
        F.row_number().over(rank_w).alias("rank"),
    )


def message_size_stats(messages: DataFrame) -> DataFrame:
    """Value sizes per topic and UTC day, with the number of null values.

    Sizes are taken before copies are dropped, so the shuffle carries
    positions and lengths rather than message bodies.
    """
    size = F.col("_bytes")
    sized = messages.select(*POSITION, "timestamp", F.octet_length("value").alias("_bytes"))
    return (
        distinct_positions(sized)
        .withColumn("day", F.to_date("timestamp"))
        .groupBy("topic", "day")
        .agg(
            F.count("_bytes").alias("messages"),
            F.min(size).cast("int").alias("minBytes"),
            F.max(size).cast("int").alias("maxBytes"),
            F.avg(size).alias("avgBytes"),
            F.count_if(F.col("_bytes").isNull()).alias("nulls"),
        )
        .where(F.col("messages") > 0)
    )


def exact_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Records stored more than once: same topic, key and value (null keys alike).

    ``copies`` counts rows, ``offsets`` distinct positions among them, so a
    redelivery at a new offset and a stored copy are told apart. Counting
    runs on a SHA-256 of the value, so those shuffles carry hashes and
    positions; message bodies are fetched afterwards only for duplicated
    records (a semi join that AQE broadcasts when the duplicate set is small).
    """
    keys = ["topic", "key", "_h"]
    present = messages.where(F.col("value").isNotNull()).withColumn("_h", F.sha2(F.col("value"), 256))
    per_position = present.groupBy(*keys, "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        per_position.groupBy(*keys)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("offsets"))
        .where(F.col("copies") > 1)
    )
    same = [present[c].eqNullSafe(counts[c]) for c in keys]
    bodies = present.join(counts, same, "left_semi").groupBy(*keys).agg(F.first("value").alias("value"))
    joined = counts.join(bodies, [counts[c].eqNullSafe(bodies[c]) for c in keys])
    return joined.select(
        counts["topic"], utf8(counts["key"]).alias("key"), utf8(bodies["value"]).alias("value"), "copies", "offsets"
    )


def key_mismatch(visit_messages: DataFrame) -> DataFrame:
    """Visit messages whose key (``""`` if null) differs from the visit id inside."""
    parsed = parsed_visits(visit_messages, keep=(*POSITION, "key"))
    key_text = F.coalesce(utf8("key"), F.lit(""))
    return (
        parsed.where(key_text != F.col("visitId"))
        .select(*POSITION, key_text.alias("key"), "visitId")
        .dropDuplicates(list(POSITION))
    )


def repeated_keys(rows: DataFrame, key: str = "visitId") -> DataFrame:
    """Keys (``""`` left out) that occur in more than one row, with their count."""
    return rows.where(F.col(key) != "").groupBy(key).count().where(F.col("count") > 1)


def rows_with_repeated_key(rows: DataFrame, key: str = "visitId") -> DataFrame:
    """Every row whose key (``""`` left out) occurs in more than one row.

    A semi join against :func:`repeated_keys`; the repeated keys side is
    planned by AQE (broadcast when it is small, sort-merge otherwise).
    """
    keyed = rows.where(F.col(key) != "")
    return keyed.join(repeated_keys(keyed, key).select(key), key, "left_semi")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's position per partition: the commit with the latest time."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", "committed_at").alias("committed")
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Lag of each group on every partition of the topics it has committed on."""
    ends = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("endOffset")
    )
    group_topics = commits.select("group_id", "topic").distinct()
    pairs = group_topics.join(ends, "topic")
    joined = pairs.join(latest_commits(commits), ["group_id", "topic", "partition"], "left")
    c, end, first = F.col("committed"), F.col("endOffset"), F.col("_first")
    lag = F.when(c.isNull() | (c < first), end - first).otherwise(F.greatest(end - c, F.lit(0)))
    status = (
        F.when(c.isNull(), "none").when(c > end, "ahead").when(c < first, "expired").otherwise("ok")
    )
    return joined.select("group_id", "topic", "partition", "endOffset", "committed", lag.alias("lag"), status.alias("status"))


def group_start_positions(commits: DataFrame, messages: DataFrame, group: str, topics: list[str]) -> DataFrame:
    """Where a group resumes on each partition of its topics.

    Its latest commit (``commits`` may be the positions that the group itself recorded), unless there is none or it lies outside the partition's
    offsets (first to last + 1); then the partition's first offset.
    """
    mine = commits.where((F.col("group_id") == group) & F.col("topic").isin(topics))
    bounds = messages.where(F.col("topic").isin(topics)).groupBy("topic", "partition").agg(
        F.min("offset").alias("_first"), F.max("offset").alias("_last")
    )
    latest = latest_commits(mine).drop("group_id")
    joined = bounds.join(latest, ["topic", "partition"], "left")
    c = F.col("committed")
    valid = c.isNotNull() & (c >= F.col("_first")) & (c <= F.col("_last") + 1)
    return joined.select("topic", "partition", F.when(valid, c).otherwise(F.col("_first")).alias("startOffset"))


# Delivery delay bands in whole hours after the end of the visit's day.
DELAY_BANDS = (("0-1h", 0, 0), ("1-24h", 1, 23), ("1-7d", 24, 167), ("7d+", 168, None))


def delay_band(hours: Column) -> Column:
    expr = F.when(hours < 0, F.lit("same day"))
    for label, lo, hi in DELAY_BANDS:
        cond = (hours >= lo) if hi is None else hours.between(lo, hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def late_deliveries(visit_messages: DataFrame) -> DataFrame:
    """Visit messages per topic and delay band (broker time after the visit's day ended)."""
    rows = parsed_visits(visit_messages, keep=(*POSITION, "timestamp")).dropDuplicates(list(POSITION))
    day = valid_day(F.col("serverDate"))
    day_end_micros = F.unix_micros(F.to_timestamp(F.date_add(day, 1)))
    hours = F.floor((F.unix_micros("timestamp") - day_end_micros) / F.lit(3_600_000_000))
    return (
        rows.where(day.isNotNull())
        .groupBy("topic", delay_band(hours).alias("band"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


# Visit fields and the fallback each takes when the message lacks a value.
SENTINEL_FIELDS = (
    ("visitId", ""),
    ("serverDate", ""),
    ("countryCode", ""),
    ("device", ""),
    ("serverHour", -1),
    ("localHour", -1),
    ("duration", -1),
)


def sentinel_report(visits: DataFrame) -> DataFrame:
    """Per field, how many visit records carry the fallback instead of data.

    One aggregation computes every count; ``stack`` turns it into rows.
    """
    counts = [F.count(F.lit(1)).alias("rows")]
    counts += [F.count_if(F.col(name) == F.lit(value)).alias(f"f_{name}") for name, value in SENTINEL_FIELDS]
    counts += [
        F.sum(F.size(F.filter("urls", lambda u: u == ""))).cast("long").alias("f_urls"),
        F.sum(F.size("urls")).cast("long").alias("n_urls"),
    ]
    totals = visits.agg(*counts)
    names = [name for name, _ in SENTINEL_FIELDS]
    pairs = ", ".join(f"'{n}', f_{n}, rows" for n in names) + ", 'urls', f_urls, n_urls"
    stacked = totals.select("rows", F.expr(f"stack({len(names) + 1}, {pairs}) as (field, fallbacks, base)"))
    base = F.coalesce(F.col("base"), F.lit(0))
    return stacked.select(
        "field",
        F.col("rows").cast("long").alias("rows"),
        F.coalesce(F.col("fallbacks"), F.lit(0)).cast("long").alias("fallbacks"),
        F.when(base > 0, F.col("fallbacks") / base).otherwise(F.lit(0.0)).alias("share"),
    )


def parse_quarantine(visit_messages: DataFrame) -> DataFrame:
    """Visit messages that are null or not well-formed, once per position."""
    bad = quarantine(visit_messages, keep=(*POSITION, "key"))
    return bad.select(*POSITION, utf8("key").alias("key"), "reason").dropDuplicates(list(POSITION))
