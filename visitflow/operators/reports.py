"""Traffic reports over the visit table (one current row per visit).

Every report is a grouped aggregation with map-side partial aggregation, so
a hot group (one crawler visitor holds a tenth of all visits) is reduced in
each task before the shuffle. Shares are computed on the small aggregated
tables with windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.times import valid_day

# Visit duration bands in seconds: (label, lowest, highest); open ends are None.
DURATION_BANDS = (
    ("0", 0, 0),
    ("1-10", 1, 10),
    ("11-30", 11, 30),
    ("31-60", 31, 60),
    ("61-180", 61, 180),
    ("181-600", 181, 600),
    ("601-1800", 601, 1800),
    ("1801+", 1801, None),
)


def share(flag: Column) -> Column:
    """Share of rows where ``flag`` holds, as a double."""
    return F.avg(F.when(flag, 1.0).otherwise(0.0))


def nonempty(col: str) -> Column:
    """The column's value, or null when it is ``""`` (so distinct counts skip it)."""
    return F.when(F.col(col) != "", F.col(col))


def trimmed(col: str | Column) -> Column:
    """Text without surrounding white space; inner runs are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def daily_site_summary(facts: DataFrame) -> DataFrame:
    return facts.groupBy("idSite", "serverDate").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(nonempty("visitorId")).alias("visitors"),
        F.sum("nbUrl").cast("long").alias("actions"),
        F.avg(F.when(F.col("duration") >= 0, F.col("duration"))).alias("avgDuration"),
        share(F.col("nbUrl") == 1).alias("bounceRate"),
        share(F.col("converted") == 1).alias("conversionRate"),
    )


def most_frequent_visitor(facts: DataFrame) -> DataFrame:
    """One row: the visitorId with most visits (ties: smallest id)."""
    return (
        facts.groupBy("visitorId")
        .count()
        .orderBy(F.col("count").desc(), F.col("visitorId").asc())
        .limit(1)
        .select("visitorId", F.lit(True).alias("_hot"))
    )


def hourly_traffic(facts: DataFrame) -> DataFrame:
    """Visits and actions per server date and hour, and the top visitor's share.

    The top visitor is a single row (``limit(1)``), so joining it is a
    broadcast of a table whose size is fixed.
    """
    flagged = facts.join(F.broadcast(most_frequent_visitor(facts)), "visitorId", "left")
    return flagged.groupBy("serverDate", "serverHour").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("nbUrl").cast("long").alias("actions"),
        share(F.col("_hot").isNotNull()).alias("hotShare"),
    )


def country_device_mix(facts: DataFrame) -> DataFrame:
    counts = facts.groupBy(trimmed("countryCode").alias("country"), "device").agg(F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy("country")
    return counts.withColumn("share", F.col("visits") / F.sum("visits").over(w))


def local_hour_offset(facts: DataFrame) -> DataFrame:
    valid = facts.where(
        F.col("serverHour").between(0, 23) & F.col("localHour").between(0, 23)
    ).withColumn("country", trimmed("countryCode"))
    valid = valid.where(F.col("country") != "")
    per_offset = valid.groupBy(
        "country", F.pmod(F.col("localHour") - F.col("serverHour"), F.lit(24)).alias("offset")
    ).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("country")
    best = Window.partitionBy("country").orderBy(F.col("n").desc(), F.col("offset").asc())
    return (
        per_offset.withColumn("visits", F.sum("n").over(w))
        .withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("country", "visits", F.col("offset").cast("int").alias("offset"), (F.col("n") / F.col("visits")).alias("agreement"))
    )


def duration_band(duration: Column) -> Column:
    expr = F.when(duration < 0, F.lit("unknown"))
    for label, lo, hi in DURATION_BANDS:
        cond = duration >= lo if hi is None else duration.between(lo, hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def duration_histogram(facts: DataFrame) -> DataFrame:
    return facts.groupBy("device", duration_band(F.col("duration")).alias("band")).agg(F.count(F.lit(1)).alias("visits"))


def visitor_summary(facts: DataFrame) -> DataFrame:
    return (
        facts.where(F.col("visitorId") != "")
        .groupBy("visitorId")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct(nonempty("serverDate")).alias("days"),
            F.sum("nbUrl").cast("long").alias("actions"),
            F.count_if(F.col("converted") == 1).alias("conversions"),
            F.min(nonempty("serverDate")).alias("firstDate"),
            F.max(nonempty("serverDate")).alias("lastDate"),
            F.count_distinct(F.when(F.col("idSite") != -1, F.col("idSite"))).alias("sites"),
        )
    )


def with_returning(facts: DataFrame, per_site: bool) -> DataFrame:
    """Add ``_returning``: the visitor had a visit on an earlier serverDate.

    First dates are a grouped aggregate joined back on the visitor; AQE splits
    the hot visitor's join partition (skew join), so no task holds it alone.
    Visits without visitorId or serverDate are never returning.
    """
    keys = ["visitorId", "idSite"] if per_site else ["visitorId"]
    known = (F.col("visitorId") != "") & (F.col("serverDate") != "")
    firsts = facts.where(known).groupBy(*keys).agg(F.min("serverDate").alias("_first"))
    joined = facts.join(firsts, keys, "left")
    returning = F.coalesce(known & (F.col("serverDate") > F.col("_first")), F.lit(False))
    return joined.withColumn("_returning", returning).drop("_first")


def returning_visitors(facts: DataFrame) -> DataFrame:
    known = facts.where((F.col("visitorId") != "") & (F.col("serverDate") != ""))
    flagged = with_returning(known, per_site=True)
    return flagged.groupBy("idSite", "serverDate").agg(
        F.count_if(~F.col("_returning")).alias("newVisits"),
        F.count_if(F.col("_returning")).alias("returningVisits"),
    )


def referrer_summary(facts: DataFrame) -> DataFrame:
    return facts.groupBy("idSite", "referrerType").agg(
        F.count(F.lit(1)).alias("visits"),
        share(F.col("nbUrl") == 1).alias("bounceRate"),
        share(F.col("converted") == 1).alias("conversionRate"),
        F.avg("nbUrl").alias("avgActions"),
    )


def conversion_by_segment(facts: DataFrame) -> DataFrame:
    """Conversion per device, referrer type and returning status, with all subtotals."""
    flagged = with_returning(facts, per_site=False).withColumn(
        "returning", F.when(F.col("_returning"), "yes").otherwise("no")
    )
    return (
        flagged.cube("device", "referrerType", "returning")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("converted") == 1).alias("conversions"))
        .withColumn("rate", F.col("conversions") / F.col("visits"))
    )


def site_report(facts: DataFrame, sites: DataFrame) -> DataFrame:
    """Per-site totals beside the catalogue, with rows for unknown site ids."""
    totals = facts.groupBy(F.col("idSite").alias("siteId")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(nonempty("visitorId")).alias("visitors"),
        F.count_if(F.col("converted") == 1).alias("conversions"),
    )
    catalogue = sites.select(
        F.col("site_id").alias("siteId"), trimmed("name").alias("name"), "timezone", "currency"
    )
    joined = catalogue.join(totals, "siteId", "full")
    return joined.select(
        "siteId",
        "name",
        "timezone",
        "currency",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("visits", "visitors", "conversions")],
    )


def site_local_hours(facts: DataFrame, sites: DataFrame) -> DataFrame:
    """Visits per site and clock hour in the site's time zone, against the local hour that visits report.

    Visits whose hour can't be told (no valid date or hour, unknown site or zone) count under a null hour.
    """
    counts = facts.groupBy("idSite", "serverDate", "serverHour", "localHour").agg(F.count(F.lit(1)).alias("n"))
    year = [F.lit(n) for n in (2000, 1, 1, 0, 0, 0)]
    known_zone = F.try_make_timestamp_ltz(*year, F.col("timezone")).isNotNull()
    zones = sites.select(F.col("site_id").alias("idSite"), F.when(known_zone, F.col("timezone")).alias("zone"))
    hours = F.when(F.col("serverHour").between(0, 23), F.col("serverHour"))
    utc = F.timestamp_seconds(F.unix_date(valid_day(F.col("serverDate"))).cast("long") * 86400 + hours * 3600)
    placed = counts.join(zones, "idSite", "left").withColumn("hour", F.hour(F.from_utc_timestamp(utc, F.col("zone"))))
    return placed.groupBy("idSite", "hour").agg(
        F.sum("n").alias("visits"),
        F.sum(F.when(F.col("localHour") == F.col("hour"), F.col("n")).otherwise(0)).alias("same"),
        F.sum(F.when(F.col("localHour").between(0, 23), 0).otherwise(F.col("n"))).alias("unreported"),
    )


def heavy_visitors(facts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` visitors by visits; the limit is the report itself."""
    per_visitor = (
        facts.where(F.col("visitorId") != "")
        .groupBy("visitorId")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.sum("nbUrl").cast("long").alias("actions"),
            share(F.col("nbUrl") == 1).alias("singleAction"),
            F.count_distinct("idSite").alias("sites"),
        )
    )
    leaders = per_visitor.orderBy(F.col("visits").desc(), F.col("visitorId").asc()).limit(top)
    w = Window.orderBy(F.col("visits").desc(), F.col("visitorId").asc())
    return leaders.select(F.row_number().over(w).alias("rank"), "visitorId", "visits", "actions", "singleAction", "sites")
