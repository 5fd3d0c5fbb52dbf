"""What visitors do over several visits: where conversions come from, and who returns.

One crawler may hold a large share of all visits, so no step orders all visits of
a visitor in one task: they are reduced per hour or per day first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.times import valid_day

HOUR = 3600


def conversion_attribution(visits: DataFrame) -> DataFrame:
    """Conversions per site and referrer type, by last touch and by the visit's own referrer.

    ``visits`` holds ``visitId, idSite, visitorId, referrerType, converted`` and ``start``
    (epoch seconds, may be null), and is read three times. A conversion is credited to the
    visitor's latest visit to the site, up to its own start, that came from a named referrer
    other than ``direct``; without one it is credited to its own referrer.
    """
    named = ~F.col("referrerType").isin("", "direct")
    known = visits.where((F.col("visitorId") != "") & F.col("start").isNotNull())
    known = known.withColumns(
        {
            "hour": F.floor(F.col("start") / HOUR),
            "touch": F.when(named, F.struct("start", "visitId", "referrerType")),
        }
    )
    visitor = ["visitorId", "idSite"]
    # Visits with equal starts are peers in a range frame: each sees the others' touches.
    in_hour = Window.partitionBy(*visitor, "hour").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*visitor).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = known.groupBy(*visitor, "hour").agg(F.max("touch").alias("newest"))
    earlier = hours.select(*visitor, "hour", F.max("newest").over(before).alias("earlier"))
    converted = known.withColumn("touch", F.max("touch").over(in_hour)).where("converted = 1")
    traced = converted.join(earlier, [*visitor, "hour"], "left").select(
        "idSite", "referrerType", F.coalesce("touch.referrerType", "earlier.referrerType", "referrerType").alias("source")
    )
    untraced = visits.where((F.col("converted") == 1) & ((F.col("visitorId") == "") | F.col("start").isNull()))
    conversions = traced.unionByName(untraced.select("idSite", "referrerType", F.col("referrerType").alias("source")))
    credits = F.inline(
        F.array(
            F.struct(F.col("source").alias("type"), F.lit(1).alias("credited"), F.lit(0).alias("own")),
            F.struct(F.col("referrerType").alias("type"), F.lit(0).alias("credited"), F.lit(1).alias("own")),
        )
    )
    return conversions.select("idSite", credits).groupBy("idSite", F.col("type").alias("referrerType")).agg(
        F.sum("credited").alias("credited"), F.sum("own").alias("own")
    )


def visitor_retention(facts: DataFrame) -> DataFrame:
    """Per site and day of first visit: the visitors seen again on each later day, and their share."""
    days = facts.select("idSite", "visitorId", valid_day(F.col("serverDate")).alias("date"))
    days = days.where((F.col("visitorId") != "") & F.col("date").isNotNull()).distinct()
    # A visitor has at most one row per calendar day here, however many visits.
    first = F.min("date").over(Window.partitionBy("idSite", "visitorId"))
    seen = days.withColumn("cohort", first).groupBy("idSite", "cohort", F.date_diff("date", "cohort").alias("day"))
    counts = seen.agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("day") == 0, F.col("visitors"))).over(Window.partitionBy("idSite", "cohort"))
    return counts.withColumn("share", F.col("visitors") / size)
