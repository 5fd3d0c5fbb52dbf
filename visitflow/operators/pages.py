"""Page-level reports: views, entries, exits, moves, parameters, hosts, speed.

Actions are exploded from each visit's aligned ``urls`` / ``actionTypes``
arrays (or the detailed ``actions`` array) and aggregated per site and page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.urls import query_parameter_names, url_host
from visitflow.functions.xml_fields import strip_query


def typed_urls(facts: DataFrame) -> DataFrame:
    """One row per action: visit columns plus ``url`` and ``type`` (aligned arrays)."""
    return facts.select(
        "visitId",
        "idSite",
        "serverDate",
        F.inline(F.arrays_zip(F.col("urls").alias("url"), F.col("actionTypes").alias("type"))),
    )


def page_views(facts: DataFrame) -> DataFrame:
    """Views: actions of type ``action`` with a url."""
    return typed_urls(facts).where((F.col("type") == "action") & (F.col("url") != ""))


def top_pages(facts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` URLs by views per site and day, ranks unique (ties by url)."""
    views = page_views(facts).groupBy("idSite", "serverDate", "url").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("idSite", "serverDate").orderBy(F.col("views").desc(), F.col("url").asc())
    return (
        views.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("idSite", "serverDate", "rank", "url", "views")
    )


def landing_pages(facts: DataFrame) -> DataFrame:
    entered = facts.where(F.col("nbUrl") >= 1)
    return (
        entered.groupBy("idSite", F.get("urls", 0).alias("url"))
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if(F.col("nbUrl") == 1).alias("bounces"))
        .withColumn("bounceRate", F.col("bounces") / F.col("entries"))
    )


def exit_pages(facts: DataFrame) -> DataFrame:
    """Last non-empty url of each visit; rate against all views of that url on the site."""
    entered = facts.where(F.col("nbUrl") >= 1)
    filled = F.filter("urls", lambda u: u != "")
    exit_url = F.coalesce(F.get(filled, F.size(filled) - 1), F.lit(""))
    exits = entered.groupBy("idSite", exit_url.alias("url")).agg(F.count(F.lit(1)).alias("exits"))
    views = (
        facts.select("idSite", F.explode("urls").alias("url"))
        .groupBy("idSite", "url")
        .agg(F.count(F.lit(1)).alias("_views"))
    )
    return exits.join(views, ["idSite", "url"], "left").select(
        "idSite", "url", "exits", (F.col("exits") / F.col("_views")).alias("exitRate")
    )


def page_transitions(facts: DataFrame) -> DataFrame:
    """Moves between neighbouring non-empty urls within visits, with share of ``from``."""
    pages = facts.select("idSite", F.filter("urls", lambda u: u != "").alias("_p"))
    n = F.greatest(F.size("_p") - 1, F.lit(0))
    pairs = pages.select(
        "idSite",
        F.inline(F.arrays_zip(F.slice("_p", 1, n).alias("from"), F.slice("_p", 2, n).alias("to"))),
    )
    moves = pairs.groupBy("idSite", "from", "to").agg(F.count(F.lit(1)).alias("moves"))
    w = Window.partitionBy("idSite", "from")
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(w))


def url_parameter_usage(detailed: DataFrame, sites: DataFrame) -> DataFrame:
    """Query parameter names per site, with whether the site excludes them.

    ``detailed`` has an ``actions`` array holding each action's full url.
    """
    names = detailed.select(
        "visitId", "idSite", F.explode(F.flatten(F.transform("actions", lambda a: query_parameter_names(a["url"])))).alias("name")
    )
    usage = names.groupBy("idSite", "name").agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("visitId").alias("visits")
    )
    excluded = sites.select(
        F.col("site_id").alias("idSite"), F.explode("excluded_parameters").alias("name")
    ).distinct().withColumn("_x", F.lit(True))
    return usage.join(excluded, ["idSite", "name"], "left").select(
        "idSite", "name", "uses", "visits", F.coalesce(F.col("_x"), F.lit(False)).alias("excluded")
    )


def outlink_hosts(facts: DataFrame) -> DataFrame:
    outlinks = typed_urls(facts).where(F.col("type") == "outlink")
    return outlinks.groupBy("idSite", url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("visitId").alias("visits")
    )


# Server generation time: a decimal number of seconds followed by "s".
GENERATION_TIME = r"\A[0-9]+(\.[0-9]+)?s\z"


def slow_pages(detailed: DataFrame, min_views: int = 20) -> DataFrame:
    """Exact median and 95th percentile of generation time per page.

    ``percentile_disc`` returns the smallest value whose cumulative share
    reaches q. It keeps a value -> count map per group, and generation times
    have few distinct values, so memory stays small.
    """
    actions = detailed.select("idSite", F.inline("actions")).where(
        (F.col("type") == "action") & F.col("generationTime").rlike(GENERATION_TIME)
    )
    timed = actions.select(
        "idSite",
        strip_query(F.col("url")).alias("url"),
        F.expr("substring(generationTime, 1, length(generationTime) - 1)").cast("double").alias("seconds"),
    ).where(F.col("url") != "")
    stats = timed.groupBy("idSite", "url").agg(
        F.count(F.lit(1)).alias("views"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").alias("median"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY seconds)").alias("p95"),
    )
    return stats.where(F.col("views") >= min_views)


def action_type_mix(facts: DataFrame) -> DataFrame:
    typed = facts.select("visitId", "idSite", F.explode("actionTypes").alias("type"))
    per_type = typed.groupBy("idSite", "type").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("visitId").alias("visits")
    )
    w = Window.partitionBy("idSite")
    return per_type.withColumn("share", F.col("actions") / F.sum("actions").over(w))
