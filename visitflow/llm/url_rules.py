"""Judge urls by a table of host and path rules, found by the hashes of url expressions.

A url is expanded into expressions: each suffix of its host with each prefix of
its path that ends in a slash. Expressions and rules meet on a short prefix of
their SHA-256 digests; the full digests confirm. The longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.session import shared_dir

PREFIX_CHARS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, labels: int, steps: int) -> Column:
    """Every host suffix of up to ``labels`` labels with every path prefix of up to ``steps`` slashes."""
    names, parts = F.split(host, r"\."), F.split(path, "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, -n, n), ".")
    )
    slashes = F.least(F.size(parts) - 1, F.lit(steps))
    prefixes = F.when(
        slashes > 0, F.transform(F.sequence(F.lit(1), slashes), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    ).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for the column ``url`` of ``pages``.

    ``rules`` holds ``host``, ``path`` (starting and ending with a slash) and
    ``verdict``. A rule fits its host and all subdomains of it if the url's path
    starts with the rule's; the longest fitting rule decides, and among equal
    ones the smallest verdict. Urls without a rule get ``default`` and a null
    ``rule``. A url that is null or has no ``://`` has an empty host and path. All
    columns and rows of ``pages`` stay; columns of the added names are replaced.
    """
    shared_dir(pages.sparkSession)
    malformed = rules.where(~F.coalesce(F.col("path").rlike(r"(?s)\A/(.*/)?\z"), F.lit(False)) | F.col("host").isNull())
    if malformed.limit(1).count():
        raise ValueError("rules need a host, and a path that starts and ends with a slash")
    pages = pages.drop("host", "path", "rule", "verdict")
    named = rules.select(F.concat("host", "path").alias("rule"), "verdict").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    digests = named.select("rule", "verdict", F.sha2("rule", 256).alias("rule_digest"))
    depth = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)
    ).first()
    urls = pages.select("url").where(F.col("url").contains("://")).distinct()
    found = (
        urls.select("url", F.explode(_expressions(url_host(F.col("url")), url_path(F.col("url")), depth[0] or 1, depth[1] or 1)).alias("e"))
        .select("url", F.sha2("e", 256).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_CHARS))
        .join(digests.withColumn("prefix", F.substring("rule_digest", 1, PREFIX_CHARS)), "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("url")
        .agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("_found"))
        .checkpoint(eager=True)  # a finished table, so that Spark can split the join where one url is most of the pages
    )
    return pages.join(found, "url", "left").select(
        *[pages[f"`{c}`"] for c in pages.columns],
        url_host(pages.url).alias("host"),
        url_path(pages.url).alias("path"),
        F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", F.lit(default)).alias("verdict"),
    )
