"""Bounded-memory estimates: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.pages import page_views


def approx_distinct_visitors(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per site and day."""
    return (
        facts.where(F.col("visitorId") != "")
        .groupBy("idSite", "serverDate")
        .agg(F.approx_count_distinct("visitorId", rsd).cast("double").alias("visitors"))
    )


def approx_duration_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of duration per site (rank error 1/accuracy)."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        facts.where(F.col("duration") >= 0)
        .groupBy("idSite")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("idSite", "n", *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
    )


def approx_top_urls(facts: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Page URLs with at least ``support`` of all V views, from one pass with bounded memory.

    Each task keeps a frequent-items sketch of about ``tracked`` urls, and only the
    sketches are merged. An estimate is off by at most 3V/``tracked``, so keeping
    those of at least ``0.75 * support * V`` returns every url at ``support`` and
    none below half of it.
    """
    most = F.call_function("approx_top_k", F.col("url"), F.lit(math.ceil(2 / support)), F.lit(tracked))
    found = page_views(facts).agg(F.count("url").alias("total"), most.alias("top")).select("total", F.inline("top"))
    return found.where(F.col("count") >= 0.75 * support * F.col("total")).select(F.col("item").alias("url"), F.col("count").alias("views"))


def sample_visits(facts: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of visits.

    Each visit is kept when a seeded 64-bit hash of its id falls below
    ``fraction``: the same visits on every run and every partitioning.
    """
    scale = 1 << 30
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("visitId")), F.lit(scale))
    return facts.where(bucket < F.lit(int(fraction * scale))).select("visitId", "idSite", "serverDate", "duration", "nbUrl")
