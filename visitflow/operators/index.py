"""The visit index: duplicates, reconciliation and merges by visit id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.schemas import VISIT_COLUMNS

# Columns compared between an index document and the broker's visit.
COMPARED = ("serverDate", "serverHour", "localHour", "countryCode", "device", "duration", "nbUrl", "urls")


def _latest_doc_window() -> Window:
    return Window.partitionBy("visitId").orderBy(F.col("indexed_at").desc(), F.col("doc_id").asc())


def index_duplicate_docs(index: DataFrame) -> DataFrame:
    """Extra documents of visits indexed more than once, beside the one to keep.

    The keeper is the latest ``indexed_at`` (ties: smaller ``doc_id``).
    """
    w = _latest_doc_window()
    ranked = index.where(F.col("visitId") != "").select(
        "doc_id",
        "visitId",
        F.first("doc_id").over(w).alias("keeper"),
        F.row_number().over(w).alias("_r"),
    )
    return ranked.where(F.col("_r") > 1).drop("_r")


def latest_documents(index: DataFrame) -> DataFrame:
    """One document per non-empty visitId: the latest indexed (ties: smaller doc_id)."""
    w = _latest_doc_window()
    return (
        index.where(F.col("visitId") != "")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .drop("_r")
    )


def merge_visits(index: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert: each visitId takes the fresh values, else keeps its latest document.

    ``fresh`` holds one row per visitId. Documents with visitId ``""`` drop out.
    """
    new = fresh.where(F.col("visitId") != "").select(*VISIT_COLUMNS, F.lit("new").alias("source"))
    kept = (
        latest_documents(index)
        .join(new.select("visitId"), "visitId", "left_anti")
        .select(*VISIT_COLUMNS, F.lit("kept").alias("source"))
    )
    return new.unionByName(kept)


def reconcile(index: DataFrame, fresh: DataFrame) -> DataFrame:
    """Visits missing from the index, extra in it, or different from the broker's."""
    idx = latest_documents(index).select(*[F.col(c).alias(f"i_{c}") for c in ("visitId", *COMPARED)])
    top = fresh.where(F.col("visitId") != "").select(*[F.col(c).alias(f"t_{c}") for c in ("visitId", *COMPARED)])
    joined = idx.join(top, F.col("i_visitId") == F.col("t_visitId"), "full")
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | ~F.col(f"i_{c}").eqNullSafe(F.col(f"t_{c}"))
    state = (
        F.when(F.col("i_visitId").isNull(), "missing")
        .when(F.col("t_visitId").isNull(), "extra")
        .when(differs, "changed")
        .otherwise("same")
    )
    out = joined.select(
        F.coalesce("i_visitId", "t_visitId").alias("visitId"),
        state.alias("state"),
        F.col("i_nbUrl").alias("indexUrls"),
        F.col("t_nbUrl").alias("topicUrls"),
    )
    return out.where(F.col("state") != "same")


def document_ids(position_columns: tuple[str, ...] = ("topic", "partition", "offset")) -> F.Column:
    """A 20-character document id derived from the message position (stable on retry)."""
    key = F.concat_ws("/", *[F.col(c).cast("string") for c in position_columns])
    return F.substring(F.sha2(key, 256), 1, 20)


def index_coverage(index: DataFrame, facts: DataFrame) -> DataFrame:
    """Per server date: visits on the topics, how many have an index document, and the share."""
    indexed = index.where(F.col("visitId") != "").select("visitId").distinct().withColumn("_in", F.lit(True))
    joined = facts.select("visitId", "serverDate").join(indexed, "visitId", "left")
    return (
        joined.groupBy("serverDate")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("_in").isNotNull()).alias("indexed"))
        .withColumn("share", F.col("indexed") / F.col("visits"))
    )


def index_freshness(visits: DataFrame, index: DataFrame) -> DataFrame:
    """Per site: its newest kept message, its newest document, and the seconds between them.

    ``visits`` holds ``visitId, idSite, timestamp``, one row per visit. The lag is negative
    when the index is newer than the topics, and null when no visit of the site is indexed.
    """
    indexed = index.where(F.col("visitId") != "").groupBy("visitId").agg(F.max("indexed_at").alias("indexed_at"))
    newest = visits.join(indexed, "visitId", "left").groupBy("idSite").agg(
        F.max("timestamp").alias("newestMessage"), F.max("indexed_at").alias("newestIndexed")
    )
    micros = F.unix_micros("newestMessage") - F.unix_micros("newestIndexed")
    return newest.withColumn("lagSeconds", F.floor(micros / F.lit(1_000_000)).cast("long"))


def without_visitors(index: DataFrame, visits: DataFrame, visitors: list[str]) -> DataFrame:
    """The index without any document of a visit that one of ``visitors`` made.

    ``visits`` holds ``visitId, visitorId`` for every message, redeliveries included: one
    message that names a listed visitor is enough.
    """
    theirs = visits.where(F.col("visitorId").isin(visitors) & (F.col("visitId") != "")).select("visitId").distinct()
    return index.join(theirs, "visitId", "left_anti").select(*index.columns)
