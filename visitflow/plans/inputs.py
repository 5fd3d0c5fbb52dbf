"""Shared inputs of the jobs, read from a folder of tables.

``visit_facts`` is derived here from the broker dump; jobs that run daily
can read the table written by :func:`visitflow.plans.traffic.visit_facts`
instead (``stored``), which holds the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.operators import visits as V
from visitflow.operators.envelopes import payload_documents
from visitflow.schemas import VISIT_FACT, VISIT_FACT_COLUMNS
from visitflow.session import shared_dir, use_utc
from visitflow.sources.broker import line_messages, visit_messages
from visitflow.sources.tables import read_table

# Partition column of a stored visit table: the date of serverDate, null when it is none.
DAY_COLUMN = "_day"


def broker(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "broker_messages")


def visit_msgs(spark: SparkSession, folder: str) -> DataFrame:
    return visit_messages(broker(spark, folder))


def visit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed visit message as a nine-field record (redeliveries included)."""
    return V.visit_records(visit_msgs(spark, folder))


def facts(spark: SparkSession, folder: str, with_actions: bool = False, stored: str | None = None) -> DataFrame:
    """The wide visit table: one row per visitId, from its latest delivery.

    ``stored`` names a copy that :func:`visitflow.plans.traffic.visit_facts` wrote; it is
    read instead of parsing the messages. It doesn't hold the details of single actions.
    """
    if stored and not with_actions:
        use_utc(spark)
        return spark.read.schema(VISIT_FACT).parquet(stored).select(*VISIT_FACT_COLUMNS)
    return V.visit_facts_from(visit_msgs(spark, folder), with_actions=with_actions)


def reused(df: DataFrame) -> DataFrame:
    """Materialise a table a job reads more than once (such as both sides of a join).

    The rows are written once to the shared checkpoint folder, which also cuts
    the lineage: a lost executor re-reads them instead of parsing XML again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def facts_reused(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """The visit table for jobs that read it more than once: stored, or parsed once and materialised."""
    return facts(spark, folder, stored=stored) if stored else reused(facts(spark, folder))


def envelope_documents(spark: SparkSession, folder: str) -> DataFrame:
    return payload_documents(line_messages(broker(spark, folder)))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)
