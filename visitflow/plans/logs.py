"""Jobs over the log lines carried in JSON envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.operators import envelopes
from visitflow.plans import inputs
from visitflow.sources.broker import line_messages


def envelope_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One ``input`` document per valid envelope of the log-line topic."""
    return inputs.envelope_documents(spark, folder)


def payload_log_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines per hour, level and service."""
    return envelopes.payload_log_levels(inputs.envelope_documents(spark, folder))


def envelope_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR share of log lines per hour and service."""
    return envelopes.envelope_error_rate(inputs.envelope_documents(spark, folder))


def envelope_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes whose payload breaks the type that their own schema declares, to find the producers at fault."""
    return envelopes.schema_breaks(line_messages(inputs.broker(spark, folder)))
