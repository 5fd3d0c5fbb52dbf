"""Named tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.sources.broker import read_broker_table


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder. The broker dump gets its declared schema."""
    if name == "broker_messages":
        return read_broker_table(spark, table_path(folder, name))
    return spark.read.parquet(table_path(folder, name))
