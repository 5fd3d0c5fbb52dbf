"""Writers for batch and micro-batch outputs.

Micro-batch outputs are written into a ``_batch`` partition of the target
(under a ``_writer`` partition naming the streaming query), with dynamic
partition overwrite: a batch replayed after a failure replaces its own
earlier output instead of adding to it, so a restart never duplicates rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from visitflow.tasks import ship_with_tasks

BATCH_COLUMN = "_batch"
WRITER_COLUMN = "_writer"


def writer_id(checkpoint: str) -> str:
    """Stable name of a streaming writer, derived from its checkpoint folder."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def write_batch(df: DataFrame, target: str, batch_id: int, writer: str, fmt: str = "parquet") -> None:
    """Replace this writer's output for ``batch_id`` in ``target`` (idempotent)."""
    (
        df.withColumn(WRITER_COLUMN, F.lit(writer))
        .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(WRITER_COLUMN, BATCH_COLUMN)
        .format(fmt)
        .save(target)
    )


def read_batches(spark: SparkSession, target: str, fmt: str = "parquet", with_batch: bool = False) -> DataFrame:
    """Read a micro-batch target back as one table."""
    df = spark.read.format(fmt).load(target)
    return df if with_batch else df.drop(WRITER_COLUMN, BATCH_COLUMN)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a target folder exists, asked of its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def missing_rows(
    rows: DataFrame, target: str, key: tuple[str, ...], within: tuple[str, ...], fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """The rows whose ``key`` the target lacks. A target not yet made lacks all.

    Equal keys have equal ``within`` columns. Only the part of the target that lies within
    the rows' ranges of those columns is read.
    """
    spark = rows.sparkSession
    if not path_exists(spark, target):
        return rows
    ranges = rows.agg(*[F.struct(F.min(c), F.max(c)).alias(c) for c in within]).first()
    columns = rows.select(*dict.fromkeys([*key, *within])).schema
    there = spark.read.format(fmt).options(**(options or {})).schema(columns).load(target)
    for column in within:
        there = there.where(F.col(column).between(*ranges[column]))
    return rows.join(there.select(*key), list(key), "left_anti").select(*rows.columns)


def append_missing(
    rows: DataFrame,
    target: str,
    key: tuple[str, ...],
    within: tuple[str, ...],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: tuple[str, ...] = (),
    looked_up: bool = False,
) -> None:
    """Append the :func:`missing_rows`, one per ``key``, so that writing them again changes nothing.

    ``looked_up`` says that the rows come from :func:`missing_rows`, so the target isn't read again.
    """
    options = options or {}
    missing = rows if looked_up else missing_rows(rows, target, key, within, fmt, options)
    fresh = missing.dropDuplicates(list(key))
    if partition_by:
        fresh = fresh.hint("rebalance", *partition_by)
    fresh.select(*rows.columns).write.mode("append").format(fmt).options(**options).partitionBy(*partition_by).save(target)


def load_table(df: DataFrame, target: str, mode: str = "keep", shards: int | None = None, fmt: str = "parquet") -> None:
    """Load rows into a target, creating it when missing.

    ``keep`` appends to what is there; ``replace`` swaps the content for the
    new rows. ``shards`` sets the number of output files (index shards).
    """
    if mode not in ("keep", "replace"):
        raise ValueError(f"mode must be keep or replace, not {mode!r}")
    out = df.repartition(shards) if shards else df
    out.write.mode("append" if mode == "keep" else "overwrite").format(fmt).save(target)


def publish_keyed(
    df: DataFrame,
    topic: str,
    *,
    sink_format: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
    partitions: int | None = None,
    extra: tuple[str, ...] = (),
) -> None:
    """Publish ``key``/``value`` rows to a topic, each under its key.

    With Kafka the broker partitions by key and ``extra`` columns travel as
    record headers. With a file format the rows are hash-partitioned by key
    into ``partitions`` files, the same placement, and ``extra`` columns are
    written beside them.
    """
    if sink_format == "kafka" and extra:
        headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("binary").alias("value")) for c in extra])
        df = df.withColumn("headers", headers)
        extra = ("headers",)
    rows = df.select(F.lit(topic).alias("topic"), "key", "value", *extra)
    if sink_format == "kafka":
        rows.write.format("kafka").options(**{"includeHeaders": "true", **(options or {})}).save()
        return
    if path is None:
        raise ValueError("a file sink needs a path")
    out = rows.repartition(partitions, "key") if partitions else rows.repartition("key")
    out.write.mode("append").format(sink_format).options(**(options or {})).save(path)


def _print_rows(rows: Iterator[Row]) -> None:
    for row in rows:
        print(row)


def print_rows(df: DataFrame, columns: Iterable[str] | None = None) -> None:
    """Print every row on the executors that hold it, as a console consumer does.

    Nothing is collected to the driver.
    """
    (df.select(*columns) if columns else df).foreachPartition(_print_rows)


ship_with_tasks(__name__)
