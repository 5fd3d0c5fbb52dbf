"""Cut a corpus into shards along a Hilbert curve over its metadata.

Each dimension is quantised into equally filled steps. Rows are ordered by the
position of their cell on the Hilbert curve, which keeps cells that are close in
every dimension close in the order, and the order is cut into runs of equal
length. Each shard then spans a narrow range of every dimension, so the minima
and maxima in its files let a reader skip it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.session import shared_dir


def hilbert_position(cell: list[int], bits: int) -> int:
    """Position on the Hilbert curve of a cell with ``bits`` bits in each dimension."""
    x, top = list(cell), 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                t = (x[0] ^ x[i]) & (q - 1)
                x[0] ^= t
                x[i] ^= t
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = 0
    for b in range(1, bits):
        if x[-1] >> b & 1:
            flips ^= (1 << b) - 1
    position = 0
    for b in range(bits - 1, -1, -1):
        for v in x:
            position = position << 1 | ((v ^ flips) >> b & 1)
    return position


def _number_cuts(docs: DataFrame, column: str, steps: int) -> list[float]:
    """Values that cut a numeric column into steps with about equally many rows."""
    shares = [i / steps for i in range(1, steps)]
    cuts = docs.agg(F.percentile_approx(F.coalesce(F.col(f"`{column}`").cast("double"), F.lit(float("-inf"))), shares, 1000)).first()[0]
    return sorted(set(cuts or [0.0]))


def _text_cuts(docs: DataFrame, column: str, steps: int) -> list[str]:
    """Values that cut a text column into steps with about equally many rows, compared over their whole length.

    Rows are counted per distinct value first, so a frequent one is no more work than others.
    """
    counts = docs.where(F.col(f"`{column}`").isNotNull()).groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    total, before = 0, []
    for part, rows in sorted(ordered.groupBy("part").agg(F.sum("n")).collect()):
        before.append((part, total))
        total += rows
    offsets = docs.sparkSession.createDataFrame(before, "part int, before long")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    ranked = ordered.join(F.broadcast(offsets), "part").select("value", "n", upto.alias("upto"))
    # A value begins a step if a border between two steps lies among its rows.
    borders = F.expr(f"least((upto * {steps}) div {max(total, 1)}, {steps - 1}) > ((upto - n) * {steps}) div {max(total, 1)}")
    return sorted(r.value for r in ranked.where(borders).select("value").collect())


def _step(docs: DataFrame, column: str, steps: int) -> Column:
    """The step that a row falls into, from 0; null comes before all values."""
    value = F.col(f"`{column}`")
    if dict(docs.dtypes)[column] == "string":
        above = [value >= cut for cut in _text_cuts(docs, column, steps)]
    else:
        number = F.coalesce(value.cast("double"), F.lit(float("-inf")))
        above = [number > cut for cut in _number_cuts(docs, column, steps)]
    return sum((F.coalesce(a, F.lit(False)).cast("int") for a in above), F.lit(0))


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int, bits: int = 4) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``docs``: shards differ by one row at most, slots count from 0 without gaps.

    ``dimensions`` are numeric or text columns; null comes before all values. Rows
    of one cell follow one another in the order of a hash over all their
    columns, so a cell that holds much of the corpus spreads over several tasks
    and shards. Repeated rows take a slot each. ``docs`` should be narrow: it is
    shuffled and written to the shared folder once. Columns named ``shard`` and
    ``slot`` are replaced.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("shard", "slot")
    @F.pandas_udf("long")
    def curve(*cells: pd.Series) -> pd.Series:
        frame = pd.concat(cells, axis=1)
        known = {c: hilbert_position(list(c), bits) for c in set(frame.itertuples(index=False, name=None))}
        return pd.Series([known[c] for c in frame.itertuples(index=False, name=None)], dtype="int64")

    quantised = [_step(docs, c, 1 << bits) for c in dimensions]
    ordered = (
        docs.select(*[f"`{c}`" for c in docs.columns], curve(*quantised).alias("_curve"))
        .withColumn("_tie", F.xxhash64(*[f"`{c}`" for c in docs.columns]))
        .repartitionByRange("_curve", "_tie")
        .sortWithinPartitions("_curve", "_tie")
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # The id holds the partition above 33 bits of row number; one count per partition gives each row its rank.
    part, row = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    before, counts = 0, []
    for p, n in sorted(ordered.groupBy(part).count().collect()):
        counts.append((p, before))
        before += n
    offsets = docs.sparkSession.createDataFrame(counts, "_part long, _before long")
    shard = F.expr(f"(_rank * {shards}) div {max(before, 1)}")
    begins = F.expr(f"(shard * {before} + {shards - 1}) div {shards}")
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn("_rank", F.col("_before") + row)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_rank") - begins)
        .select(*[f"`{c}`" for c in docs.columns], "shard", "slot")
    )
