"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Unit vectors whose cosine is at least ``c`` lie within the squared distance
``2 - 2c``. A fixed rotation spreads that distance over all dimensions, which are
then split into low-dimensional blocks. If two vectors exceeded each block's
share of the budget they would exceed it in total, so every link shows in one
block at least. Each block is joined by range: vectors are binned by the block's
first coordinate, in bins as wide as the block's reach, and compared with their
own and the next bin. What a block lets through is checked by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.graph import connected_components
from visitflow.session import shared_dir

BLOCK_DIMENSIONS = 8

# Vectors of one bin that a task compares at a time; larger bins are cut into such parts.
PART_ROWS = 4_000

# Rounding in the rotation must not lose a link that lies on a bound.
_SLACK = 1e-6


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(93).normal(size=(dimensions, dimensions)))[0]


def _subspaces(dimensions: int) -> list[slice]:
    return [slice(a, min(a + BLOCK_DIMENSIONS, dimensions)) for a in range(0, dimensions, BLOCK_DIMENSIONS)]


def _reach(budget: float, block: slice, dimensions: int) -> float:
    """The squared distance that a block may use up: its share of the dimensions."""
    return budget * (block.stop - block.start) / dimensions + _SLACK


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _bins(budget: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bin of every vector in every block."""
        for rows in batches:
            sizes = rows.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for dimensions in np.unique(sizes).tolist():
                some = rows.take(pa.array(np.flatnonzero(sizes == dimensions)))
                turned = _unit(some.column("vector")) @ rotation(dimensions)
                places = [
                    np.floor(turned[:, b.start] / np.sqrt(_reach(budget, b, dimensions))).astype(np.int64) for b in _subspaces(dimensions)
                ]
                lists = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(places, axis=1).ravel()), len(places))
                yield pa.RecordBatch.from_arrays([*some.columns, lists.cast(pa.list_(pa.int64()))], [*rows.schema.names, "bins"])

    return bins


def _compare(cosine: float) -> Callable[[tuple, pa.Table], pa.Table]:
    budget = 2 - 2 * cosine

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        """Links between the two parts that meet here, as sums per vector and a forest that joins what they join."""
        block = key[0].as_py()
        ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
        left, right = (np.flatnonzero(rows.column(side).to_numpy(zero_copy_only=False)) for side in ("left", "right"))
        unit = _unit(rows.column("vector"))
        dimensions = unit.shape[1]
        turned, spaces = unit @ rotation(dimensions), _subspaces(dimensions)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        itself = np.array_equal(left, right)
        own, reach = spaces[block], _reach(budget, spaces[block], dimensions)
        for part in np.array_split(left, max(1, len(left) // 256)):
            a, b = turned[part, own], turned[right, own]
            near = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T <= reach + _SLACK
            if itself:
                near &= ids[part][:, None] < ids[right]
            i, j = np.nonzero(near)
            for some in np.array_split(np.arange(len(i)), len(i) // 50_000 + 1):
                a, b = part[i[some]], right[j[some]]
                gaps = (turned[a] - turned[b]) ** 2
                shown = [gaps[:, s].sum(axis=1) <= _reach(budget, s, dimensions) for s in spaces[: block + 1]]
                first = shown[block] & ~np.any(shown[:block], axis=0)  # the first block that shows a link counts it
                linked = first & (np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine)
                a, b = a[linked], b[linked]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                _unite(root, a, b)
        some, moved = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(ids)))
        return pa.table(
            {
                "a": np.concatenate([ids[some], ids[moved]]),
                "b": pa.array([None] * len(some) + ids[root[moved]].tolist(), pa.int64()),
                "links": np.concatenate([links[some], np.zeros(len(moved), np.int64)]),
            }
        )

    return compare


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Let every index point to the smallest one that links join it to."""
    while len(a):
        before = root.copy()
        low = np.minimum(root[a], root[b])
        for end in (root[a], root[b], a, b):
            np.minimum.at(root, end, low)
        root[:] = root[root]
        if np.array_equal(before, root):
            break


def similar_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Vectors of the same label whose cosine is at least ``cosine``, as link counts and groups.

    ``vectors`` holds ``vec_id`` (long), ``embedding`` and ``label``; other columns are
    ignored. Returns one row per row of it: ``vec_id, n_links`` (other rows linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable over links) and
    ``kept``, which marks the vector that stands for its group. Vectors that are
    null, empty or zero or have null or non-finite components, and those without a
    label, link with nothing. Equal vectors are compared once and count as often
    as they occur.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    kind = vectors.schema["embedding"].dataType.simpleString()
    value = F.col("embedding")
    sound = (
        F.col("label").isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(sound, F.lit(False)).alias("_sound"))
    vector = F.when(F.col("_sound"), F.transform(value, lambda x: x + F.lit(0.0)).cast(kind)).alias("vector")  # -0.0 reads as 0.0
    rows = rows.select("vec_id", "label", vector)
    distinct = (
        rows.where("vector is not null").groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    binned = distinct.select("id", "label", "copies", "vector").mapInArrow(
        _bins(2 - 2 * cosine), f"id long, label {dict(vectors.dtypes)['label']}, copies long, vector {kind}, bins array<long>"
    )
    visits = binned.select("*", F.size("vector").alias("size"), F.posexplode("bins").alias("block", "bin")).drop("bins")
    # Each bin is compared with itself and with the next one. A bin beyond PART_ROWS is cut into
    # parts, and every two parts that must meet get a task of their own.
    bins = ["size", "label", "block", "bin"]
    parts = visits.groupBy(*bins).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    following = parts.select(*bins[:3], (F.col("bin") - 1).alias("bin"), F.col("parts").alias("next_parts"))
    before = parts.select(*bins[:3], (F.col("bin") + 1).alias("bin"), F.col("parts").alias("last_parts"))
    parts = parts.join(following, bins, "left").join(before, bins, "left").na.fill(0, ["next_parts", "last_parts"])
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    every = lambda count: F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))
    meet = lambda home, a, b, left, right: F.struct(
        home.alias("home"), a.cast("long").alias("p"), b.cast("long").alias("q"), left.alias("left"), right.alias("right")
    )
    yes, no = F.lit(True), F.lit(False)
    meetings = F.concat(
        F.transform(every("parts"), lambda p: meet(F.col("bin"), F.least(p, part), -1 - F.greatest(p, part), p >= part, p <= part)),
        F.transform(every("next_parts"), lambda p: meet(F.col("bin"), part, p, yes, no)),
        F.transform(every("last_parts"), lambda p: meet(F.col("bin") - 1, p, part, no, yes)),
    )
    found = (
        visits.join(parts, bins)
        .select("size", "label", "block", "id", "copies", "vector", F.explode(meetings).alias("m"))
        .select("size", "label", "block", "id", "copies", "vector", "m.*")
        .groupBy("block", "size", "label", "home", "p", "q")
        .applyInArrow(_compare(cosine), "a long, b long, links long")
        .checkpoint(eager=True)
    )
    links = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    named = (
        distinct.join(groups, distinct.id == groups.node, "left")
        .join(links, distinct.id == links.a, "left")
        .select("label", "vector", "first_id", "copies", F.coalesce("component", "id").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("label", "vector", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
