"""Compress vectors to short codes: each part of a vector becomes the index of the nearest entry of a codebook.

Codebooks are learned by k-means over all vectors, in whole numbers, so that the result doesn't depend
on the order of rows. Most distances are never computed. For each vector and each group of entries a lower
bound of the distance is kept, with the round in which it was measured (its stamp). As the history of all
codebooks is kept too, the bound shrinks only by how far an entry has moved in total since that round, the
norm of the sum of its steps. Adding up the length of every step would give a looser bound when entries
move back and forth. A group is compared exactly only where its bound no longer rules it out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.session import new_run_dir

# Entries that share a bound.
GROUP = 16

# Scaled components beyond this are cut to it, so that squared distances fit 64 bits.
LARGEST = 1 << 24

# Bounds are compared with this margin, far above their rounding errors.
MARGIN = 1e-3


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors; by floating-point products as long as these are exact too."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * largest**2 * points.shape[1] < 1 << 53 else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    found = (points**2).sum(axis=1)[:, None] + (entries**2).sum(axis=1) - 2 * points @ entries.T
    return found.astype(np.int64)


@dataclass
class Assignment:
    """Of each row and part: the entry and its squared distance; of each group: a lower bound of the distance to
    its entries, the assigned one left out, and the round in which it was measured."""

    code: np.ndarray
    error: np.ndarray
    bound: np.ndarray
    stamp: np.ndarray
    compared: int = 0

    @staticmethod
    def unknown(rows: int, parts: int, entries: int) -> Assignment:
        groups = -(-entries // GROUP)
        bound = np.full((rows, parts, groups), -1, np.float32)
        return Assignment(np.zeros((rows, parts), np.int64), np.zeros((rows, parts), np.int64), bound, np.zeros(bound.shape, np.int8))


def _rounded_down(bound: np.ndarray) -> np.ndarray:
    return np.nextafter(bound.astype(np.float32), np.float32(-np.inf))


def assign(points: np.ndarray, before: Assignment, history: np.ndarray) -> Assignment:
    """Find the nearest entry (ties: the lowest index) of the newest codebooks for each part of ``points``.

    ``points`` has the axes row, part, component; ``history`` round, part, entry, component.
    """
    now, codebooks = len(history) - 1, history[-1]
    steps = np.sqrt(((history - codebooks).astype(float) ** 2).sum(axis=3))
    starts = np.arange(0, steps.shape[2], GROUP)
    moved = np.maximum.reduceat(steps, starts, axis=2)
    code, error = before.code.copy(), before.error.copy()
    bound, stamp, compared = before.bound.copy(), before.stamp.copy(), 0
    for part, entries in enumerate(codebooks):
        own = before.code[:, part]
        here = ((points[:, part] - entries[own]) ** 2).sum(axis=1)
        best, best_code = here.copy(), own.copy()
        left = before.bound[:, part] - moved[before.stamp[:, part], part, np.arange(len(starts))]
        open_ = left <= np.sqrt(here)[:, None] + MARGIN
        nearest, second = np.zeros(left.shape), np.zeros(left.shape)
        for group, start in enumerate(starts):
            rows = np.flatnonzero(open_[:, group])
            if not len(rows):
                continue
            found = squared_distances(points[rows, part], entries[start : start + GROUP]).astype(float)
            compared += found.size
            inside = own[rows] // GROUP == group
            found[np.flatnonzero(inside), own[rows][inside] - start] = np.inf
            first = found.argmin(axis=1)
            least = found[np.arange(len(rows)), first]
            found[np.arange(len(rows)), first] = np.inf
            nearest[rows, group], second[rows, group] = least, found.min(axis=1)
            closer = (least < best[rows]) | ((least == best[rows]) & (first + start < best_code[rows]))
            best[rows[closer]], best_code[rows[closer]] = least[closer], first[closer] + start
        # The assigned entry doesn't count in its group's bound, the one that it replaces does again.
        every, changed = np.arange(len(own)), best_code != own
        to, back = best_code // GROUP, own // GROUP
        nearest[every[changed], to[changed]] = second[every[changed], to[changed]]
        fresh = np.where(open_, np.sqrt(nearest), left)
        fresh[every[changed], back[changed]] = np.minimum(fresh[every[changed], back[changed]], np.sqrt(here[changed]))
        measured = open_.copy()
        measured[every[changed], back[changed]] = True
        bound[:, part] = np.where(measured, _rounded_down(fresh), bound[:, part])
        stamp[:, part] = np.where(measured, now, stamp[:, part])
        code[:, part], error[:, part] = best_code, best
    return Assignment(code, error, bound, stamp, compared)


def _numbers(column: pa.Array, *shape: int) -> np.ndarray:
    """A list column whose rows have equally many numbers, as one array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    width = int(np.prod(values.shape[1:]))
    ends = pa.array(np.arange(len(values) + 1) * width, pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1), kind))


def _scaled(embeddings: pa.Array, scale: int, parts: int) -> np.ndarray:
    numbers = np.floor(embeddings.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    return np.clip(numbers, -LARGEST, LARGEST).astype(np.int64).reshape(len(embeddings), parts, -1)


STATE = "code array<int>, error long, bound array<float>, stamp array<tinyint>"


def _assigned(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """Assign all rows to the newest codebooks; the rows of the first round have no state yet."""
    parts, entries = history.shape[1:3]
    schema = f"vec_id {dict(rows.dtypes)['vec_id']}, label {dict(rows.dtypes)['label']}, point array<int>, {STATE}"

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _numbers(batch.column("point"), parts, -1).astype(np.int64) if batch.num_rows else np.zeros((0, *history[0, :, 0].shape), np.int64)
            found = Assignment.unknown(batch.num_rows, parts, entries)
            if "code" in batch.schema.names and batch.num_rows:
                found.code = _numbers(batch.column("code"), parts).astype(np.int64)
                found.bound = _numbers(batch.column("bound"), *found.bound.shape[1:])
                found.stamp = _numbers(batch.column("stamp"), *found.stamp.shape[1:])
            found = assign(points, found, history)
            state = [_lists(found.code, pa.int32()), pa.array(found.error.sum(axis=1)), _lists(found.bound, pa.float32()), _lists(found.stamp, pa.int8())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "point")), *state], ["vec_id", "label", "point", "code", "error", "bound", "stamp"]
            )

    return rows.mapInArrow(assigned, schema)


def _moved_codebooks(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry becomes the mean of its parts, rounded down. Entries without any stay."""
    parts, entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(parts * entries * (width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _numbers(batch.column("point"), parts, width)
                counted = np.concatenate([points, np.ones((*points.shape[:2], 1), points.dtype)], axis=2)
                entry = _numbers(batch.column("code"), parts).astype(np.int64) + np.arange(parts) * entries
                place = entry[:, :, None] * (width + 1) + np.arange(width + 1)
                sums += np.bincount(place.reshape(-1), counted.reshape(-1), len(sums)).astype(np.int64)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["place", "total"])

    totals = rows.select("point", "code").mapInArrow(summed, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    # As many numbers as the codebooks have, whatever the number of vectors.
    for place, total in totals.collect():
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks to read them with.

    ``vectors`` holds ``vec_id, embedding, label``; other columns are left out. Components are multiplied by
    ``scale`` and rounded down to whole numbers (cut at 2**24 in size). Codebooks start as the parts of the
    ``entries`` vectors with the smallest ids (ties: by components) and are moved ``rounds`` times.

    The first result has ``vec_id, label, code, error``: one index per part, and the squared distance between the scaled
    vector and what its code stands for. The second has the axes part, entry, component. Vectors that are null or hold null or
    non-finite components are left out, and so are those of another length than the vector with the smallest id.
    Without any vector both results are empty. ``parts`` must divide the length.
    """
    spark = vectors.sparkSession
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & finite)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
    seeds = first.column("embedding").combine_chunks()
    length = len(seeds[0]) if len(seeds) else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    if not length:
        return usable.where("false").select("vec_id", "label", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    seeds = seeds.filter(pc.equal(pc.list_value_length(seeds), length))
    history = _scaled(seeds, scale, parts).transpose(1, 0, 2)[None]
    cut = lambda x: F.greatest(F.least(x, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    whole = F.transform("embedding", lambda x: F.floor(cut(x.cast("double") * scale)).cast("int"))
    rows = usable.where(F.size("embedding") == length).select("vec_id", "label", whole.alias("point"))
    path = new_run_dir(spark, "vector_codes")
    for number in range(rounds + 1):
        _assigned(rows, history).write.parquet(f"{path}/{number}")
        rows = spark.read.parquet(f"{path}/{number}")
        if number < rounds:
            history = np.concatenate([history, _moved_codebooks(rows, history[-1])[None]])
    return rows.select("vec_id", "label", "code", "error"), history[-1]


def with_group_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over all vectors of the same label; vectors without a label count together."""
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
