"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints that differ in at most ``d`` of 64 bits agree closely on at
least one of ``b`` bit bands: there they differ in at most ``d // b`` bits. Each
band has a vantage-point tree: at every level fingerprints are told apart by
their Hamming distance, within the band, to that level's vantage point. By the
triangle inequality, two fingerprints within ``r`` bits have distances within
``r`` of each other at every level, so a fingerprint is looked up only in
shards within that bound. Pairs that share a shard are compared on all bits.

A single tree over all 64 bits would not prune: unrelated fingerprints lie 32
bits, give or take 4, from any vantage point, so a bound of 4 overlaps most
shards. With more bands than differing bits the bound is 0, and every
fingerprint belongs to one shard per band.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.operators.graph import connected_components
from visitflow.session import shared_dir

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = {i: i + 32 for i in range(65, 91)}

# Levels of each tree. Eight distances tell nearly all values of a 13-bit band apart.
LEVELS = 8

# A shard up to this size is compared pair by pair; a larger one splits by the bits it has not used yet.
PAIRWISE_ROWS = 256


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: each bit is set if it is set in over half of the shingles' XXH64 hashes (seed 42)."""
    words = [w.encode() for w in _WORD.findall((text or "").translate(_LOWER))]
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    last = ends[min(shingle, len(words)) - 1 :]
    first = [0, *ends][: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(first, last)], dtype=">u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 100_000):
        votes += np.unpackbits(hashes[part : part + 100_000].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Add the column ``fingerprint`` (64 bits, signed) for the column ``text``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer words than ``shingle`` is one shingle; one without words, or
    null, has fingerprint 0.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return docs.withColumn("fingerprint", of("text"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def band_masks(bands: int) -> list[int]:
    cuts = [64 * i // bands for i in range(bands + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]


def tree_shards(bits: Column, max_distance: int, bands: int) -> Column:
    """The shards of a fingerprint: ``band``, ``path`` (a tree path) and ``own``.

    Each fingerprint has one path of its own per band, and visits the paths
    that the triangle bound allows beside it.
    """
    reach = max_distance // bands
    points = np.random.default_rng(64).integers(0, 2**63, (bands, LEVELS)).tolist()
    shards = []
    for band, mask in enumerate(band_masks(bands)):
        away = [F.bit_count(bits.bitwiseXOR(F.lit(p)).bitwiseAND(F.lit(_signed(mask)))) for p in points[band]]
        levels = away if reach == 0 else away[:2]  # every level multiplies the shards to visit
        for steps in itertools.product(range(-reach, reach + 1), repeat=len(levels)):
            path = F.lit(0).cast("long")
            for distance, step in zip(levels, steps):
                path = path * 128 + distance + F.lit(step + reach)
            shards.append(F.struct(F.lit(band).alias("band"), path.alias("path"), F.lit(not any(steps)).alias("own")))
    return F.array(*shards)


def close_pairs(values: np.ndarray, max_distance: int, free: int = (1 << 64) - 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of all pairs of distinct fingerprints within ``max_distance`` bits; a pair may come more than once.

    ``free`` marks the bits on which the values may differ. Large inputs are
    split by bands of those bits: one band must agree in full.
    """
    positions = [i for i in range(64) if free >> i & 1]
    if len(values) <= PAIRWISE_ROWS or len(positions) <= max_distance:
        for i in range(0, len(values), PAIRWISE_ROWS):
            near = np.bitwise_count(values[i : i + PAIRWISE_ROWS, None] ^ values[None, :]) <= max_distance
            a, b = np.nonzero(near)
            yield a + i, b
        return
    for part in np.array_split(positions, max_distance + 1):
        mask = sum(1 << int(i) for i in part)
        keys = values & np.uint64(mask)
        order = np.argsort(keys, kind="stable")
        cuts = np.flatnonzero(np.diff(keys[order])) + 1
        for group in np.split(order, cuts):
            if len(group) > 1:
                for a, b in close_pairs(values[group], max_distance, free & ~mask):
                    yield group[a], group[b]


def _links(max_distance: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def links(key: tuple, rows: pa.Table) -> pa.Table:
        """A forest over the fingerprints of some shards that joins exactly those that links join."""
        order = rows.combine_chunks().sort_by([("band", "ascending"), ("path", "ascending")])
        bits = order.column("fingerprint").to_numpy().view(np.uint64)
        band, path = order.column("band").to_numpy(), order.column("path").to_numpy()
        cuts = np.flatnonzero((np.diff(path) != 0) | (np.diff(band) != 0)) + 1
        firsts, seconds = [], []
        for begin, end in zip([0, *cuts], [*cuts, len(bits)]):
            if end - begin > 1:
                values = np.unique(bits[begin:end])
                root = np.arange(len(values))
                for a, b in close_pairs(values, max_distance):
                    _unite(root, a, b)
                moved = root != np.arange(len(values))
                firsts.append(values[moved])
                seconds.append(values[root[moved]])
        ends = [np.concatenate(x or [np.zeros(0, np.uint64)]).view(np.int64) for x in (firsts, seconds)]
        return pa.table({"a": pa.array(ends[0], pa.int64()), "b": pa.array(ends[1], pa.int64())})

    return links


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Point each member of linked sets to the smallest member, given pairs of indices."""
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for ends in (a, b):
            np.minimum.at(root, before[ends], low)
            np.minimum.at(root, ends, low)
        root[:] = root[root]
        if np.array_equal(before, root):
            return


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 4, bands: int | None = None) -> DataFrame:
    """Links ``a, b`` that join every two fingerprints at most ``max_distance`` bits apart, directly or in steps.

    ``fingerprints`` has distinct values in the column ``fingerprint``. Only
    links that a pair within the distance justifies are returned, reduced to a
    forest within each group of shards.
    """
    bands = bands or max_distance + 1
    visits = fingerprints.select("fingerprint", F.explode(tree_shards(F.col("fingerprint"), max_distance, bands)).alias("shard"))
    visits = visits.select("fingerprint", "shard.band", "shard.path")
    # A group of shards per task; their number grows with the fingerprints.
    groups = F.pmod(F.xxhash64("band", "path"), F.lit(max(16, fingerprints.count() * bands // 100_000)))
    return visits.withColumn("group", groups).groupBy("group").applyInArrow(_links(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4, bands: int | None = None) -> DataFrame:
    """Each document's fingerprint and the group of near copies that it belongs to.

    ``docs`` holds ``doc_id, text``; other columns are ignored. Documents link when
    their fingerprints differ in at most ``max_distance`` bits. Returns one row
    per row of ``docs``: ``doc_id``, ``fingerprint`` (signed 64 bits) and
    ``component_id``, the smallest ``doc_id`` reachable over links. Null ids take
    part but never name a group, unless it has no other.
    """
    shared_dir(docs.sparkSession)
    marked = with_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint").checkpoint(eager=True)
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint(eager=True)
    groups = connected_components(fingerprint_links(smallest.select("fingerprint"), max_distance, bands))
    named = smallest.join(groups, smallest.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_fingerprint = named.join(ids, "component").select("fingerprint", "component_id")
    return marked.join(of_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")
