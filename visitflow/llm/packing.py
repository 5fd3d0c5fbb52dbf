"""Pack tokenised documents into training sequences of a fixed length, with little padding.

Best fit puts each piece, longest first, into the fullest sequence that still
takes it. Every task packs its own share of the pieces. Sequences that come out
nearly full are done; the others go on as single items to a next round with
fewer tasks, until one task has seen all that is left or nothing fits any more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm.tokens import load_tokenizer
from visitflow.llm.words import blocks
from visitflow.session import shared_dir

# Items that one task packs at a time.
ITEMS_PER_TASK = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    ``docs`` holds ``doc_id, text``; null text is empty. ``tokenizer`` is a rank
    file that every executor can read. Returns ``doc_id, piece, start, length``
    and ``ids`` (little-endian unsigned 32-bit numbers). Only longer documents are
    cut; of those the first piece may be shorter, all others are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)
        for rows in blocks(batches, "text"):
            ids, begins = encoder.token_ids(rows.column("text"))
            ids = np.insert(ids, begins[1:], end_id).astype("<u4")
            begins = begins + np.arange(len(begins))
            totals = np.diff(begins)
            counts = -(-totals // capacity)
            doc = np.repeat(np.arange(len(totals)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            short = totals - (counts - 1) * capacity
            start = np.where(piece > 0, short[doc] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, short[doc])
            at = begins[doc] + start
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([ids[a : a + n].tobytes() for a, n in zip(at, length)], pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    fields = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType())]
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *(T.StructField(n, t) for n, t in fields)])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length the index of the item that opened its sequence, and its offset there."""
    opener, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by free places
    some = 0  # bit r is set while a sequence with r free places is open
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = some >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            first = room[free].pop()
            if not room[free]:
                some ^= 1 << free
        else:
            free, first = capacity, i
        opener[i], offset[i] = first, capacity - free
        if free > size:
            room[free - size].append(first)
            some |= 1 << (free - size)
    return opener, offset


def _pack(capacity: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        item, length = rows.column("item").to_numpy(), rows.column("length").to_numpy()
        opener, offset = best_fit(length, capacity)
        filled = np.bincount(opener, weights=length, minlength=len(length)).astype(np.int64)
        return pa.table({"item": item, "bin": item[opener], "shift": offset, "filled": filled[opener]})

    return pack


def pack_items(items: DataFrame, capacity: int = 2048, nearly_full: float = 0.995) -> DataFrame:
    """Pack ``items`` (``item`` long, unique, and ``length`` up to ``capacity``) into as few sequences as best fit can.

    Returns ``item, sequence_id, offset``. Offsets in a sequence leave no gap.
    """
    shared_dir(items.sparkSession)
    rounds: list[DataFrame] = []
    left, count = items.select("item", "length"), items.count()
    while count:
        tasks = -(-count // ITEMS_PER_TASK)
        packed = (
            left.withColumn("task", F.pmod(F.xxhash64("item"), F.lit(tasks)))
            .groupBy("task")
            .applyInArrow(_pack(capacity), "item long, bin long, shift long, filled long")
            .checkpoint(eager=True)
        )
        rounds.append(packed)
        left = packed.where((F.col("item") == F.col("bin")) & (F.col("filled") < nearly_full * capacity))
        left = left.select("item", F.col("filled").alias("length"))
        before, count = count, left.count()
        if tasks == 1 or count > 0.99 * before:
            break
    if not rounds:
        return items.select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    # From the last round back: what a sequence of one round became in the later ones.
    final = rounds.pop().select("item", F.col("bin").alias("sequence_id"), F.col("shift").alias("offset"))
    for packed in reversed(rounds):
        later = final.select(F.col("item").alias("bin"), "sequence_id", "offset")
        final = packed.join(later, "bin", "left").select(
            "item",
            F.coalesce("sequence_id", "bin").alias("sequence_id"),
            (F.col("shift") + F.coalesce("offset", F.lit(0))).alias("offset"),
        )
    return final


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``pieces``, which have a ``length`` of 1 to ``capacity``.

    The rows are written to the shared folder once, to give each a lasting number.
    """
    shared_dir(pieces.sparkSession)
    numbered = pieces.drop("sequence_id", "offset").withColumn("item", F.monotonically_increasing_id()).checkpoint(eager=True)
    return numbered.join(pack_items(numbered, capacity), "item").drop("item")


def training_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that kept their ``ids``: ``sequence_id, length, ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.unhex(F.array_join(F.transform(parts, lambda p: F.hex(p["ids"])), ""))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), ids.alias("ids"))
