"""Find benchmark text inside a training corpus with a positional inverted index.

The index is a table of shards. Each shard holds the postings of some
documents: for every term the sorted positions at which it occurs. A benchmark
item is cut into windows of consecutive words. For each window a shard takes
the list of its rarest term, shifts it to where the window would begin, and
keeps the places that the lists of the other terms, rarest first, confirm.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm.words import blocks, word_hashes
from visitflow.session import new_run_dir

# Positions of two documents in a shard lie this far apart, so no match crosses over.
DOC_GAP = 1_000

# Words of benchmark text searched for at once; a larger benchmark takes several passes.
WORDS_PER_PASS = 500_000

# Shards in a row group of the stored index. A task holds a whole row group, and a shard takes some megabytes.
SHARDS_PER_GROUP = 4

_HITS = "shard long, slot int, item string, first int, last int, off_by int"


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in blocks(batches, "text"):
        words, offsets = word_hashes(rows.column("text"))
        begins = offsets[:-1] + np.arange(rows.num_rows) * DOC_GAP
        places = np.arange(len(words)) + np.repeat(np.arange(rows.num_rows) * DOC_GAP, np.diff(offsets))
        order = np.argsort(words, kind="stable")
        terms, first = np.unique(words[order], return_index=True)
        documents = pa.StructArray.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), pa.array(begins, pa.int64())],
            ["doc_id", "n_words", "begins"],
        )
        whole = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([uuid.uuid4().int >> 65], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), documents),
                whole(terms.view(np.int64), pa.int64()),
                whole(np.append(first, len(words)), pa.int32()),
                whole(places[order], pa.int32()),
            ],
            ["shard", "documents", "terms", "starts", "places"],
        )


def positional_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the inverted index of ``docs`` (``doc_id, text``) to ``path`` and return it.

    One row per shard: its documents in order (``doc_id, n_words, begins``),
    its distinct terms in ascending order, where each term's list starts in
    ``places``, and the positions themselves.
    """
    schema = T.StructType(
        [
            T.StructField("shard", T.LongType()),
            T.StructField(
                "documents",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("doc_id", docs.schema["doc_id"].dataType),
                            T.StructField("n_words", T.LongType()),
                            T.StructField("begins", T.LongType()),
                        ]
                    )
                ),
            ),
            T.StructField("terms", T.ArrayType(T.LongType())),
            T.StructField("starts", T.ArrayType(T.IntegerType())),
            T.StructField("places", T.ArrayType(T.IntegerType())),
        ]
    )
    shards = docs.select("doc_id", "text").mapInArrow(_postings, schema)
    shards.write.option("parquet.block.row.count.limit", SHARDS_PER_GROUP).parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        words, offsets = word_hashes(rows.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words.view(np.int64)))
        yield pa.RecordBatch.from_arrays([rows.column("item"), lists], ["item", "words"])


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The benchmark's items as word hashes, in parts of about ``WORDS_PER_PASS`` words."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    words = items.distinct().mapInArrow(_item_words, "item string, words array<long>").where(F.size("words") > 0)
    total = words.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = math.ceil(total / WORDS_PER_PASS)
    for part in range(parts):
        found = words.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).collect()
        yield [(r.item, np.array(r.words, np.int64).view(np.uint64)) for r in found]


def _search(items: list[tuple[str, np.ndarray]], window: int, slack: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    terms, flat = np.unique(np.concatenate([words for _, words in items]), return_inverse=True)
    ends = np.cumsum([len(words) for _, words in items])
    owner, rows = [], []
    for i, (_, words) in enumerate(items):
        begin = ends[i] - len(words)
        size = min(window, len(words))
        for first in range(begin, ends[i] - size + 1):
            owner.append(i)
            rows.append(np.concatenate([flat[first : first + size], np.full(window - size, len(terms))]))
    windows, owner = np.array(rows), np.array(owner)

    def hits_of(chosen: np.ndarray, counts: np.ndarray, lists: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Where one window begins, and by how much its worst-placed word is off there."""
        places = np.argsort(counts[chosen], kind="stable")
        places = places[chosen[places] < len(terms)]
        begins = lists(chosen[places[0]]) - places[0]
        off = np.zeros(len(begins), np.int64)
        for place in places[1:]:
            if not len(begins):
                break
            there, wanted = lists(chosen[place]), begins + place
            after = np.searchsorted(there, wanted)
            gap = np.minimum(np.abs(there[np.minimum(after, len(there) - 1)] - wanted), np.abs(there[np.maximum(after - 1, 0)] - wanted))
            near = gap <= slack
            begins, off = begins[near], np.maximum(off, gap)[near]
        return begins, off

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                values = lambda name: batch.column(name)[row].values.to_numpy(zero_copy_only=False)
                if not len(values("terms")):
                    continue
                own, starts, places = values("terms").view(np.uint64), values("starts"), values("places").astype(np.int64)
                at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                counts = np.append(np.where(own[at] == terms, np.diff(starts)[at], 0), len(places) + 1)
                lists = lambda term: places[starts[at[term]] : starts[at[term] + 1]]
                documents = batch.column("documents")[row].values
                begins, lengths = (documents.field(x).to_numpy() for x in ("begins", "n_words"))
                found = []
                for w in np.flatnonzero(counts[windows].min(axis=1) > 0):
                    first, off = hits_of(windows[w], counts, lists)
                    if len(first):
                        size = int((windows[w] < len(terms)).sum())
                        slot = np.maximum(np.searchsorted(begins, first + slack, side="right") - 1, 0)
                        first = first - begins[slot]
                        last = np.minimum(first + size, lengths[slot])
                        found += zip(slot.tolist(), [int(owner[w])] * len(first), off.tolist(), np.maximum(first, 0).tolist(), last.tolist())
                if found:
                    yield _spans(int(batch.column("shard")[row].as_py()), sorted(found))

    def _spans(shard: int, found: list[tuple[int, int, int, int, int]]) -> pa.RecordBatch:
        """Join the overlapping windows of an item in a document into one span."""
        spans: list[list[int]] = []
        for slot, item, off, first, last in found:
            if spans and spans[-1][:3] == [slot, item, off] and first <= spans[-1][4]:
                spans[-1][4] = max(spans[-1][4], last)
            else:
                spans.append([slot, item, off, first, last])
        slot, item, off, first, last = (list(x) for x in zip(*spans))
        columns = [[shard] * len(spans), slot, [items[i][0] for i in item], first, last, off]
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["shard", "slot", "item", "first", "last", "off_by"]
        )

    return search


def find_passages(index: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Where words of ``benchmark`` items (``item_id, text``) occur in the indexed documents.

    An item matches where ``window`` consecutive words of it do, or all its
    words if it has fewer. Returns ``shard, slot`` (the document), ``item``,
    and the span of words from ``first`` to before ``last``. ``off_by`` is 0
    for an exact phrase; up to ``slack`` (below half of ``DOC_GAP``), each word
    may lie that many places from where the phrase has it.
    """
    found = index.sparkSession.createDataFrame([], _HITS)
    for items in _passes(benchmark):
        found = found.unionByName(index.mapInArrow(_search(items, window, slack), _HITS))
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 2) -> DataFrame:
    """How much of each document is benchmark text.

    ``docs`` holds ``doc_id, text``, ``benchmark`` holds ``item_id, text``; other
    columns are ignored. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside an exact window), ``items`` (ids, as
    sorted strings, of the items with such a window) and ``near_items`` (items
    whose words lie within ``slack`` places of the phrase). Null texts have no
    words; items without words match nothing; a null item id reads as "".
    """
    index = positional_index(docs, new_run_dir(docs.sparkSession, "positional-index"))
    spans = F.array_sort(F.collect_list(F.when(F.col("off_by") == 0, F.struct("first", "last"))))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda done, span: F.struct(
            (done.words + F.greatest(F.lit(0), span.last - F.greatest(done.upto, span.first))).alias("words"),
            F.greatest(done.upto, span.last).alias("upto"),
        ),
    )
    hits = (
        find_passages(index, benchmark, window, slack)
        .groupBy("shard", "slot")
        .agg(
            spans.alias("spans"),
            F.array_sort(F.collect_set(F.when(F.col("off_by") == 0, F.col("item")))).alias("items"),
            F.array_sort(F.collect_set(F.when(F.col("off_by") > 0, F.col("item")))).alias("near_items"),
        )
        .select("shard", "slot", covered.words.cast("long").alias("n_hit"), "items", "near_items")
    )
    rows = index.select("shard", F.posexplode("documents").alias("slot", "document"))
    none = F.array().cast("array<string>")
    return rows.join(hits, ["shard", "slot"], "left").select(
        "document.doc_id",
        "document.n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )
