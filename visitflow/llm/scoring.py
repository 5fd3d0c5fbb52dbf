"""Language-model scores of documents from the n-gram counts of the corpus itself.

Stupid backoff: a word scores ``count(n-gram) / count(n-gram without the word)``
for the n-gram of ``order`` words that ends with it, when that occurs at least
``min_count`` times in the corpus. Otherwise the n-gram loses its first word, at
the price of a factor ``backoff``, down to ``count(word) / N`` for the word alone.
A document's score is the sum of the logarithms over its words.

Documents are dealt into blocks of bounded text size. Each block explodes its
texts into n-grams and sends every distinct one once, with its count, to the
hash range that holds that part of the count table. The range adds up the
counts and answers each block, which then sums per document. An n-gram that
fills the corpus therefore costs one row entry per block, not one per document.

Words and pairs are counted first. A longer n-gram can't occur more often than
the two that it holds, one word shorter, so it is sent only if both of those
occur ``min_count`` times. Most rare n-grams are never sent.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm.words import mix, word_hashes
from visitflow.session import shared_dir

# Text of one block. The larger it is, the fewer n-grams are sent by several blocks.
BLOCK_BYTES = 16_000_000

# One hash range of the count table receives about the n-grams of this much text.
RANGE_BYTES = 16_000_000

# The n-grams of a block are looked up in this many rounds, as a power of two.
LEAD_BITS = 3


def _ngrams(texts: pa.ChunkedArray, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end with each word, for every n up to ``order``; each word's place in its text; word offsets.

    An n-gram that would begin before its text has no meaning; the place tells.
    """
    words, offsets = word_hashes(texts)
    place = np.arange(len(words), dtype=np.int32) - np.repeat(offsets[:-1].astype(np.int32), np.diff(offsets))
    grams = [words]
    for _ in range(1, order):
        grams.append(mix(mix(np.roll(grams[-1], 1)) + words))
    return grams, place, offsets


def _passes(order: int) -> list[list[int]]:
    """The n-grams counted together, by their number of words less one."""
    return [list(range(min(order, 2))), *([n] for n in range(2, order))]


def _pack(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: sorted hashes and small counts compress well that way."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpack(packed: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    planes = [np.frombuffer(x.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1) for x in packed]
    return [np.ascontiguousarray(x.T).view(kind).ravel() for x in planes]


def _ends(place: np.ndarray, totals: list[np.ndarray], n: int) -> np.ndarray:
    """Whether each word ends an n-gram worth counting: it lies within a text, and both its shorter parts are frequent."""
    inside = place >= n
    if n > 1:
        inside &= (totals[n - 1] > 0) & (np.roll(totals[n - 1], 1) > 0)
    return inside


def _totals(every: list[np.ndarray], place: np.ndarray, answers: pa.Table, passes: list[list[int]], min_count: int) -> list[np.ndarray]:
    """Corpus counts of the n-grams that end with each word, for every n in ``passes``; 0 for rare ones of two words or more."""
    answers = answers.sort_by([("step", "ascending"), ("range", "ascending")])
    step, parts = answers.column("step").to_numpy(), _unpack(answers.column("totals"), np.uint64)
    totals = []
    for number, lengths in enumerate(passes):
        reply = np.concatenate([np.zeros(0, np.uint64), *(parts[i] for i in np.flatnonzero(step == number))])
        ends = [_ends(place, totals, n) for n in lengths]
        found = [np.zeros(len(place), np.uint64) for _ in lengths]
        # The reply follows the order of the distinct n-grams; hashing finds them much faster than a search.
        # A few leading bits at a time keep the hash tables small.
        leads = [(every[n] >> np.uint64(64 - LEAD_BITS)).astype(np.uint8) for n in lengths]
        first = 0
        for lead in range(1 << LEAD_BITS):
            chosen = [np.flatnonzero(inside & (of_word == lead)) for inside, of_word in zip(ends, leads)]
            codes, grams = pd.factorize(np.concatenate([every[n][at] for n, at in zip(lengths, chosen)]))
            in_order = np.empty(len(grams), np.uint64)
            in_order[np.argsort(grams)] = reply[first : first + len(grams)]
            first += len(grams)
            for total, at, code in zip(found, chosen, np.split(codes, np.cumsum([len(at) for at in chosen])[:-1])):
                total[at] = in_order[code]
        totals += [np.where(total >= min_count, total, 0) if n else total for n, total in zip(lengths, found)]
    return totals


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Hash ranges are contiguous, so sorted hashes stay sorted from range to range."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _requests(step: int, order: int, min_count: int, ranges: int) -> Callable[[tuple, pa.Table, pa.Table | None], pa.Table]:
    passes = _passes(order)

    def requests(key: tuple, rows: pa.Table, answers: pa.Table | None) -> pa.Table:
        """The distinct n-grams of one block that are to be counted in this step, by hash range."""
        every, place, _ = _ngrams(rows.column("text"), passes[step][-1] + 1)
        totals = _totals(every, place, answers, passes[:step], min_count) if step else []
        grams, counts = np.unique(np.concatenate([every[n][_ends(place, totals, n)] for n in passes[step]]), return_counts=True)
        cuts = np.searchsorted(_range_of(grams, ranges), np.arange(ranges + 1))
        filled = np.flatnonzero(np.diff(cuts))
        return pa.table(
            {
                "block": pa.array(np.full(len(filled), key[0].as_py()), pa.int64()),
                "range": pa.array(filled, pa.int64()),
                "grams": pa.array([_pack(grams[cuts[i] : cuts[i + 1]]) for i in filled], pa.binary()),
                "counts": pa.array([_pack(counts[cuts[i] : cuts[i + 1]].astype(np.uint32)) for i in filled], pa.binary()),
            }
        )

    return requests


def _add_up(key: tuple, rows: pa.Table) -> pa.Table:
    """Corpus-wide counts of one hash range, sent back to each block in the order in which it asked."""
    asked = _unpack(rows.column("grams"), np.uint64)
    counts = np.concatenate(_unpack(rows.column("counts"), np.uint32))
    codes, _ = pd.factorize(np.concatenate(asked))
    totals = np.bincount(codes, weights=counts)[codes].astype(np.uint64)
    ends = np.cumsum([len(x) for x in asked])
    parts = [_pack(totals[end - len(x) : end]) for x, end in zip(asked, ends)]
    return pa.table({"block": rows.column("block"), "range": rows.column("range"), "totals": pa.array(parts, pa.binary())})


def _score(order: int, backoff: float, min_count: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def score(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        every, place, offsets = _ngrams(rows.column("text"), order)
        totals = _totals(every, place, answers, _passes(order), min_count)
        logs = np.log(totals[0].astype(np.float64))
        known = np.zeros(len(place), dtype=bool)
        for n in range(1, order):
            logs += np.where(place >= n, math.log(backoff), 0.0)
            often = np.flatnonzero(totals[n])
            logs[often] = np.log(totals[n][often] / totals[n - 1][often - 1])
            known[often] = True
        sums = np.concatenate([[0.0], np.cumsum(logs)])
        alone = np.concatenate([[0], np.cumsum(~known)])
        return pa.table(
            {
                "doc_id": rows.column("doc_id"),
                "n_words": pa.array(np.diff(offsets), pa.int64()),
                "n_backoff": pa.array(np.diff(alone[offsets]), pa.int64()),
                "log_sum": pa.array(np.diff(sums[offsets]), pa.float64()),
            }
        )

    return score


def _corpus_counts(dealt: DataFrame, order: int, min_count: int, ranges: int) -> DataFrame:
    """The answers to all blocks of ``dealt``: ``block, range, totals, step``, one step for each pass over the texts."""
    asked = "block long, range long, grams binary, counts binary"
    first = _requests(0, order, min_count, ranges)
    requests = dealt.groupBy("block").applyInArrow(lambda key, rows: first(key, rows, None), asked)
    answers = None
    for step in range(len(_passes(order))):
        if answers is not None:
            both = dealt.groupBy("block").cogroup(answers.groupBy("block"))
            requests = both.applyInArrow(_requests(step, order, min_count, ranges), asked)
        reply = requests.groupBy("range").applyInArrow(_add_up, "block long, range long, totals binary").withColumn("step", F.lit(step))
        answers = reply if answers is None else answers.unionByName(reply)
    return answers


def backoff_scores(docs: DataFrame, order: int = 3, backoff: float = 0.4, min_count: int = 2) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``; other columns are ignored) against the whole table.

    Returns ``doc_id, n_words, n_backoff, log_score, word_score``: the number of
    words, how many of them ended no known n-gram of two words or more, the summed natural logarithm,
    and its mean per word. Words are runs of ASCII letters (lower-cased),
    digits and non-ASCII characters. A text that is null, empty or has no words
    scores null. Repeated rows count, and return, once each.
    """
    shared_dir(docs.sparkSession)
    doc_type = docs.schema["doc_id"].dataType
    rows = docs.select("doc_id", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, ranges = math.ceil(size / BLOCK_BYTES) or 1, math.ceil(size / RANGE_BYTES) or 1
    has_text = F.coalesce(F.length("text") > 0, F.lit(False))
    dealt = rows.where(has_text).withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    answers = _corpus_counts(dealt, order, min_count, ranges)
    schema = T.StructType(
        [
            T.StructField("doc_id", doc_type),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_backoff", T.LongType()),
            T.StructField("log_sum", T.DoubleType()),
        ]
    )
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(order, backoff, min_count), schema)
    empty = rows.where(~has_text).select("doc_id", F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0.0))
    scored = scored.union(empty).checkpoint(eager=True)
    total = scored.agg(F.sum("n_words")).first()[0] or 1
    log_score = F.when(F.col("n_words") > 0, F.col("log_sum") - F.col("n_backoff") * math.log(max(total, 1)))
    return scored.select(
        "doc_id", "n_words", "n_backoff", log_score.alias("log_score"), (log_score / F.col("n_words")).alias("word_score")
    )
