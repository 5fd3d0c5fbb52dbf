"""Remove passages that documents share, by hashing runs of consecutive sentences.

Long sentences are cut into parts, which count as sentences from there on. Every
run of ``span`` consecutive ones is hashed and matched over the whole corpus.
Wherever a run is not its first occurrence, its sentences are covered; covered
stretches of at least ``min_words`` words are cut out of the text. Of a passage
that begins and ends within sentences, up to ``PART_WORDS`` words at each end stay
uncovered, so ``min_words`` lies below the length from which passages should go.
The first document, by ``doc_id``, keeps the passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm.words import blocks, find_words, hash_runs, mix
from visitflow.session import shared_dir

_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".!?\n")] = True

# No part of a sentence has more words than this, so any 51 shared words hold at least 32 words of whole parts.
PART_WORDS = 10


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, number of words and first byte of every sentence, and the number of each text's first sentence.

    A sentence ends at ``.``, ``!``, ``?`` or a line end. One of ``PART_WORDS`` words or
    more is cut before the word with the smallest hash of every ``PART_WORDS`` in a row.
    So a passage has the same parts in every document, but for those at its ends,
    whatever stands around it. Case and punctuation don't count.
    """
    words = find_words(texts)
    if not len(words.hashes):
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(words.first), dtype=np.int64)
    stops = np.append(0, np.cumsum(_STOP[words.data]))
    opens = np.ones(len(words.starts), dtype=bool)
    opens[1:] = stops[words.starts[1:]] > stops[words.ends[:-1]]
    opens[words.first[:-1][words.first[:-1] < words.first[1:]]] = True
    count = len(opens) - PART_WORDS + 1
    if count > 0:
        least, at = words.hashes[:count], np.arange(count)
        for step in range(1, PART_WORDS):
            ahead = words.hashes[step : step + count]
            at = np.where(ahead < least, np.arange(step, step + count), at)
            least = np.minimum(ahead, least)
        sentence = np.cumsum(opens)
        opens[at[sentence[:count] == sentence[PART_WORDS - 1 :]]] = True
    begin = np.flatnonzero(opens)
    lengths = np.diff(np.append(begin, len(opens)))
    return hash_runs(words.hashes, lengths), lengths, words.starts[begin], np.searchsorted(begin, words.first)


def _hash_spans(span: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text"):
            hashes, _, _, first = sentences(rows.column("text"))
            counts = np.maximum(np.diff(first) - span + 1, 0)
            text = np.repeat(np.arange(rows.num_rows), counts)
            number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = first[text] + number
            run = hashes[at]
            for step in range(1, span):
                run = mix(run + hashes[at + step])
            # A run that the text itself has before; equal ones keep their order in this sort.
            order, again = np.lexsort((run, text)), np.zeros(len(text), dtype=bool)
            again[order[1:]] = (np.diff(text[order]) == 0) & (np.diff(run[order]) == 0)
            ids, keys = (rows.column(c).take(pa.array(text)) for c in ("doc_id", "text_hash"))
            yield pa.RecordBatch.from_arrays(
                [ids, keys, pa.array(number, pa.int32()), pa.array(again), pa.array(run.view(np.int64))],
                ["doc_id", "text_hash", "sentence", "again", "run"],
            )

    return spans


def repeated_runs(docs: DataFrame, span: int = 3) -> DataFrame:
    """Runs of ``span`` sentences that stand somewhere before.

    Returns ``doc_id, text_hash, covered`` for each document that has some, where
    ``covered`` lists the numbers, from 0, of the sentences that begin them.
    """
    shared_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    runs_of = lambda some: some.mapInArrow(_hash_spans(span), f"doc_id {id_type}, text_hash long, sentence int, again boolean, run long")
    runs, columns = runs_of(texts), ["doc_id", "text_hash", "sentence"]
    # The first document of each repeated run; null comes before all ids. Places are never compared, as most runs occur once.
    # A finished table, so that Spark can split the join where one run fills much of the corpus.
    firsts = (
        runs.groupBy("run")
        .agg(F.count(F.lit(1)).alias("times"), F.min("doc_id").alias("least"), F.bool_or(F.isnull("doc_id")).alias("unnamed"))
        .where("times > 1")
        .select("run", F.when(~F.col("unnamed"), F.col("least")).alias("first_id"))
        .checkpoint(eager=True)
    )
    in_first = F.col("doc_id").eqNullSafe(F.col("first_id"))
    later = runs.join(firsts, "run").where(F.col("again") | ~in_first).select(*columns)
    # Different texts under one id come in the order of their hashes. One stored twice doesn't repeat itself.
    shared = texts.groupBy("doc_id").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).where("a != b").select("doc_id").checkpoint(eager=True)
    if not shared.isEmpty():
        tied = runs_of(texts.join(shared, texts["doc_id"].eqNullSafe(shared["doc_id"]), "left_semi")).join(firsts, "run").where(in_first)
        least = tied.groupBy("run").agg(F.min("text_hash").alias("least_hash"))
        later = later.unionByName(tied.join(least, "run").where("text_hash != least_hash").select(*columns))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("sentence").alias("covered"))


def _cut(span: int, min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text"):
            texts, removed = rows.column("text"), np.zeros(rows.num_rows, np.int64)
            some = np.flatnonzero(rows.column("_covered").is_valid().to_numpy(zero_copy_only=False))
            changed = {}
            for i in some.tolist():
                text = texts[i].as_py().encode()
                _, lengths, begins, _ = sentences(texts.slice(i, 1))
                covered = np.zeros(len(lengths) + 1, dtype=np.int8)
                starts = rows.column("_covered")[i].values.to_numpy()
                for step in range(span):
                    covered[starts + step] = 1
                edges = np.flatnonzero(np.diff(covered, prepend=0))
                kept, upto = [], 0
                for a, b in zip(edges[::2], edges[1::2]):
                    if lengths[a:b].sum() >= min_words:
                        kept.append(text[upto : begins[a]])
                        upto = begins[b] if b < len(begins) else len(text)
                        removed[i] += lengths[a:b].sum()
                if removed[i]:
                    changed[i] = b"".join([*kept, text[upto:]]).decode()
            if changed:
                values = texts.to_pylist()
                for i, text in changed.items():
                    values[i] = text
                texts = pa.array(values, texts.type)
            columns = {**dict(zip(rows.schema.names, rows.columns)), "text": texts, "removed_words": pa.array(removed)}
            del columns["_covered"]
            yield pa.RecordBatch.from_pydict(columns)

    return cut


def without_repeats(docs: DataFrame, span: int = 3, min_words: int = 32) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the column ``removed_words``.

    ``docs`` holds ``doc_id`` and ``text``; its other columns pass through. Every row
    is kept: one that repeats earlier text throughout is left with an empty text, or
    what stands before its first word. Null and empty texts stay as they are. Rows
    that agree in ``doc_id`` and ``text`` are one document stored twice, and get the
    same text. A null ``doc_id`` comes before all others. Columns named
    ``removed_words`` are replaced.
    """
    docs = docs.drop("removed_words")
    found = repeated_runs(docs, span).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("covered").alias("_covered")
    )
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash"))
    joined = docs.join(found, same, "left").drop("_id", "_hash")
    return joined.mapInArrow(_cut(span, min_words), T.StructType([*docs.schema.fields, T.StructField("removed_words", T.LongType())]))
