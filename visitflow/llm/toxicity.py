"""Classify documents into toxicity categories with a chain of linear models.

The categories are predicted one after another. Each model is a logistic
regression on the words that a text has, on the parts of those words, and on the
probabilities of all categories before its own. Parts tell of words that no
example had, such as other forms of a known stem. In training the probabilities
come from models that haven't seen the document (out-of-fold), as they will when
new documents are scored. They also show from which probability on a category holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm.words import blocks, find_words, word_parts
from visitflow.session import shared_dir

# Words and their parts are hashed to this many features.
FEATURES = 1 << 18

# Bytes in a part of a word; the word's two ends count as one each.
PART_BYTES = 4

# Features closer to chance than two standard deviations (in tenths, as below) are mostly noise and get no weight.
LEAST_ASSOCIATION = 0.2

# Sums run over so many pairs at a time, which bounds their memory.
PAIRS_AT_ONCE = 1 << 20

# Words and parts take about 40 times the bytes of their texts while they are found.
BLOCK_BYTES = 1_000_000


def _each_once(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting is much faster here than the hash table of ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and feature (a word or a part of one), each once, in order."""
    words = find_words(texts)
    distinct, sample, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    held = _each_once(text * max(1, len(distinct)) + number)
    text, word = held // max(1, len(distinct)), held % max(1, len(distinct))
    owner, parts = word_parts(words, sample, PART_BYTES)
    counts = np.bincount(owner, minlength=len(distinct))
    first, size = np.cumsum(counts) - counts, counts[word]
    at = np.arange(size.sum()) + np.repeat(first[word] - (np.cumsum(size) - size), size)
    text, hashes = np.concatenate([text, np.repeat(text, size)]), np.concatenate([distinct[word], parts[at]])
    pairs = _each_once(text * FEATURES + (hashes % np.uint64(FEATURES)).astype(np.int64))
    return pairs // FEATURES, pairs % FEATURES


def _sums(to: np.ndarray, count: int, values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """For each number below ``count``, the sum of ``values[of]`` where ``to`` has it."""
    sums = np.zeros(count)
    for i in range(0, len(to), PAIRS_AT_ONCE):
        sums += np.bincount(to[i : i + PAIRS_AT_ONCE], weights=values[of[i : i + PAIRS_AT_ONCE]], minlength=count)
    return sums


def _margins(weights: np.ndarray, text: np.ndarray, feature: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """``weights`` has one entry per feature, then one per earlier category, then the intercept."""
    return _sums(text, len(earlier), weights, feature) + earlier @ weights[FEATURES:-1] + weights[-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _association(text: np.ndarray, feature: np.ndarray, label: np.ndarray) -> np.ndarray:
    """How far each feature's share of positive texts is from what chance gives, in standard deviations, over 10."""
    share = label.mean()
    texts = _sums(feature, FEATURES, np.ones(len(label)), text)
    positive = _sums(feature, FEATURES, label, text)
    return np.abs(positive - share * texts) / np.sqrt(share * (1 - share) * texts + 1) / 10


def fit_linear(text: np.ndarray, feature: np.ndarray, earlier: np.ndarray, label: np.ndarray, steps: int = 80, ridge: float = 1e-5) -> np.ndarray:
    """Logistic regression by accelerated gradient steps.

    Features count in proportion to their association with the label, so that
    telling ones are learned before rare ones are memorised.
    """
    weights = np.zeros(FEATURES + earlier.shape[1] + 1)
    if not 0 < label.sum() < len(label):
        weights[-1] = 30.0 if len(label) and label.all() else -30.0
        return weights
    scale = np.concatenate([_association(text, feature, label), np.ones(earlier.shape[1] + 1)])
    telling = (scale > LEAST_ASSOCIATION)[feature]
    text, feature = text[telling], feature[telling]

    def slope(error: np.ndarray) -> np.ndarray:
        sums = _sums(feature, FEATURES, error, text)
        return scale * np.concatenate([sums, earlier.T @ error, [error.sum()]]) / len(label)

    # The step is as long as the steepest direction allows.
    along = np.ones(len(weights))
    for _ in range(8):
        along /= np.linalg.norm(along)
        along = slope(_margins(scale * along, text, feature, earlier))
    step = 3.0 / np.linalg.norm(along)
    ahead = weights
    for n in range(steps):
        moved = ahead - step * (slope(_sigmoid(_margins(scale * ahead, text, feature, earlier)) - label) + ridge * ahead)
        ahead = moved + n / (n + 3) * (moved - weights)
        weights = moved
    return scale * weights


def best_cut(found: np.ndarray, label: np.ndarray) -> float:
    """The probability from which on a category best holds: false positives and misses weigh the same (largest F1)."""
    if not 0 < label.sum() < len(label):
        return 0.5
    order = np.argsort(-found, kind="stable")
    found, hits = found[order], np.cumsum(label[order])
    ends = np.flatnonzero(np.append(found[1:] < found[:-1], True))
    best = ends[np.argmax(2 * hits[ends] / (ends + 1 + hits[-1]))]
    return float(found[best] + (found[best + 1] if best + 1 < len(found) else 0.0)) / 2


def _train(category: str, earlier: list[str]) -> Callable[[tuple, pa.Table], pa.Table]:
    def train(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id").combine_chunks()
        features = rows.column("features").combine_chunks()
        text = np.repeat(np.arange(len(features), dtype=np.int32), features.value_lengths().to_numpy(zero_copy_only=False))
        given = np.stack([rows.column(c).to_numpy() for c in earlier], axis=1) if earlier else np.zeros((len(features), 0))
        weights = fit_linear(text, features.flatten().to_numpy(), given, rows.column(category).to_numpy().astype(float))
        return pa.table({"model": pa.array([key[0].as_py()], pa.int32()), "weights": pa.array([weights.astype("<f4").tobytes()], pa.binary())})

    return train


@dataclass
class ClassifierChain:
    """Weights of the fitted models by category, in the order of the chain, and the probability from which on each holds."""

    models: dict[str, np.ndarray]
    cuts: dict[str, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``p_<category>`` for each category to ``docs``. Null and empty texts are scored as texts without words."""
        models = self.models
        names = [f"p_{c}" for c in models]
        docs = docs.drop(*names)

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in blocks(batches, "text", BLOCK_BYTES):
                text, feature = text_features(rows.column("text"))
                given = np.zeros((rows.num_rows, 0))
                for weights in models.values():
                    given = np.column_stack([given, _sigmoid(_margins(weights, text, feature, given))])
                columns = [pa.array(p) for p in given.T]
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, *names])

        return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, *(T.StructField(n, T.DoubleType()) for n in names)]))


def _examples(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``features``: the hashed words and parts of words that it has."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", BLOCK_BYTES):
            text, feature = text_features(rows.column("text"))
            ends = np.append(0, np.cumsum(np.bincount(text, minlength=rows.num_rows)))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int32()))
            rest = rows.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, lists], [*rest.schema.names, "features"])

    others = [f for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(listed, T.StructType([*others, T.StructField("features", T.ArrayType(T.IntegerType()))]))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], max_examples: int = 12_000, folds: int = 3) -> ClassifierChain:
    """Fit a chain on labelled documents.

    ``docs`` holds ``doc_id, text``; ``labels`` holds ``doc_id`` and a column of 0, 1 or
    null for each category. About ``max_examples`` labelled documents, picked by a
    hash of their id, are used if there are more; rows without an id are not. If all
    examples of a category agree, so do all its predictions; without an example the
    prediction is 0.
    """
    shared_dir(docs.sparkSession)
    labels = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
    share = min(1.0, max_examples / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").join(picked, "doc_id").groupBy("doc_id", *categories).agg(F.min("text").alias("text"))
    rows = _examples(texts).withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(folds)).cast("int")).checkpoint(eager=True)
    models, cuts, earlier = {}, {}, []
    for category in categories:
        # Model number i leaves fold i out; the last one sees all examples.
        seen = F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds)), lambda m: m != F.col("fold"))).alias("model")
        labelled = rows.where(F.col(category).isin(0, 1)).select("doc_id", "features", category, *earlier, seen)
        weights = {
            r.model: np.frombuffer(r.weights, "<f4").astype(float)
            for r in labelled.groupBy("model").applyInArrow(_train(category, earlier), "model int, weights binary").collect()
        }
        none = fit_linear(np.zeros(0, int), np.zeros(0, int), np.zeros((0, len(earlier))), np.zeros(0))
        models[category] = weights.get(folds, none)
        rows = _with_unseen(rows, weights, none, earlier, f"p_{category}").checkpoint(eager=True)
        found = rows.where(F.col(category).isin(0, 1)).select(F.col(f"p_{category}").alias("p"), F.col(category).alias("label")).collect()
        cuts[category] = best_cut(np.array([r.p for r in found]), np.array([r.label for r in found]))
        earlier = [*earlier, f"p_{category}"]
    return ClassifierChain(models, cuts)


def _with_unseen(rows: DataFrame, weights: dict[int, np.ndarray], none: np.ndarray, earlier: list[str], name: str) -> DataFrame:
    """Add each example's probability under the model that left its fold out."""

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, fold = batch.column("features"), batch.column("fold").to_numpy()
            text = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy(zero_copy_only=False))
            given = np.stack([batch.column(c).to_numpy() for c in earlier], axis=1) if earlier else np.zeros((len(fold), 0))
            found = np.zeros(len(fold))
            for f in np.unique(fold).tolist():
                margins = _margins(weights.get(f, none), text, features.flatten().to_numpy(), given)
                found[fold == f] = _sigmoid(margins[fold == f])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, name])

    return rows.mapInArrow(unseen, T.StructType([*rows.schema.fields, T.StructField(name, T.DoubleType())]))
