"""Tell the language of texts by the character n-grams that they have.

A text is described by the relative frequency of its n-grams, weighed by how few texts have them
(TF-IDF). A multinomial logistic regression reads that description. It is trained example by example
with follow-the-regularised-leader steps; the elastic-net penalty leaves most weights at zero. Examples kept
apart then set a temperature, so that a score of 0.9 is right nine times in ten.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm.words import blocks, mix
from visitflow.session import shared_dir

UNKNOWN = "und"

# N-grams of one to so many characters are hashed to this many features.
LONGEST_GRAM = 3
FEATURES = 1 << 17

# Texts are read in pieces of so many characters, which bounds memory.
PIECE = 1 << 18

# Frequencies of a text add up to this. It sets the scale that the penalties refer to.
TOTAL = 30.0

_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Of every code point: 2 if it is a letter, 1 if a mark that belongs to one, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(sys.maxunicode + 1)], np.int8)


def gram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each text has each n-gram: text number, feature and count, in order.

    Case doesn't count, and whatever stands between words counts as one blank. Texts without a letter have no n-grams.
    """
    lowered = ["" if t is None else t.lower() for t in texts.to_pylist()]
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    points = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = _letters()[points]
    # Each text takes one blank after it; blanks that follow another one are left out.
    starts = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    inside = kinds > 0
    kept = inside | np.append(False, inside[:-1])
    kept[starts[:-1]] = inside[starts[:-1]]
    owner = np.repeat(np.arange(len(lowered)), np.diff(starts))[kept]
    values = mix((np.where(inside, points, 32)[kept].astype(np.uint64) + np.uint64(1)) * _STEP)
    lettered = np.bincount(np.repeat(np.arange(len(lowered)), np.diff(starts)), weights=kinds == 2, minlength=len(lowered)) > 0
    for first in range(0, len(values), PIECE):
        hashes = np.zeros(min(PIECE, len(values) - first), np.uint64)
        found = []
        for size in range(LONGEST_GRAM):
            ahead = values[first + size : first + PIECE + size]
            hashes = mix(hashes[: len(ahead)] + ahead)
            begins = owner[first : first + len(ahead)]
            whole = (begins == owner[first + size : first + size + len(ahead)]) & lettered[begins]
            found.append(begins[whole] * FEATURES + (hashes[whole] % np.uint64(FEATURES)).astype(np.int64))
        ordered = np.sort(np.concatenate(found))
        at = np.flatnonzero(np.diff(ordered, prepend=-1))
        keys.append(ordered[at])
        counts.append(np.diff(at, append=len(ordered)))
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    # A text that was read in several pieces has its counts in several places.
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.add.reduceat(counts, at) if len(at) else counts
    return keys[at] // FEATURES, keys[at] % FEATURES, counts


def _softmax(margins: np.ndarray) -> np.ndarray:
    raised = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def weighed(text: np.ndarray, feature: np.ndarray, count: np.ndarray, rarity: np.ndarray, texts: int) -> np.ndarray:
    """TF-IDF values of n-gram counts; those of a text add up to ``TOTAL``."""
    values = count * rarity[feature]
    sums = np.bincount(text, weights=values, minlength=texts)
    return TOTAL * values / sums[text]


def fit_weights(
    examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 3, rate: float = 0.5, l1: float = 0.05, l2: float = 0.01
) -> np.ndarray:
    """Multinomial logistic regression by follow-the-regularised-leader steps.

    Examples are features, their values and the class. The last row of the result is the intercept, which isn't penalised.
    """
    lead, squares = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def current(rows: np.ndarray) -> np.ndarray:
        penalty = np.where(rows == FEATURES, 0.0, 1.0)[:, None]
        beyond = np.sign(lead[rows]) * np.maximum(np.abs(lead[rows]) - l1 * penalty, 0)
        return -beyond / ((1 + np.sqrt(squares[rows])) / rate + l2 * penalty)

    rng = np.random.default_rng(0)
    for _ in range(passes):
        for number in rng.permutation(len(examples)):
            feature, value, label = examples[number]
            rows, value = np.append(feature, FEATURES), np.append(value, 1.0)
            weights = current(rows)
            error = _softmax(value @ weights)
            error[label] -= 1
            slope = value[:, None] * error
            grown = squares[rows] + slope**2
            lead[rows] += slope - (np.sqrt(grown) - np.sqrt(squares[rows])) / rate * weights
            squares[rows] = grown
    return current(np.arange(FEATURES + 1))


def fit_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are most likely; 1 without examples."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20, 200)
    losses = [-np.log(_softmax(margins / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


@dataclass
class LanguageModel:
    """Known languages, each n-gram feature's rarity and weights (the last row: intercepts), and the temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the probability of that language, to ``docs``.

        Null texts and texts without a letter get ``und`` and 0. So do all texts if the model had no examples.
        Only ``text`` is read. Columns of the two names are replaced.
        """
        model, names = self, ["lang_pred", "score"]
        docs = docs.drop(*names)

        def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in blocks(batches, "text", 1_000_000):
                text, feature, count = gram_counts(rows.column("text"))
                known = np.bincount(text, minlength=rows.num_rows) > 0
                language, score = np.full(rows.num_rows, UNKNOWN, object), np.zeros(rows.num_rows)
                if model.languages and known.any():
                    chances = _softmax(model.margins(text, feature, count, rows.num_rows) / model.temperature)
                    language[known] = np.array(model.languages, object)[chances.argmax(axis=1)][known]
                    score[known] = chances.max(axis=1)[known]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(language, pa.string()), pa.array(score)], [*rows.schema.names, *names])

        added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
        return docs.mapInArrow(predicted, T.StructType([*docs.schema.fields, *added]))

    def margins(self, text: np.ndarray, feature: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
        values = weighed(text, feature, count, self.rarity, texts)
        sums = [np.bincount(text, weights=values * w[feature], minlength=texts) for w in self.weights.T]
        return np.stack(sums, axis=1) + self.weights[-1]


def _texts_with(docs: DataFrame) -> DataFrame:
    """In how many texts each feature occurs, and under feature -1 the number of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(FEATURES + 1, np.int64)
        for rows in blocks(batches, "text", 1_000_000):
            held[:-1] += np.bincount(gram_counts(rows.column("text"))[1], minlength=FEATURES)
            held[-1] += rows.num_rows
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["feature", "texts"])

    return docs.select("text").mapInArrow(counted, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))


def _examples(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its features and their counts."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", 1_000_000):
            text, feature, count = gram_counts(rows.column("text"))
            ends = pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=rows.num_rows))), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (feature, count)]
            yield pa.RecordBatch.from_arrays([rows.column("lang"), rows.column("pick"), *lists], ["lang", "pick", "feature", "count"])

    return docs.select("lang", "pick", "text").mapInArrow(listed, "lang string, pick long, feature array<int>, count array<int>")


def fit_languages(docs: DataFrame, max_examples: int = 6000) -> LanguageModel:
    """Learn the languages in column ``lang`` from ``text``.

    How rare n-grams are is counted over all rows that have a language. The regression sees about
    ``max_examples`` different texts, equally many of each language as far as there are enough, chosen
    by a hash; one in five of them only sets the temperature. Rows without a language, or without a letter in
    their text, teach nothing. Other columns aren't read.
    """
    shared_dir(docs.sparkSession)
    known = docs.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # One number per language and per feature comes to the driver.
    rows_of = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(rows_of)
    if not languages:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES + 1, 0)), 1.0)
    held = np.zeros(FEATURES + 1)
    for feature, texts in _texts_with(known).collect():
        held[feature] = texts
    rarity = np.log((1 + held[-1]) / (1 + held[:-1])) + 1
    wanted = max_examples / len(languages)
    shares = docs.sparkSession.createDataFrame([(k, int(min(1.0, wanted / n) * 1_000_000)) for k, n in rows_of.items()], "lang string, share long")
    picked = (
        known.withColumn("pick", F.xxhash64("text"))
        .join(F.broadcast(shares), "lang")
        .where(F.pmod("pick", F.lit(1_000_000)) < F.col("share"))
        .dropDuplicates(["lang", "pick"])
    )

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("pick", "ascending"), ("lang", "ascending")]).combine_chunks()
        labels = np.searchsorted(languages, rows.column("lang").to_pylist())
        feature, count = (rows.column(c).combine_chunks() for c in ("feature", "count"))
        sizes = feature.value_lengths().to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(sizes)), sizes)
        feature, count = feature.flatten().to_numpy(), count.flatten().to_numpy()
        values = weighed(text, feature, count, rarity, len(sizes))
        ends = np.cumsum(sizes)
        apart = np.arange(len(sizes)) % 5 == 4
        examples = [(feature[e - s : e], values[e - s : e], y) for e, s, y, a in zip(ends, sizes, labels, apart) if s and not a]
        weights = fit_weights(examples, len(languages))
        margins = LanguageModel(languages, rarity, weights, 1.0).margins(text, feature, count, len(sizes))
        unseen = apart & (sizes > 0)
        temperature = fit_temperature(margins[unseen], labels[unseen])
        return pa.table({"weights": pa.array([weights.astype("<f4").tobytes()], pa.binary()), "temperature": [temperature]})

    fitted = _examples(picked).groupBy().applyInArrow(train, "weights binary, temperature double").first()
    if fitted is None:
        return LanguageModel([], rarity, np.zeros((FEATURES + 1, 0)), 1.0)
    weights = np.frombuffer(fitted.weights, "<f4").reshape(FEATURES + 1, -1)
    return LanguageModel(languages, rarity, weights, fitted.temperature)
