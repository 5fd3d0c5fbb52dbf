"""Group spelling variants: each rare word and the much more frequent word one letter away.

A trie of all words and a trie of all reversed words number what may stand before
and after a letter. A word passes one pair of nodes (prefix, suffix) for each letter
that it skips, and one for each gap between its letters:

- words that skip a letter between the same two nodes differ in that letter,
- a word with a gap between two nodes lacks the letter that another one skips there.

So an equi-join on pairs of integers finds all words one replaced, missing or added
letter apart, and no others. At most one word per letter of the alphabet meets at a pair,
so no task gets a large group, however frequent a word is.

The number of a node is a 64-bit hash of the path to it. Every task numbers nodes alike
in this way, and no trie is ever held or sent as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.words import mix
from visitflow.session import shared_dir

# Letters of most languages written in Latin script.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
ASCII_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Multiplier of the path hashes.
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_words(docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS) -> DataFrame:
    """Every run of at least ``min_length`` letters in the texts: ``doc_id, word``, one row each, A-Z in lower case.

    Null and empty texts have no words. Other columns of ``docs`` are left out.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}"), F.lit(0))
    word = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", ASCII_CAPITALS, ASCII_CAPITALS.lower())).otherwise(F.col("run"))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", word.alias("word"))


def node_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of trie nodes that words pass.

    Returns for each pair the number of its word, the prefix node, the suffix node, whether a letter is
    skipped there, and whether an added letter counts there: in a row of equal letters only the first does,
    since adding any of them gives the same word.
    """
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    ends = np.cumsum(lengths)
    first = ends - lengths
    owner = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(letters)) - first[owner]
    powers = np.full(int(lengths.max(initial=0)) + 1, _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = mix((letters + np.uint64(1)) * _STEP)

    def paths(power: np.ndarray) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(values * powers[power], dtype=np.uint64))

    forward, backward = paths(place), paths(lengths[owner] - 1 - place)
    # A word of n letters has n + 1 gaps; gap i lies before letter i.
    gap_owner = np.repeat(np.arange(len(texts)), lengths + 1)
    gap = np.arange(len(gap_owner)) - np.repeat(first + np.arange(len(texts)), lengths + 1)
    at = first[gap_owner] + gap
    prefix = mix(forward[at] - forward[first[gap_owner]] + gap.astype(np.uint64))
    suffix = mix(backward[ends[gap_owner]] - backward[at] + (lengths[gap_owner] - gap).astype(np.uint64))
    letter = np.flatnonzero(gap < lengths[gap_owner])
    fresh = np.append(True, letters[1:] != letters[:-1])[: len(letters)] | (place == 0)
    none = np.zeros(len(gap_owner), dtype=bool)
    return (
        np.concatenate([gap_owner[letter], gap_owner]),
        np.concatenate([prefix[letter], prefix]).view(np.int64),
        np.concatenate([suffix[letter + 1], suffix]).view(np.int64),
        np.concatenate([~none[letter], none]),
        np.concatenate([fresh, none]),
    )


def _passed_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n", "prefix", "suffix", "skips", "adds"]
    for batch in batches:
        word, *columns = node_pairs(batch.column("word"))
        kept = [batch.column(c).take(pa.array(word)) for c in ("id", "n")]
        yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, columns)], names)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words one letter apart, in both directions: ``id, near_id, near_n``.

    ``vocabulary`` holds each word once: ``id, word, n``.
    """
    schema = "id long, n long, prefix long, suffix long, skips boolean, adds boolean"
    nodes = vocabulary.select("id", "word", "n").mapInArrow(_passed_nodes, schema)
    skipped = nodes.where("skips").select("prefix", "suffix", F.col("id").alias("near_id"), F.col("n").alias("near_n"), F.col("adds").alias("near_adds"))
    met = nodes.drop("adds").join(skipped, ["prefix", "suffix"]).where("if(skips, id != near_id, near_adds)")
    there = F.struct("id", "near_id", "near_n")
    back = F.struct(F.col("near_id").alias("id"), F.col("id").alias("near_id"), F.col("n").alias("near_n"))
    return met.select(F.inline(F.when(F.col("skips"), F.array(there)).otherwise(F.array(there, back))))


def _last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """Follow ``id -> form_id`` to the end of each chain, which has at most ``steps`` links."""
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        ahead = forms.select(F.col("id").alias("form_id"), F.col("form_id").alias("next_id"))
        forms = forms.join(ahead, "form_id", "left").select("id", F.coalesce("next_id", "form_id").alias("form_id")).checkpoint(eager=True)
    return forms.withColumnRenamed("form_id", "root_id")


def spelling_forms(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of each word in ``words`` (column ``word``, one row per occurrence).

    Words of at least ``min_length`` letters that occur ``min_count`` times or more are returned once each:

    - ``n``: its occurrences; ``n_near``: how many other such words are one letter away,
    - ``form``, ``form_n``: the most frequent of these (ties: the first in code-point order) and its
      occurrences, if it is at least ``ratio`` times as frequent as the word; else null,
    - ``root``: where following forms from word to word ends; the word itself if it has no form.

    Null words are skipped; without words the result is empty. Other columns of ``words`` are left out.
    ``ratio`` must be 2 or more, so that forms lead to ever more frequent words.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    shared_dir(words.sparkSession)
    counts = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Numbered in code-point order, so that the smaller number wins ties.
    vocabulary = (
        counts.where(F.col("n") >= min_count).orderBy("word").withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)
    )
    near = (
        near_words(vocabulary)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_near"), F.max(F.struct("near_n", (-F.col("near_id")).alias("order"))).alias("best"))
        .select("id", "n_near", F.col("best.near_n").alias("form_n"), (-F.col("best.order")).alias("form_id"))
    )
    known = vocabulary.join(near, "id", "left").checkpoint(eager=True)
    has_form = F.col("form_n") >= ratio * F.col("n")
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    forms = known.where(has_form).select("id", "form_id")
    roots = _last_forms(forms, steps=int(math.log(most, ratio)) + 1)
    spelled = lambda name: vocabulary.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    named = (
        known.where(has_form)
        .select("id", "form_id", "form_n")
        .join(roots, "id")
        .join(spelled("form"), "form_id")
        .join(spelled("root"), "root_id")
        .select("id", "form", "form_n", "root")
    )
    return known.drop("form_id", "form_n").join(named, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
