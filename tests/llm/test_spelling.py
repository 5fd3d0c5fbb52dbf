"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from visitflow.llm.spelling import node_pairs, spelling_forms, text_words

SCHEMA = "word string, n int"


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_forms(words: list[str], min_length: int, min_count: int, ratio: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(w: str) -> str:
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def check(spark, words: list[str | None], **options: int) -> None:
    rows = spark.createDataFrame([(w, 1) for w in words], SCHEMA).repartition(3)
    got = [tuple(r) for r in spelling_forms(rows, **options).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_forms([w for w in words if w is not None], **{"min_length": 7, "min_count": 2, "ratio": 10, **options})


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    # Short words over few letters, so that repeated letters and many neighbours occur; frequencies fall steeply.
    vocabulary = ["".join(rng.choice("abé😀") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    words = [w for w in vocabulary for _ in range(int(rng.paretovariate(0.5)) % 200 + 1)]
    check(spark, words, min_length=2, min_count=2, ratio=2)
    check(spark, words, min_length=1, min_count=1, ratio=3)


def test_forms_lead_to_the_root(spark):
    # Made-up misspellings: each is ten times rarer than the next one.
    words = ["spelling"] * 2000 + ["speling"] * 200 + ["spelin"] * 20 + ["spalling"] * 2 + ["spellings"] * 200 + [None, ""]
    check(spark, words, min_length=6)
    check(spark, words)


def test_very_long_and_repeated_letters(spark):
    long = "ab" * 20_000
    check(spark, [long] * 20 + [long + "b"] * 2 + ["a" * 5000] * 2 + ["a" * 5001] * 30)


def test_no_words(spark):
    check(spark, [])
    check(spark, [None, "short"])


def test_pairs_of_an_empty_and_a_short_word():
    word, prefix, suffix, skips, adds = node_pairs(pa.array(["", "aa"]))
    assert word.tolist() == [1, 1, 0, 1, 1, 1]
    assert skips.tolist() == [True, True, False, False, False, False]
    assert adds.tolist() == [True, False, False, False, False, False]
    assert prefix[0] != prefix[1] and suffix[0] != suffix[1]


def test_words_of_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Über ÜBER-all x2y", "w"), (2, None, "w"), (3, "", None), (None, "naïve", "w")], "doc_id long, text string, word string"
    )
    got = [(r.doc_id, r.word) for r in text_words(docs, min_length=2).collect()]
    assert sorted(got, key=str) == sorted([(1, "Über"), (1, "Über"), (1, "all"), (None, "naïve")], key=str)
