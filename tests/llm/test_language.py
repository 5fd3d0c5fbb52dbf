"""Language models: n-gram counts against plain counting, and accuracy on texts that training didn't see."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from visitflow.llm.language import LONGEST_GRAM, PIECE, TOTAL, fit_languages, fit_temperature, gram_counts, weighed

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": "ka to mi re su no ha".split(), "bb": "ka strö mü lich ung der to".split(), "cc": "ка то ми ре су но".split()}


def made_up(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def plain_counts(text: str | None) -> list[int]:
    clean = re.sub(r"[\W\d_]+", " ", (text or "").lower()).lstrip(" ")
    clean += "" if clean.endswith(" ") or not clean else " "
    grams = Counter(clean[i : i + n] for n in range(1, LONGEST_GRAM + 1) for i in range(len(clean) - n + 1))
    return sorted(grams.values())


def test_counts_equal_plain_counting():
    rng = random.Random(1)
    texts = ["Ab, ab!  AB3c", None, "", "12 %", "é", "x" * 5, made_up(rng, "bb", 30), "12ab", "ab\n"]
    texts += [" ".join(rng.choice(["to", "ka", "mi"]) for _ in range(PIECE // 2)), "to"]
    text, feature, count = gram_counts(pa.array(texts, pa.string()))
    for i, t in enumerate(texts):
        assert sorted(count[text == i].tolist()) == plain_counts(t), t and t[:20]
    assert (np.diff(text) >= 0).all()
    values = weighed(text, feature, count, np.ones(feature.max() + 1), len(texts))
    assert np.allclose(np.bincount(text, weights=values)[np.unique(text)], TOTAL)


def test_unseen_texts_are_told_apart(spark):
    rng = random.Random(2)
    langs = ["aa"] * 200 + ["bb"] * 60 + ["cc"] * 30
    docs = [(i, made_up(rng, lang, rng.randint(3, 40)), lang, "x") for i, lang in enumerate(langs)]
    # Copies, rows without a language or a text, and languages without any letter to learn from.
    docs += [docs[0]] * 50 + [(900, None, "aa", "x"), (901, "ka to", None, "x"), (902, "12", "dd", None), (None, "", "aa", "x")]
    model = fit_languages(spark.createDataFrame(docs, SCHEMA).repartition(4))
    unseen = [(i, made_up(rng, lang, 12), lang, "x") for i, lang in enumerate(langs)]
    odd = [(1000, None, "aa", "x"), (1001, "", "aa", "x"), (1002, "12 – 3!", None, "x"), (1003, made_up(rng, "cc", 100_000), "cc", "x")]
    found = model.predict(spark.createDataFrame(unseen + odd, SCHEMA).repartition(4))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(unseen) + len(odd) and all(0 <= r.score <= 1 for r in rows.values())
    assert sum(rows[i].lang_pred == lang for i, lang in enumerate(langs)) >= 0.97 * len(langs)
    assert [(rows[i].lang_pred, rows[i].score) for i in (1000, 1001, 1002)] == [("und", 0)] * 3
    assert rows[1003].lang_pred == "cc"


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "ka to", None, "x"), (2, None, "aa", "x")], SCHEMA)
    for known in (docs, docs.where("false"), spark.createDataFrame([(1, "12", "aa", "x")], SCHEMA)):
        model = fit_languages(known)
        assert model.predict(docs.where("false")).count() == 0
    assert [r.lang_pred for r in fit_languages(docs).predict(docs).collect()] == ["und", "und"]


def test_scores_match_how_often_they_are_right():
    rng = np.random.default_rng(3)
    margins = rng.normal(size=(20_000, 3)) * 2
    chances = np.exp(margins / 4)
    chances /= chances.sum(axis=1, keepdims=True)
    labels = (rng.random(20_000)[:, None] > chances.cumsum(axis=1)).sum(axis=1)
    assert 3.5 < fit_temperature(margins, labels) < 4.5
