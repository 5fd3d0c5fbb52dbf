"""Scores, benchmark matches, repeated passages and near copies of small made-up corpora, against plain versions."""

from __future__ import annotations

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from visitflow.llm import queries
from visitflow.llm.decontaminate import SHARDS_PER_GROUP, contamination, positional_index
from visitflow.llm.scoring import backoff_scores
from visitflow.llm.simhash import fingerprint, near_duplicates
from visitflow.llm.spans import without_repeats
from visitflow.llm.words import word_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def corpus(seed, size, vocabulary=60, length=40):
    """Made-up texts, some null, empty, repeated or without any word."""
    pick = random.Random(seed)
    terms = ["".join(pick.choice("abcdeéß漢") for _ in range(pick.randrange(1, 5))) for _ in range(vocabulary)]
    texts = [" ".join(pick.choice(terms) + pick.choice(["", "", "", ".", "!", ",", "\n"]) for _ in range(pick.randrange(length))) for _ in range(size)]
    texts += [None, "", " .,; ", "Été ÉTÉ été", texts[0], texts[0].upper() if texts[0] else "A", " ".join(texts[:8])]
    return list(enumerate(texts))


def documents(spark, rows, more="lang string, shard int, text_hash string"):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], f"doc_id long, text string, {more}")


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_plain_count(spark, order):
    rows = corpus(1, 40)
    rows.append(rows[3])
    count = Counter()
    for _, text in rows:
        w = words(text)
        count.update(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(c for gram, c in count.items() if len(gram) == 1)

    def word_score(gram):
        if len(gram) == 1:
            return count[gram] / total
        return count[gram] / count[gram[:-1]] if count[gram] >= 2 else 0.4 * word_score(gram[1:])

    def score(text):
        w = words(text)
        logs = [math.log(word_score(tuple(w[max(0, i + 1 - order) : i + 1]))) for i in range(len(w))]
        return (len(w), round(sum(logs), 6)) if w else (0, None)

    got = [(r.doc_id, r.n_words, r.log_score and round(r.log_score, 6)) for r in backoff_scores(documents(spark, rows), order).collect()]
    assert sorted(got, key=str) == sorted([(i, *score(t)) for i, t in rows], key=str)


def test_hashing_words_takes_little_more_than_the_hashes():
    texts = pa.array([text for _, text in corpus(9, 40) if text] * 2_000)
    word_hashes(texts[:10])
    tracemalloc.start()
    hashes, first = word_hashes(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert texts.nbytes > 5_000_000 and len(hashes) == first[-1]
    assert peak < 3 * hashes.nbytes + 50_000_000


def windows_hit(text_words, items, window=10):
    hit, found = set(), set()
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for a in range(len(w) - size + 1 if w else 0):
            for b in range(len(text_words) - size + 1):
                if text_words[b : b + size] == w[a : a + size]:
                    hit.update(range(b, b + size))
                    found.add("" if item is None else str(item))
    return len(hit), sorted(found)


def test_benchmark_passages_are_found(spark):
    rows = corpus(2, 30, vocabulary=12)
    texts = dict(rows)
    items = [(1, texts[4]), (2, "Été, été"), (10, texts[36]), (3, None), (4, "?!"), (None, texts[7]), (5, "never seen " * 6), (2, "Été, été")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(documents(spark, rows), benchmark)
    want = [(i, len(words(t)), *windows_hit(words(t), items)) for i, t in rows]
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()) == sorted(want)


def test_near_passages_are_told_from_exact_ones(spark):
    phrase = "one two three four five six seven eight nine ten"
    rows = [(1, f"a {phrase} b"), (2, phrase.replace("five", "five or so")), (3, phrase.replace("five", "FIVE,")), (4, phrase.replace("ten", ""))]
    found = contamination(documents(spark, rows), spark.createDataFrame([(7, phrase)], "item_id long, text string"))
    assert sorted((r.doc_id, r["items"], r.near_items) for r in found.collect()) == [(1, ["7"], []), (2, [], ["7"]), (3, ["7"], []), (4, [], [])]


def test_stored_index_has_small_row_groups(spark, tmp_path):
    docs = documents(spark, corpus(3, 10)).coalesce(1)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        index = positional_index(docs, str(tmp_path / "index"))
    finally:
        spark.conf.set(setting, before)
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "index").glob("*.parquet")]
    assert sum(f.num_rows for f in files) == index.count() == docs.count()
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= SHARDS_PER_GROUP


def test_contamination_of_the_test_tables(spark, sf):
    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, sf).collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{sf}/benchmark.parquet").select("item_id", "text").collect()]
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()
    keys = {}
    for item, text in items:
        w = words(text)
        for a in range(max(1, len(w) - 9) if w else 0):
            keys.setdefault(tuple(w[a : a + 10]), set()).add(str(item))
    sizes = {len(k) for k in keys}
    for doc in docs:
        w, hit, ids = words(doc.text), set(), set()
        for size in sizes:
            for b in range(len(w) - size + 1):
                if (k := tuple(w[b : b + size])) in keys:
                    hit.update(range(b, b + size))
                    ids |= keys[k]
        assert (found[doc.doc_id].n_words, found[doc.doc_id].n_hit, found[doc.doc_id].n_items) == (len(w), len(hit), len(ids))


# Made-up passage of 60 words, in sentences of uneven length.
PASSAGE = "Once. " + " ".join(f"w{i}" + ("." if i % 17 == 0 else "") for i in range(59)) + "."


def test_repeated_passages_stay_once(spark):
    own = {i: " ".join(f"own{i}x{j}" for j in range(50)) + "." for i in range(8)}
    rows = [(i, f"{own[i]} Same short line.\n{PASSAGE}\n{own[i].upper()[::-1]}") for i in range(4)]
    rows += [(4, own[4]), (5, f"{own[5]} Same short line."), (6, None), (7, ""), (8, PASSAGE.upper().replace(" ", "  ")), (9, "?"), rows[2]]
    got = sorted(((r.doc_id, r.text, r.removed_words, r.lang) for r in without_repeats(documents(spark, rows)).collect()), key=str)
    for (i, text), (j, left, removed, lang) in zip(sorted(rows, key=str), got):
        assert (i, lang) == (j, "x")
        if i in (1, 2, 3, 8):
            assert removed >= 60 and "w30" not in left.lower() and (i == 8 or own[i] in left)
        else:
            assert (left, removed) == (text, 0)


def test_texts_that_share_an_id_and_repeats_within_a_text(spark):
    # Made-up texts: two without an id, two under one id, and one that says everything twice.
    rows = [(None, f"{PASSAGE} a"), (None, f"{PASSAGE} b"), (3, f"Own. {PASSAGE}"), (3, f"Other. {PASSAGE}"), (4, f"{PASSAGE.replace('w', 'v')} " * 2)]
    removed = sorted((r.doc_id or 0, r.removed_words > 50) for r in without_repeats(documents(spark, rows)).collect())
    assert removed == [(0, False), (0, True), (3, True), (3, True), (4, True)]
    last = without_repeats(documents(spark, rows)).where("doc_id = 4").first()
    assert last.text.count("v30") == 1


def test_a_long_sentence_without_stops_is_a_passage(spark):
    long = " ".join(f"w{i}" for i in range(70))
    got = without_repeats(documents(spark, [(1, f"First.\n{long}"), (2, f"Second.\n{long}")])).orderBy("doc_id").collect()
    assert [r.text for r in got] == [f"First.\n{long}", "Second.\n"]


def test_a_passage_is_found_wherever_it_starts_in_a_long_sentence(spark):
    # Made-up text without stops; only the words before the shared 120 differ in number.
    shared = " ".join(f"w{i}" for i in range(120))
    rows = [(n, " ".join(f"own{n}x{j}" for j in range(30 + n)) + f" {shared}") for n in range(1, 12)]
    for n, r in enumerate(without_repeats(documents(spark, rows)).orderBy("doc_id").collect(), 1):
        assert (r.removed_words == 0 and r.text == rows[0][1]) if n == 1 else 60 <= r.removed_words <= 120
        assert f"own{n}x{29 + n}" in r.text


def test_a_passage_of_51_words_is_found_wherever_it_lies(spark):
    """Made-up texts with sentences of any length, or without stops; the shared words begin and end within sentences."""
    rng, rows = random.Random(12), []

    def text(prefix, size, stops):
        return " ".join(f"{prefix}x{i}" + ("." if stops and rng.random() < 0.08 else "") for i in range(size))

    for n in range(200):
        shared = text(f"s{n}", 51, n % 2)
        rows += [(2 * n + k, f"{text(f'a{n}y{k}', rng.randint(5, 40), n % 2)} q{k} {shared} r{k} {text(f'b{n}y{k}', 30, n % 2)}") for k in range(2)]
    removed = {r.doc_id: r.removed_words for r in without_repeats(documents(spark, rows)).collect()}
    assert all(removed[2 * n] == 0 and 30 <= removed[2 * n + 1] <= 51 for n in range(200))


def simhash(text, size=4):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(w[i : i + size]) for i in range(max(1, len(w) - size + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_equal_a_plain_vote():
    for _, text in corpus(3, 60):
        assert fingerprint(text, 4) % (1 << 64) == simhash(text)


def groups(bits, distance):
    root = {b: b for b in bits}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sorted(bits), 2):
        if (a ^ b).bit_count() <= distance:
            root[top(a)] = top(b)
    return {b: top(b) for b in bits}


@pytest.mark.parametrize("bands", [None, 3])
def test_near_copies_are_grouped(spark, bands):
    pick = random.Random(5)
    rows = corpus(4, 60, vocabulary=400, length=300)
    for i, text in rows[:20]:
        changed = (text or "a").split(" ")
        for _ in range(pick.randrange(1, 4)):
            changed[pick.randrange(len(changed))] = "changed"
        rows.append((1000 + i, " ".join(changed)))
    rows.append((None, rows[5][1]))
    group = groups({simhash(t) for _, t in rows}, 4)
    smallest = {}
    for i, text in rows:
        if i is not None:
            smallest[group[simhash(text)]] = min(i, smallest.get(group[simhash(text)], i))
    got = near_duplicates(documents(spark, rows), bands=bands).collect()
    want = [(i, simhash(t), smallest[group[simhash(t)]]) for i, t in rows]
    assert len(set(smallest.values())) < len(rows) - 10
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got), key=str) == sorted(want, key=str)


def test_empty_corpora_give_empty_results(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (backoff_scores(none), contamination(none, items), without_repeats(none), near_duplicates(none)):
        assert found.count() == 0
    assert contamination(documents(spark, [(1, "a b")]), items).select("n_words", "n_hit").collect() == [(2, 0)]


def test_column_order_of_the_jobs(spark, sf):
    assert queries.repeated_passages(spark, sf).where(F.col("removed_words") == 0).count() > 500
    ids = queries.simhash_groups(spark, sf)
    assert ids.columns == ["doc_id", "fingerprint", "component_id"]
