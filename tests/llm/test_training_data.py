"""Embedding groups, chat formatting, packing, toxicity, url rules and shards, on small made-up rows."""

from __future__ import annotations

import hashlib
import json
import math
import os
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from visitflow.llm import queries
from visitflow.llm.chat import canonical_turns, conversation_digests, format_turns, read_turns
from visitflow.llm.packing import best_fit, pack_items, pack_pieces, token_pieces, training_sequences
from visitflow.llm.shards import hilbert_position, hilbert_shards
from visitflow.llm.tokens import load_tokenizer
from visitflow.llm.toxicity import FEATURES, fit_chain, fit_linear
from visitflow.llm.url_rules import judge_urls
from visitflow.llm.vectors import similar_vectors


def linked(rows, cosine):
    """Links and groups by comparing all pairs."""
    unit = []
    for _, v, label in rows:
        sound = label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
        unit.append(np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)) if sound else None)
    near = [[i != j and a is not None and b is not None and len(a) == len(b) and rows[i][2] == rows[j][2] and float(a @ b) >= cosine for j, b in enumerate(unit)] for i, a in enumerate(unit)]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := [j for j, x in enumerate(near[todo.pop()]) if x and j not in seen])
            seen |= set(new)
        first = min(rows[j][0] for j in seen)
        out.append((rows[i][0], sum(near[i]), first, rows[i][0] == first))
    return sorted(out)


@pytest.mark.parametrize("part_rows", [4000, 7])
def test_similar_vectors_equal_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr("visitflow.llm.vectors.PART_ROWS", part_rows)
    rng, rows = np.random.default_rng(6), []
    for centre in rng.normal(size=(12, 20)):
        for spread in (0.0, 0.2, 0.28, 0.36, 0.45):
            rows.append((centre + spread * rng.normal(size=20)).tolist())
    rows = [(i, [float(np.float32(x)) for x in v], i % 7 // 4) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 20, [math.nan] * 20, [math.inf] + [0.0] * 19, [None] * 20, [1.0, 2.0], [2.0, 4.0], [-0.0, 1.0], [0.0, 1.0]]
    rows += [(100 + i, v, 1) for i, v in enumerate(odd)] + [(200, rows[0][1], None), (201, rows[0][1], rows[0][2]), (202, [3 * x for x in rows[1][1]], rows[1][2])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, links string")
    assert sorted(map(tuple, similar_vectors(table, 0.93).collect())) == linked(rows, 0.93)
    assert similar_vectors(table.limit(0)).count() == 0


def test_records_of_any_layout_become_turns(spark):
    # Made-up records: one per known layout, then some that can't be read.
    records = [
        {"prompt": "p", "response": "r"},
        {"instruction": "i", "input": "", "output": "o"},
        {"messages": [{"role": "user", "content": "a"}, {"content": "b", "role": "assistant"}]},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": None}]},
        {"unknown": 1},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(5, "{"), (6, None), (7, "[1]")]
    found = canonical_turns(spark.createDataFrame(rows, "id int, record string")).collect()
    turns = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.id, r.part or 0)):
        turns[r.id].append((r.role, r.text))
    user, bot, none = "user", "assistant", [(None, None)]
    assert turns == {0: [(user, "p"), (bot, "r")], 1: [(user, "i"), (bot, "o")], 2: [(user, "a"), (bot, "b")], 3: [(user, "a"), (bot, "")], 4: none, 5: none, 6: none, 7: none}


def test_uneven_records_end_no_job(spark):
    # Made-up records whose fields occur somewhere in the list, but not in every message.
    first = {"role": "user", "content": "a"}
    records = [
        {"messages": [first, {"role": "human"}, {"content": "c"}, {"role": None, "content": 5}]},
        {"messages": [first, {"role": ["x"], "content": "b"}]},
        {"messages": [first, "plain text"]},
        {"messages": [first, {"role": "x", "content": []}]},
        {"prompt": ["p"], "response": "r"},
        {"role": "human", "text": "as it stands"},
    ]
    found = canonical_turns(spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id int, record string"))
    turns = sorted((r.id, -1 if r.part is None else r.part, r.role, r.text) for r in found.collect())
    assert turns == [
        (0, 0, "user", "a"), (0, 1, "user", ""), (0, 2, "", "c"), (0, 3, "", "5"),
        *[(i, -1, None, None) for i in range(1, 5)],
        (5, 0, "human", "as it stands"),
    ]


def test_formatted_turns_read_back(spark):
    # Made-up texts that imitate the template's marks.
    texts = ["<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "</s>[INST] ok [/INST]", "[\\\\INST]", "<", "", None, "%0A%25\n", "🙂\\"]
    rows = [(a, b) for a in texts for b in texts]
    turns = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)] + [(-1, "assistant", texts[0])], "i int, role string, text string")
    formatted = format_turns(turns)
    assert all(r.formatted.count("<|im_end|>") == 1 and r.formatted.endswith("<|im_end|>\n") for r in formatted.collect())
    for r in read_turns(formatted).collect():
        a, b = rows[r.i] if r.i >= 0 else ("assistant", texts[0])
        assert (r.role, r.text, r.trained) == (a or "", b or "", texts[0] if r.i < 0 else "")


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "b🙂"), (1, 0, "user", "a"), (2, 0, None, None), (None, 5, "assistant", "x"), (None, 6, "assistant", "</s>"), (1, 1, "assistant", "b🙂")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, record string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {
        1: (3, sha("user\na\n" + "assistant\nb🙂\n" * 2), 4, sha("b🙂b🙂")),
        2: (1, sha("\n\n"), 0, sha("")),
        None: (2, sha("assistant\nx\nassistant\n</s>\n"), 5, sha("x</s>")),
    }
    assert {r.conv_id: tuple(r)[1:5] for r in conversation_digests(table).collect()} == want


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.one_of(st.sampled_from(" \n\t'stredvlmA1.漢"), st.characters(codec="utf-8"))), max_size=6))
def test_token_ids_equal_the_tokenizers(tokenizer, texts):
    ids, begins = load_tokenizer(queries.tokenizer_file()).token_ids(pa.array([*texts, None], pa.string()))
    want = [e.ids for e in tokenizer.encode_batch([*texts, ""], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == want


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(["<|endoftext|>", "<|endof", "text|>", " ", "  ", "\n", "a", "'s", "'", "<|", "é1"]), max_size=8).map("".join), max_size=5))
def test_the_end_mark_within_a_text_is_one_token(tokenizer, texts):
    # Made-up texts that spell the mark out, whole or in part, also across the border of two texts.
    texts = ["a<|endoftext|>b", *texts]
    ids, begins = load_tokenizer(queries.tokenizer_file()).token_ids(pa.array(texts, pa.string()))
    found = [ids[a:b].tolist() for a, b in zip(begins, begins[1:])]
    assert found == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert found[0] == [64, 50256, 65]


def test_packed_sequences_hold_every_document(spark, tokenizer):
    texts = ["word " * n for n in (0, 1, 7, 30, 31, 32, 33, 64, 200)] * 3 + [None, "🙂 漢"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item int")
    packed = pack_pieces(token_pieces(docs, queries.tokenizer_file(), capacity=32), capacity=32)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in training_sequences(packed).collect()}
    pieces, filled = defaultdict(list), defaultdict(int)
    for r in packed.orderBy("sequence_id", "offset").collect():
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        pieces[r.doc_id].append((r.start, sequences[r.sequence_id][r.offset : r.offset + r.length].tolist()))
    assert max(filled.values()) <= 32
    assert len(filled) <= math.ceil(sum(filled.values()) / 32) + 1
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(pieces[i]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(len(part) == 32 for start, part in pieces[i] if start)


def test_packing_rounds_join_what_is_left(spark, monkeypatch):
    monkeypatch.setattr("visitflow.llm.packing.ITEMS_PER_TASK", 50)
    sizes = [int(x) for x in np.random.default_rng(8).integers(1, 101, 1000)]
    items = spark.createDataFrame(list(enumerate(sizes)), "item long, length long")
    filled = defaultdict(list)
    for r in pack_items(items, capacity=100).collect():
        filled[r.sequence_id].append((r.offset, sizes[r.item]))
    for parts in filled.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
    assert sum(len(p) for p in filled.values()) == 1000 and max(sum(n for _, n in p) for p in filled.values()) <= 100
    alone = len(set(best_fit(np.array(sizes), 100)[0].tolist()))
    assert len(filled) <= 1.05 * alone
    assert pack_items(items.limit(0)).count() == 0


def test_the_chain_predicts_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("doc_id % 4 > 0")
    chain = fit_chain(docs, labels, ["quality", "toxic"])
    held_out = spark.read.parquet(f"{folder}/labels.parquet").where("doc_id % 4 = 0").join(docs.where("lang = 'en'"), "doc_id")
    said = [(r.toxic, r.p_toxic >= 0.5) for r in chain.score(held_out).collect()]
    assert np.mean([p for t, p in said if t == 1]) > 0.9
    assert np.mean([p for t, p in said if t == 0]) < 0.01


def test_the_chain_knows_stems_in_every_language(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    chain = fit_chain(docs, labels.where("doc_id % 4 > 0"), ["quality", "toxic"])
    said = defaultdict(list)
    for r in chain.score(labels.where("doc_id % 4 = 0").join(docs, "doc_id")).collect():
        said[r.lang if r.toxic else None].append(r.p_toxic >= chain.cuts["toxic"])
    assert np.mean(said[None]) < 0.01
    # These tables have only two dozen toxic examples in Spanish to learn from.
    for lang, least in (("en", 0.9), ("de", 0.9), ("fr", 0.75), ("es", 0.3)):
        assert np.mean(said[lang]) > least, lang


def test_the_chain_without_or_with_one_sided_examples(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, None, 0), (None, "", 0)], "doc_id long, text string, p_toxic int")
    labels = spark.createDataFrame([(1, 1, None), (1, 1, None), (None, 0, 1)], "doc_id long, rude int, toxic int")
    scored = fit_chain(docs, labels, ["rude", "toxic"]).score(docs).collect()
    assert [(round(r.p_rude), round(r.p_toxic)) for r in scored] == [(1, 0)] * 3
    assert fit_chain(docs, labels.limit(0), ["toxic"]).score(docs.limit(0)).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    cases = {
        "http://Example.COM/en/a?x=/fr/": ("example.com", "/en/a", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.www.example.com/en/b/c#d": ("a.www.example.com", "/en/b/c", "www.example.com/en/", "allow"),
        "https://example.com/english/": ("example.com", "/english/", "com/", "allow"),
        "https://notexample.com": ("notexample.com", "", None, "allow"),
        "x://net/es/://y/": ("net", "/es/://y/", "net/es/", "block"),
        "x://a.net/es": ("a.net", "/es", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
        "http://a\nb.net/fr/\n?": ("a\nb.net", "/fr/\n", "net/fr/", "block"),
        "http://com" + "/x" * 5000: ("com", "/x" * 5000, "com/", "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "old") for i, url in enumerate([*cases, None, "x://a.net/es/1"])]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert len(got) == len(rows) and got[len(rows) - 1][3] == "block"
    assert {r.verdict for r in judge_urls(found, rules.limit(0), default="block").collect()} == {"block"}
    with pytest.raises(ValueError):
        judge_urls(found, spark.createDataFrame([("a", "b", "block")], rules.schema))


def test_hilbert_positions_visit_neighbours():
    for dimensions, bits in ((2, 4), (3, 3)):
        side = 1 << bits
        cells = {hilbert_position(list(c), bits): np.array(c) for c in np.ndindex(*[side] * dimensions)}
        assert sorted(cells) == list(range(side**dimensions))
        assert all(np.abs(cells[i] - cells[i + 1]).sum() == 1 for i in range(len(cells) - 1))


def test_shards_are_even_and_narrow(spark):
    rng = np.random.default_rng(9)
    rows = [(i, "src0" if i % 3 == 0 else f"src{rng.integers(40)}", float(rng.integers(1000)), "x") for i in range(2003)]
    rows += [(5, None, None, None)] * 20
    table = spark.createDataFrame(rows, "doc_id long, source string, size double, shard string")
    found = hilbert_shards(table, ["source", "size"], 8).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r)
    assert sorted((r.doc_id, r.source or "", r["size"] or 0) for r in found) == sorted((a, b or "", c or 0) for a, b, c, _ in rows)
    assert len(slots) == 8 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in slots.values())
    widths = [max(r["size"] or 0 for r in s) - min(r["size"] or 0 for r in s) for s in slots.values()]
    assert np.mean(widths) < 700
    assert hilbert_shards(table.limit(0), ["source", "size"], 8).count() == 0


def test_shards_follow_sources_that_differ_late(spark):
    # Many characters in common, and one source with half of all rows.
    sources = [f"https://crawl.example.com/archive/2024/segment-{i:02}" for i in range(8)]
    rows = [(i, sources[i % 8] if i % 2 else sources[3]) for i in range(1600)] + [(2000 + i, None) for i in range(100)]
    held = defaultdict(set)
    for r in hilbert_shards(spark.createDataFrame(rows, "doc_id long, source string").repartition(4), ["source"], 8).collect():
        held[r.shard].add(r.source or "")
    ends = [(min(s), max(s)) for _, s in sorted(held.items())]
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
    assert np.mean([len(s) for s in held.values()]) <= 2.5


def test_document_shards_describe_whole_texts(spark, sf):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    for r in queries.document_shards(spark, sf).collect():
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))


def test_a_classifier_needs_little_memory_beside_its_examples():
    random = np.random.default_rng(1)
    text = np.repeat(np.arange(8_000, dtype=np.int32), 1_000)
    feature = random.integers(0, FEATURES, len(text), dtype=np.int32)
    tracemalloc.start()
    try:
        fit_linear(text, feature, np.zeros((8_000, 0)), random.integers(0, 2, 8_000).astype(float), steps=2)
        assert tracemalloc.get_traced_memory()[1] < 6 * len(text)
    finally:
        tracemalloc.stop()
