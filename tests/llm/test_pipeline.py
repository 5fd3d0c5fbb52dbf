"""The corpus pipeline on a small made-up corpus, stage by stage and as a whole."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from visitflow.llm.packing import training_sequences


def sentence(seed: int, n: int) -> str:
    return " ".join(f"t{seed}x{i}" for i in range(n)) + "."


@pytest.fixture()
def folder(spark, scratch):
    """Made-up documents: labelled rude ones, near copies, a shared passage, benchmark text, nulls and repeated rows."""
    rows = [(i, sentence(i, 60) + (" badword worseword" if i % 4 == 0 else "")) for i in range(80)]
    shared, item = sentence(900, 70), sentence(901, 12)
    rows += [(100, sentence(100, 300)), (101, sentence(100, 300).replace("t100x9 ", "changed ")), (102, sentence(100, 300))]
    rows += [(110, f"{sentence(110, 50)}\n{shared}"), (111, f"{sentence(111, 50)}\n{shared}"), (112, f"{sentence(112, 50)} {item}")]
    rows += [(113, None), (114, ""), (None, sentence(115, 30)), (116, sentence(116, 30)), (116, sentence(116, 30)), (116, sentence(117, 30))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_remove_what_they_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = {i for i in range(80) if i % 4} | {100, 110, 111, 116}
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        docs = after.checkpoint()
        kept.append(sorted((r.doc_id for r in docs.collect()), key=str))
    assert set(kept[0]) == clean | {101, 102, 112, 113, 114, None} and len(kept[0]) == len(set(kept[0])) + 2
    assert set(kept[1]) == clean | {112, 113, None} and kept[1].count(116) == 2
    assert kept[2] == kept[1]
    assert set(kept[3]) == set(kept[2]) - {112}
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs.where(F.col("doc_id").isin(110, 111)).collect()}
    assert "t900x5 " in texts[110][0] and "t900x5 " not in texts[111][0] and texts[111][1] == len(texts[111][0])


def test_the_whole_run_packs_every_document_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == 66
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences = [np.frombuffer(r.ids, "<u4").tolist() for r in training_sequences(packed).collect()]
    assert any(sentence(1, 60) in tokenizer.decode(ids) for ids in sequences)
    assert sum(map(len, sequences)) == packed.agg(F.sum("length")).first()[0]
