"""Turn a raw document table into packed training sequences.

Each stage takes what the one before it kept: toxic documents go, one document
of each group of near copies stays, repeated passages are cut, documents with
benchmark text go, and what is left is tokenised and packed.

    run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.decontaminate import contamination
from visitflow.llm.packing import pack_pieces, token_pieces
from visitflow.llm.queries import tokenizer_file
from visitflow.llm.simhash import near_duplicates
from visitflow.llm.spans import without_repeats
from visitflow.llm.toxicity import fit_chain
from visitflow.session import new_run_dir
from visitflow.sources.tables import read_table


def _by_content(docs: DataFrame) -> DataFrame:
    """Identify documents by id and text, so that ids that are null or occur twice do no harm."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")


def _same(docs: DataFrame, keys: DataFrame) -> F.Column:
    return docs["doc_id"].eqNullSafe(keys["key.doc_id"]) & (F.xxhash64(docs["text"]) == keys["key.text_hash"])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier chain, fitted on the labelled ones, doesn't find toxic."""
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    chain = fit_chain(docs, labels, ["poor", "toxic"])
    return chain.score(docs).where(F.col("p_toxic") < chain.cuts["toxic"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group whose SimHash fingerprints are linked."""
    found = near_duplicates(_by_content(docs), shingle=4, max_distance=4)
    first = found.where(F.col("doc_id") == F.col("component_id"))
    keys = first.groupBy(F.col("doc_id").alias("key")).agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    once, more = keys.where("rows = 1"), keys.where("rows > 1")
    again = docs.join(more, _same(docs, more), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(once, _same(docs, once), "left_semi").unionByName(again)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    kept = without_repeats(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return kept.select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = contamination(_by_content(docs), read_table(spark, folder, "benchmark"), slack=0)
    hit = found.where(F.col("n_hit") > 0).select(F.col("doc_id").alias("key"))
    return docs.join(hit, _same(docs, hit), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each piece of the documents, and where it lies in sequences of 2048 tokens."""
    return pack_pieces(token_pieces(docs, tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written to the shared folder and read again."""
    docs, path = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
