"""One job per operator: each reads its table from ``folder`` and returns the whole result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.codes import compress_vectors, with_group_error
from visitflow.llm.decontaminate import contamination
from visitflow.llm.language import fit_languages
from visitflow.llm.packing import pack_pieces, token_pieces
from visitflow.llm.scoring import backoff_scores
from visitflow.llm.shards import hilbert_shards
from visitflow.llm.simhash import near_duplicates
from visitflow.llm.spans import without_repeats
from visitflow.llm.toxicity import ClassifierChain, fit_chain
from visitflow.llm.url_rules import judge_urls
from visitflow.llm.vectors import similar_vectors
from visitflow.sources.tables import read_table

# Host, path and verdict of the standing url rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's stupid-backoff score under the counts of words, pairs and triples in all documents."""
    return backoff_scores(read_table(spark, folder, "documents"), order=3)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of links within its label, and the group it belongs to."""
    return similar_vectors(read_table(spark, folder, "embeddings"), cosine=0.93)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words and items of the benchmark found in it."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the passages cut out that an earlier document has."""
    return without_repeats(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenised document lies in the training sequences."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_file())
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def toxicity_chain(spark: SparkSession, folder: str) -> ClassifierChain:
    """The chain fitted on the labelled documents of ``folder``: poor quality first, then toxicity."""
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    return fit_chain(read_table(spark, folder, "documents"), labels, ["poor", "toxic"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probabilities of poor quality and of toxicity, and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    chain = toxicity_chain(spark, folder)
    return chain.score(docs).select("doc_id", "p_poor", "p_toxic", (F.col("p_toxic") >= chain.cuts["toxic"]).alias("toxic"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the url rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts along a Hilbert curve over language, source and size."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32")
    )
    return hilbert_shards(rows, ["lang", "source", "size"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near copies."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's four-byte code, its error and that of its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, folder, "embeddings"), parts=4, entries=256, rounds=4)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return with_group_error(codes).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents; ``held_out`` marks the others."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", (remainder == 1).alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")))
    return model.predict(docs.drop("lang")).select("doc_id", "held_out", "lang_pred", "score")
