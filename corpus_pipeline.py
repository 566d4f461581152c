"""From raw documents to token ids: harmful, repeated and benchmark texts go, the rest is encoded.

Each stage takes the documents that the one before it kept. ``run`` writes the result of every
stage to the session's shared folder and reads it back, so a lost executor repeats one stage at most.

A document is known by its id and text together. So a text without an id is judged like any other,
and an id shared by different texts costs none of them its place. Rows that repeat both are copies,
of which exact deduplication leaves one. A null text counts as empty; an empty table gives an empty
result. Further columns pass through all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.byte_bpe import encode_documents, tokenizer_from_ranks
from rivulet.llm.columns import document_key, without_documents
from rivulet.llm.decontamination import benchmark_overlap
from rivulet.llm.exact_dedup import drop_exact_duplicates
from rivulet.llm.jobs import TOXIC_FROM, held_out, tokenizer_file
from rivulet.llm.simhash import near_duplicates
from rivulet.llm.toxicity import fit_lexicon, score_toxicity
from rivulet.session import work_dir
from rivulet.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with the key of their document, as the operators take them."""
    return docs.select(document_key().alias("key"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id"))
    scores = score_toxicity(_keyed(docs), fit_lexicon(docs, labels), id_col="key")
    return without_documents(docs, scores.where(F.col("score") >= TOXIC_FROM), document_key(), "key")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts, the one with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    groups = near_duplicates(_keyed(docs), id_col="key", shingle=3, max_bits=2)
    return without_documents(docs, groups.where("key != component_id"), document_key(), "key")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    overlap = benchmark_overlap(_keyed(docs), read_table(spark, sf_dir, "benchmark"), id_col="key")
    return without_documents(docs, overlap.where("contaminated"), document_key(), "key")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    tokenizer = tokenizer_from_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = encode_documents(docs, tokenizer, decoded=True)
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result holds the token ids of what is left."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
