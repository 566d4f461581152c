"""Jobs over the document and conversation tables, each returning one row per document or finding.

Each job takes the session and the folder of the tables. Long outputs of the operators (texts,
token ids) are returned as digests, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.byte_bpe import encode_documents, tokenizer_from_ranks
from rivulet.llm.chat_perspectives import rotate_perspectives, whole_dialogues
from rivulet.llm.decontamination import benchmark_overlap
from rivulet.llm.exact_dedup import exact_duplicates
from rivulet.llm.fill_in_middle import fill_in_middle, restore_texts
from rivulet.llm.simhash import near_duplicates
from rivulet.llm.source_divergence import SourceDivergence
from rivulet.llm.substring_dedup import drop_repeated_passages
from rivulet.llm.token_counts import token_counts
from rivulet.llm.token_files import read_token_files, write_token_files
from rivulet.llm.toxicity import fit_lexicon, score_toxicity
from rivulet.llm.vector_search import top_inner_products
from rivulet.session import work_dir
from rivulet.sources.tables import read_table

# Documents score as toxic from here on.
TOXIC_FROM = 0.3
# Longest context of the models that the counts are for.
CONTEXT_TOKENS = 4096
# Closes each document in the token files.
END_ID = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str) -> Column:
    """A fixed quarter of the ids, kept for measuring models that are trained on the others."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(4)) == 2


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by 3-word shingles and at most 2 differing bits."""
    groups = near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in a 13-word passage of a benchmark item."""
    found = benchmark_overlap(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def token_file_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, then locate and check each one in what was written."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    folder = work_dir(spark, "token_files")
    write_token_files(read_table(spark, sf_dir, "documents"), tokenizer, END_ID, folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of identical texts of every document, and the one that stays."""
    groups = exact_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("text_digest").alias("text_sha256"))


def repeated_passages_cut(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its words in 35-word passages that occur again in the corpus."""
    cut = drop_repeated_passages(read_table(spark, sf_dir, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def byte_bpe_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with a many-language vocabulary, and decode it again."""
    tokenizer = tokenizer_from_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = encode_documents(read_table(spark, sf_dir, "documents"), tokenizer, decoded=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context."""
    counts = token_counts(read_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from three quarters of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    lexicon = fit_lexicon(docs, read_table(spark, sf_dir, "labels").where(~held_out("doc_id")))
    scores = score_toxicity(docs, lexicon)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as training text from each participant's side."""
    return whole_dialogues(rotate_perspectives(read_table(spark, sf_dir, "conversations")))


def source_divergence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much each source differs from the others of its language, and its ten most typical words."""
    found = SourceDivergence(read_table(spark, sf_dir, "documents"), min_docs=10)
    parts = {"pair": found.between_sources().withColumnRenamed("other", "item"), "term": found.overused_terms().withColumnRenamed("term", "item")}
    ranked = [
        rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("divergence").alias("value"), F.row_number().over(
            Window.partitionBy("lang", "source").orderBy(F.desc("divergence"), "item")).alias("rank"))
        for part, rows in parts.items()
    ]
    return ranked[0].unionByName(ranked[1].where("rank <= 10"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth vector, searched among all."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def fill_in_middle_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut and reordered for fill-in-middle training, and restored again."""
    filled = restore_texts(fill_in_middle(read_table(spark, sf_dir, "documents"), seed=7, percent=100, spm_percent=50))
    return filled.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
