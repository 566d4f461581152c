"""Credentials in documents: broad candidate search, then a random forest that drops false findings.

The forest judges a candidate by its length, the changes between kinds of characters, the share of
it that dictionary words cover, the document's path and the neighbouring words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A candidate: a run of at least this many letters, digits and joining signs, with a digit in it.
MIN_LENGTH = 16
CANDIDATE = r"([A-Za-z0-9_+/=\-]{%d,})" % MIN_LENGTH
# Labelled findings that the forest is trained on, about; from more, an even share is taken.
FIT_ROWS = 20_000
# Words in the dictionary: the commonest of four letters or more.
DICTIONARY_WORDS = 2_000

NUMBERS = ["n_chars_found", "kind_changes", "digit_share", "distinct_share", "word_cover"]
CONTEXT = ["path", "two_before", "before", "after"]


def common_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The commonest words of the corpus, counted over all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col(text_col).cast("string")), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return [r["word"] for r in top.collect()]


def _letters(text: Column) -> Column:
    """A text in lower case without signs and digits."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}=:]", "")


def _context_word(words: Column, at: Column) -> Column:
    """The letters of the word at a place of the text; empty beyond its ends."""
    return F.coalesce(_letters(F.get(words, at)), F.lit(""))


def find_candidates(docs: DataFrame, id_col: str, text_col: str, path_col: str | None) -> DataFrame:
    """Every candidate of every text with its place (word, and run in the word) and its surroundings."""
    words = F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"\s+")
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    plain = docs.select(F.col(id_col).alias("id"), path.alias("path"), words.alias("words"))

    def long_word(word: Column, at: Column) -> Column:
        return F.when(
            F.length(word) >= MIN_LENGTH,
            F.struct(
                at.alias("word_at"), word.alias("word"), _context_word(F.col("words"), at - 2).alias("two_before"),
                _context_word(F.col("words"), at - 1).alias("before"), _context_word(F.col("words"), at + 1).alias("after"),
            ),
        )

    long_words = F.filter(F.transform("words", long_word), lambda x: x.isNotNull())
    found = plain.select("id", "path", F.explode(long_words).alias("w")).select("id", "path", "w.*")
    # Beside each run, what lies between it and the run before it, and that run.
    found = found.withColumns({"run": F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(1)), "between": F.split("word", CANDIDATE)})
    found = found.withColumn("last_run", F.concat(F.array(F.lit("")), "run"))
    found = found.select(
        "id", "path", "word_at", "two_before", "before", "after", F.posexplode(F.arrays_zip("run", "between", "last_run")).alias("run_at", "r")
    ).where(F.col("r.run").rlike("[0-9]"))
    # A key name in the same word is nearer than the word before.
    inside = _letters(F.when(F.col("r.between").rlike(r"\p{L}"), F.col("r.between")).otherwise(F.concat("r.last_run", "r.between")))
    before = F.when(inside != "", inside).otherwise(F.col("before"))
    return found.select("id", "path", "word_at", "run_at", F.col("r.run").alias("candidate"), "two_before", before.alias("before"), "after")


def _features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    text = F.col("candidate")
    size = F.length(text)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]+", "."), "[A-Z]+", ","), "[0-9]+", ";"), "[^.,;]+", ":")
    known = F.array(*map(F.lit, dictionary)) if dictionary else F.array().cast("array<string>")
    words = F.filter(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{4,}"), F.lit(0)), lambda w: F.array_contains(known, w))
    return found.withColumns({
        "n_chars_found": size.cast("double"),
        "kind_changes": (F.length(kinds) - 1) / size,
        "digit_share": F.length(F.regexp_replace(text, "[^0-9]", "")) / size,
        "distinct_share": F.size(F.array_distinct(F.split(text, ""))) / size,
        "word_cover": F.length(F.array_join(words, "")) / size,
    })


class SecretModel:
    """A trained forest with the dictionary its features need."""

    def __init__(self, forest: PipelineModel, dictionary: list[str]) -> None:
        self.forest, self.dictionary = forest, dictionary


def fit_secret_model(
    findings: DataFrame, dictionary: list[str], text_col: str = "text", path_col: str | None = "path", label_col: str = "is_secret",
) -> SecretModel:
    """Train the forest on labelled findings: a piece of text around each, its path, and 1 or 0.

    About ``FIT_ROWS`` findings are used. Rows without a label, and texts without a candidate, teach
    nothing; findings of one label only are an error, as no forest can tell them from others.
    """
    labelled = findings.where(F.col(label_col).isin(0, 1))
    share = min(1.0, FIT_ROWS / max(labelled.count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < share * 1_000_000)
    rows = _features(find_candidates(sample, label_col, text_col, path_col), dictionary).withColumn("label", F.col("id").cast("double"))
    if rows.select("label").distinct().count() < 2:
        raise ValueError("labelled findings must hold both secrets and false findings")
    stages = [
        FeatureHasher(inputCols=CONTEXT, outputCol="context", numFeatures=256),
        VectorAssembler(inputCols=[*NUMBERS, "context"], outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40, maxDepth=8, seed=7),
    ]
    return SecretModel(Pipeline(stages=stages).fit(rows), dictionary)


def scan_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """Every candidate in the documents with the forest's verdict.

    Returns one row per candidate: the id, ``word_at`` (its word's place in the text, from 0),
    ``run_at`` (its place among the long runs of that word, from 0), ``candidate``, ``score`` (share of trees' votes for a secret) and ``is_secret`` (at least half).
    A document without candidates, like one with a null or empty text, has no rows; a candidate that
    repeats is reported at each place. Other columns have no influence.
    """
    judged = model.forest.transform(_features(find_candidates(docs, id_col, text_col, path_col), model.dictionary))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return judged.select(F.col("id").alias(id_col), "word_at", "run_at", "candidate", score.alias("score"), (score >= 0.5).alias("is_secret"))
