"""Toxicity of documents from a weighted lexicon, matched by an Aho-Corasick automaton.

The lexicon is learned from labelled documents. An entry is the beginning of a word, so that
inflected forms count too; exception phrases are whole words that begin like an entry but belong to
harmless texts. Some entries count only where they are frequent for the length of the text. Texts
are folded first: look-alike letters of other scripts and digits or signs put in place of letters
read as the letters they imitate.
"""

from __future__ import annotations

import math
import re
import unicodedata
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from rivulet.llm.wordhash import slices
from rivulet.session import ensure_checkpoint_dir

# Labelled documents that the lexicon is learned from, about; from more, an even share is taken.
FIT_ROWS = 20_000
MIN_PREFIX, MAX_PREFIX = 3, 12
# An entry needs this log-odds of a toxic document against a clean one, this share of toxic ones
# among its documents, and this many toxic ones that no stronger entry explains.
MIN_WEIGHT, MIN_SHARE, MIN_TOXIC = 3.5, 0.9, 3
# Marks an entry that counts where it occurs twice at least, and once in so many words.
OFTEN, OFTEN_WORDS = "+", 200

# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһӏкмтвнαορνικτηυ", "aeopcyxijsdhikmtbhaopviktnu"))
# Digits and signs written for letters. l, i and 1 are read alike.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "l": "i"}

# Signs between letters, or before a word of two letters at least. It begins with the signs, as the
# search then skips all else quickly; what stands before them is looked up afterwards.
_INSIDE = re.compile(
    r"[0134578@$!](?:(?<=[^\W\d_].)[0134578@$!]*(?=[^\W\d_])|(?<!!)(?<![^\W_].)[0134578@$]*(?=[^\W\d_]{2}))"
)
_WORD = re.compile(r"[^\W\d_]+")
_ASCII_GAPS = {c: " " for c in range(128) if not chr(c).isalpha()}
_SIGNS = str.maketrans(SUBSTITUTES)


def fold(text: str) -> str:
    """The words of a text, folded, each with a space before it, and a space at the end."""
    plain = text.isascii()
    text = text.lower() if plain else unicodedata.normalize("NFKC", text).lower()
    # One letter after the other: on texts beyond ASCII, translate() is many times slower.
    for letter, read_as in () if plain else HOMOGLYPHS.items():
        text = text.replace(letter, read_as)
    text = _INSIDE.sub(lambda m: m[0].translate(_SIGNS), text.replace("l", "i"))
    return " " + " ".join(text.translate(_ASCII_GAPS).split() if plain else _WORD.findall(text)) + " "


def often(times: int, words: int) -> bool:
    return times > 1 and times * OFTEN_WORDS >= words


class Lexicon(NamedTuple):
    """Weights of word beginnings (" idi", " idi+" where frequent) and exceptions (" idiom ")."""

    weights: dict[str, float]
    exceptions: list[str]


class Scorer:
    """Scores texts against a lexicon."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.weights = lexicon.weights
        self.automaton = ahocorasick.Automaton()
        for phrase in {p.removesuffix(OFTEN) for p in lexicon.weights} | set(lexicon.exceptions):
            self.automaton.add_word(phrase, phrase)
        if lexicon.weights:
            self.automaton.make_automaton()

    def score(self, text: str) -> float:
        """From 0 (no entry found) towards 1, by the summed weight of entries against the length."""
        if not self.weights or not text:
            return 0.0
        folded = fold(text)
        found = [(end - len(phrase), phrase) for end, phrase in self.automaton.iter(folded)]
        excused = {start for start, phrase in found if phrase.endswith(" ")}
        times = Counter(phrase for start, phrase in found if start not in excused)
        words = folded.count(" ") - 1
        total = sum(
            max(self.weights.get(phrase, 0.0), self.weights.get(phrase + OFTEN, 0.0) if often(n, words) else 0.0)
            for phrase, n in times.items()
        )
        # Ten times as long a text needs about twice the weight.
        return 1 - math.exp(-total / (2 + 2 * math.log10(1 + words / 100)))


def phrases(text: str) -> set[str]:
    """Every word beginning of a text, those that are frequent in it again with their mark, and all
    whole words."""
    words = [f" {word}" for word in fold(text).split()]
    total = len(words)
    found = {f"{word} " for word in words}
    times = Counter()
    for size in range(MIN_PREFIX + 1, MAX_PREFIX + 2):  # with the space before the word
        words = [word for word in words if len(word) >= size]
        times.update(word[:size] for word in words)
    found.update(times)
    found.update(p + OFTEN for p, n in times.items() if n > 1 and often(n, total))
    return found


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> Lexicon:
    """Learn a lexicon from the documents that ``labels`` marks 1 (toxic) or 0.

    About ``FIT_ROWS`` of the labelled ids are used, chosen by a hash of the id, so the labels can be
    sent to where the documents are. Copies of a text count once. Rows without an id or a label are left
    out; without any toxic document the lexicon is empty.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    share = min(1.0, FIT_ROWS / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")
    texts = texts.select("text", "label").distinct()
    counts = texts.mapInArrow(_phrase_counts, "phrase string, toxic long, clean long")
    totals = counts.groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Words seen once or twice cannot enter the lexicon; what is left is small and read three times.
    ensure_checkpoint_dir(docs.sparkSession)
    totals = totals.where((F.col("toxic") >= MIN_TOXIC) | (F.col("phrase").endswith(" ") & (F.col("clean") > 1)) | (F.col("phrase") == "")).checkpoint()
    # The empty phrase counts the documents themselves.
    sizes = totals.where("phrase = ''").first()
    if sizes is None or not sizes["toxic"]:
        return Lexicon({}, [])
    weight = F.log((F.col("toxic") + 0.5) / (sizes["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (sizes["clean"] + 1))
    scored = totals.where("phrase != ''").withColumn("weight", weight)
    whole = F.col("phrase").endswith(" ")
    sure = (F.col("weight") >= MIN_WEIGHT) & (F.col("toxic") >= MIN_SHARE * (F.col("toxic") + F.col("clean")))
    strength = F.desc(F.col("toxic") * F.col("weight"))
    top = scored.where(~whole & sure).orderBy(strength, F.desc(F.length("phrase")), "phrase").collect()
    top = _longest(top)
    # The entries of each toxic text of the sample, kept in Arrow's compact form.
    held = texts.where("label = 1").select("text").mapInArrow(_entries_held([r["phrase"] for r in top]), "entries array<int>").toArrow()
    weights = {top[k]["phrase"]: top[k]["weight"] for k in explaining(x.as_py() for x in held["entries"])}
    begins = docs.sparkSession.createDataFrame([(p,) for p in weights], "beginning string")
    sizes_to_try = F.sequence(F.lit(MIN_PREFIX + 1), F.lit(MAX_PREFIX + 1))
    harmless = scored.where(whole & (F.col("clean") > 1) & (F.col("weight") < 0))
    harmless = harmless.withColumn("beginning", F.explode(F.transform(sizes_to_try, lambda n: F.col("phrase").substr(F.lit(1), n))))
    excused = harmless.join(F.broadcast(begins), "beginning", "left_semi").select("phrase").distinct().collect()
    return Lexicon(weights, sorted(r["phrase"] for r in excused))


def _longest(entries: list[Row]) -> list[Row]:
    """Without the entries found in as many documents as a longer form of theirs."""
    times = {r["phrase"]: (r["toxic"], r["clean"]) for r in entries}
    shorter = {r["phrase"][:n] for r in entries for n in range(1, len(r["phrase"])) if times.get(r["phrase"][:n]) == times[r["phrase"]]}
    return [r for r in entries if r["phrase"] not in shorter]


def explaining(documents: Iterable[list[int]]) -> list[int]:
    """The entries, strongest (lowest) first, that ``MIN_TOXIC`` documents hold without holding three
    stronger ones.

    Near copies of one toxic text share most of their words; this keeps those that have nothing to do
    with its being toxic out of the lexicon. What is left is no more than there are documents.
    """
    where = defaultdict(lambda: array("i"))
    for d, entries in enumerate(documents):
        for k in entries:
            where[k].append(d)
    explained, kept = Counter(), []
    for k in sorted(where):
        if sum(explained[d] < 3 for d in where[k]) >= MIN_TOXIC:
            kept.append(k)
            explained.update(where[k])
    return kept


def _entries_held(entries: list[str]):
    number = {phrase: k for k, phrase in enumerate(entries)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            held = [[number[p] for p in phrases(t or "") if p in number] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int32()))], names=["entries"])

    return run


def _phrase_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label with each phrase."""
    for batch in slices(batches, "text"):
        counts = (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts[label].update(phrases(text or ""))
            counts[label][""] += 1
        found = list({**counts[0], **counts[1]})  # in the order found: it packs better than that of a set
        toxic, clean = ([counts[label].get(p, 0) for p in found] for label in (1, 0))
        yield pa.RecordBatch.from_pydict({"phrase": found, "toxic": toxic, "clean": clean})


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``score``, from 0 (harmless) to 1.

    A null or empty text scores 0. Only the text has an influence.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in slices(batches, "text"):
            scores = [scorer.score(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], names=["id", "score"])

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = StructType().add("id", docs.schema[id_col].dataType).add("score", DoubleType())
    return plain.mapInArrow(run, out).withColumnRenamed("id", id_col)
