"""How much the sources of each language differ in the words they use.

Words are counted in the tasks that read the texts. The words of a language that are common enough
become its vocabulary, dealt into chunks of bounded size, in which each word gets a number. A source
then is a sorted array of (number, count) per chunk. For each pair of sources a task gets the two
arrays of one chunk and merges them: shared words, words of one side only and words of neither each
add their share, so no array is filled up with zeros.

All arithmetic is on whole numbers: a share of one is ``SCALE``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1_000_000_000
# Added to every count, so that a word that a source lacks keeps a share.
PRIOR = 2
# Words of a vocabulary that are merged together.
CHUNK_TERMS = 1_000_000
# Distinct words that a task holds before it passes their counts on.
HELD_TERMS = 1_000_000
# Characters of a long text that are split at a time.
PIECE = 10_000_000

GROUP = ["lang", "source"]

# ASCII letters in lower case and the bytes of all non-ASCII characters; the rest separates words.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Occurrences of each word (``n``) and documents with it (``docs``) per language and source.

    Words are runs of letters, where every non-ASCII character counts as one; only A-Z is lowered.
    A null text, language or source counts as ''.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in
                          ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = plain.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # Dealt by language and word, the counts need no further shuffle when the sources of a word are compared.
    return counted.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def vocabulary_counts(counts: DataFrame, min_docs: int) -> DataFrame:
    """The counts of words that lie in at least ``min_docs`` documents of their language, with ``lang_n``,
    the word's count in the whole language."""
    of_term = Window.partitionBy("lang", "term")
    return counts.select(
        *GROUP, "term", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("lang_docs")
    ).where(F.col("lang_docs") >= min_docs).drop("lang_docs")


class SourceDivergence:
    """Word shares of every (lang, source) group, compared with each other and with the language.

    A group's share of a word is ``1 + SCALE * (n + PRIOR) // (total + PRIOR * terms)``, where ``total``
    sums ``n`` over the vocabulary of ``terms`` words. Two shares p and q differ by
    ``(p - q)**2 // (p + q)``. Groups without any word take part; a language without a vocabulary has
    divergence 0 throughout. Repeated rows count each time, and other columns have no influence.
    """

    def __init__(self, docs: DataFrame, min_docs: int = 10, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"):
        named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))]
        counts = term_counts(docs, lang_col, source_col, text_col)
        self.counts = vocabulary_counts(counts, min_docs).checkpoint()
        totals = self.counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
        words = self.counts.select("lang", "term", "lang_n").distinct()
        langs = words.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
        self.words = words
        # One row per group, however few words it has.
        self.groups = (
            docs.select(*named).distinct().join(totals, GROUP, "left").join(langs, "lang", "left")
            .na.fill(0, ["total", "terms", "lang_total"]).checkpoint()
        )

    def between_sources(self) -> DataFrame:
        """``divergence`` of each group (lang, source) from each ``other`` source of its language."""
        largest = self.groups.agg(F.max("terms")).first()[0] or 0
        chunks = largest // CHUNK_TERMS + 1
        numbered = self.words.withColumn("chunk", F.pmod(F.xxhash64("term"), F.lit(chunks))).withColumn(
            "number", F.row_number().over(Window.partitionBy("lang", "chunk").orderBy("term"))
        )
        held = self.counts.join(numbered.select("lang", "term", "chunk", "number"), ["lang", "term"]).groupBy(*GROUP, "chunk").agg(
            F.sort_array(F.collect_list(F.struct("number", "n"))).alias("held")
        )
        sizes = numbered.groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("chunk_terms"))
        arrays = (
            self.groups.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)).cast("array<bigint>")))
            .join(sizes, ["lang", "chunk"], "left").join(held, [*GROUP, "chunk"], "left")
            .select("lang", "source", "chunk", "total", "terms", F.coalesce("chunk_terms", F.lit(0)).alias("chunk_terms"),
                    F.expr("transform(held, (x, i) -> x.number - if(i = 0, 0, held[i - 1].number))").alias("steps"),  # small numbers pack well
                    F.col("held.n").alias("counts"))
        )
        sources = self.groups.select("lang", F.col("source").alias("a"))
        pairs = sources.join(sources.withColumnRenamed("a", "b"), "lang").where("a < b")
        left, right = (arrays.join(pairs.withColumn("source", F.col(side)), GROUP) for side in ("a", "b"))
        right = right.toDF(*right.columns)  # columns of its own, as both sides come from one table
        pair = ["lang", "a", "b", "chunk"]
        merged = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(_pair_divergence, "lang string, a string, b string, divergence long")
        totals = merged.groupBy("lang", "a", "b").agg(F.sum("divergence").alias("divergence"))
        both_ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("other")),
                                      F.struct(F.col("b").alias("source"), F.col("a").alias("other"))))
        return totals.select("lang", both_ways.alias("way"), "divergence").select("lang", "way.*", "divergence")

    def overused_terms(self) -> DataFrame:
        """``divergence`` of each word that a source uses more than its language as a whole."""
        shares = self.counts.join(self.groups, GROUP).select(
            *GROUP, "term", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")
        )
        return shares.where("p > q").select(*GROUP, "term", F.expr("(p - q) * (p - q) div (p + q)").alias("divergence"))


def _share(count: str, total: str) -> Column:
    """A word's share; decimals keep the product exact beyond 64 bits."""
    return F.expr(f"1 + CAST({SCALE} AS DECIMAL(10, 0)) * CAST({count} + {PRIOR} AS DECIMAL(19, 0)) div ({total} + {PRIOR} * terms)")


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded length; cuts lie between words."""
    text = text.translate(_TO_WORDS)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for group, text in zip(groups, batch.column("text").cast(pa.large_binary())):
            seen = set()
            for words in _pieces(text.as_py()):
                total[group].update(words)
                seen.update(words)
            held -= len(docs[group])
            docs[group].update(seen)
            held += len(docs[group])
            if held >= HELD_TERMS:
                yield from _counted(total, docs)
                total, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    yield from _counted(total, docs)


def _counted(total: dict[tuple[str, str], Counter], docs: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
    for (lang, source), terms in docs.items():
        n = total[lang, source]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
             pa.array(terms.keys(), pa.binary()).cast(pa.string()), pa.array([n[t] for t in terms], pa.int64()),
             pa.array(terms.values(), pa.int64())],
            ["lang", "source", "term", "n", "docs"],
        )


def gallop(few: np.ndarray, many: np.ndarray, block: int = 1_024) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``few`` and ``many`` of the values that both hold; both are sorted without repeats.

    For each block of the shorter array, steps of doubling length find the stretch of the longer one
    that can hold its values, and only that stretch is searched.
    """
    found, low = [np.zeros(0, dtype=np.int64)], 0
    for start in range(0, len(few), block):
        wanted = few[start : start + block]
        step = block
        while low + step < len(many) and many[low + step] < wanted[-1]:
            step *= 2
        places = low + np.searchsorted(many[low : low + step + 1], wanted)
        found.append(places)
        low = places[-1]
    places = np.concatenate(found)
    hit = np.flatnonzero(np.append(many, few[-1:] + 1)[places] == few) if len(few) else places
    return hit, places[hit]


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """As :func:`_share`. Long division, three digits at a time, keeps each step within 64 bits."""
    whole, quotient, rest = total + PRIOR * terms, 0, counts + PRIOR
    for _ in range(3):
        quotient, rest = quotient * 1_000 + rest * 1_000 // whole, rest * 1_000 % whole
    return quotient + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pair_divergence(left: pa.Table, right: pa.Table) -> pa.Table:
    a, b = (side.slice(0, 1).to_pylist()[0] | {
        c: side.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("steps", "counts")
    } for side in (left, right))
    a["numbers"], b["numbers"] = np.cumsum(a["steps"]), np.cumsum(b["steps"])
    divergence = 0
    if a["chunk_terms"]:
        p, q = (_shares(side["counts"], side["total"], side["terms"]) for side in (a, b))
        p0, q0 = (_shares(np.zeros(1, dtype=np.int64), side["total"], side["terms"]) for side in (a, b))
        if len(p) <= len(q):
            in_a, in_b = gallop(a["numbers"], b["numbers"])
        else:
            in_b, in_a = gallop(b["numbers"], a["numbers"])
        neither = a["chunk_terms"] - len(p) - len(q) + len(in_a)
        divergence = int(
            _difference(p[in_a], q[in_b]).sum() + _difference(np.delete(p, in_a), q0).sum()
            + _difference(p0, np.delete(q, in_b)).sum() + neither * _difference(p0, q0)[0]
        )
    return pa.table({"lang": [a["lang"]], "a": [a["a"]], "b": [a["b"]], "divergence": pa.array([divergence], pa.int64())})
