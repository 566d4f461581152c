"""Benchmark passages inside training documents, found by winnowing.

Both sides keep, of every ``WINNOW`` consecutive k-gram hashes, the smallest one. A passage of
``GRAM + WINNOW - 1`` shared words therefore always leaves one common fingerprint. Documents look
their fingerprints up among those of the benchmark, and each hit is extended word by word, so a
reported passage is an exact match.

The benchmark is a stated query set: it is taken in blocks of bounded size, and every block is
sent to the tasks that read the documents. Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructType

from rivulet.llm.wordhash import LETTERS_DIGITS, Words, run_hashes, slices

# Longest benchmark text held in one block, in characters; a longer item forms a block of its own.
BLOCK_CHARS = 20_000_000
GRAM = 5


def winnow(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Positions (into ``starts``) of the smallest hash of every ``width`` consecutive k-grams.

    ``starts`` are the words the k-grams begin at; a gap in them ends a document. Equal smallest
    hashes of a stretch are all kept.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.arange(0)
    least = hashes[:n].copy()
    for step in range(1, width):
        np.minimum(least, hashes[step : step + n], out=least)
    whole = starts[width - 1 :] - starts[:n] == width - 1
    kept = np.zeros(len(hashes), dtype=bool)
    for step in range(width):
        kept[step : step + n] |= (hashes[step : step + n] == least) & whole
    return np.flatnonzero(kept)


class PassageIndex:
    """Fingerprints of a block of benchmark items, and the items' words."""

    def __init__(self, items: list[tuple[object, str]], window: int) -> None:
        self.ids = [item_id for item_id, _ in items]
        self.window = window
        words = Words(pa.array([text for _, text in items], pa.string()), LETTERS_DIGITS, lower=True)
        self.words = [words.document(d) for d in range(len(items))]
        hashes, counts = words.hashes(), words.counts()
        owner = np.repeat(np.arange(len(items)), counts)
        # (k-gram length, winnowing width, words an occurrence must cover) by length of the item:
        # an item shorter than the window is one window, found by the hash of all its words.
        self.plans = []
        for length in sorted({min(int(n), window) for n in counts if n}):
            gram, width = (GRAM, window - GRAM + 1) if length == window else (length, 1)
            starts = words.run_starts(gram)
            mine = counts[owner[starts]] >= window if length == window else counts[owner[starts]] == length
            starts = starts[mine]
            h = run_hashes(hashes, starts, gram)
            kept = winnow(h, starts, width)
            order = np.argsort(h[kept], kind="stable")
            at = starts[kept][order]
            self.plans.append((gram, width, length, h[kept][order], owner[at], at - words.first[owner[at]]))

    def hits(self, words: Words, hashes: np.ndarray) -> dict[int, list[tuple[int, int, int, int]]]:
        """By document: (word, item, word of the item, words to cover) of each common fingerprint."""
        found = defaultdict(list)
        for gram, width, length, keys, item, at in self.plans:
            starts = words.run_starts(gram)
            h = run_hashes(hashes, starts, gram)
            kept = winnow(h, starts, width)
            low, high = np.searchsorted(keys, h[kept], "left"), np.searchsorted(keys, h[kept], "right")
            for k in np.flatnonzero(high > low).tolist():
                word = int(starts[kept[k]])
                d = int(np.searchsorted(words.first, word, "right")) - 1
                for j in range(low[k], high[k]):
                    found[d].append((word - int(words.first[d]), int(item[j]), int(at[j]), length))
        return found

    def passages(self, text: list[bytes], hits: list[tuple[int, int, int, int]]) -> tuple[set[int], set[int]]:
        """Words of a document inside a shared window, and the items those windows come from."""
        covered, items, done = set(), set(), {}
        for at, item, item_at, length in sorted(hits):
            line = (item, at - item_at)  # hits on one line lie in the same alignment of the two texts
            if at < done.get(line, 0):
                continue
            other = self.words[item]
            a, b = at, item_at
            while a and b and text[a - 1] == other[b - 1]:
                a, b = a - 1, b - 1
            end, b = at, item_at
            while end < len(text) and b < len(other) and text[end] == other[b]:
                end, b = end + 1, b + 1
            done[line] = end
            if end - a >= length:
                covered.update(range(a, end))
                items.add(item)
        return covered, items


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """The benchmark's items, a bounded block at a time."""
    block, size = [], 0
    for item_id, text in benchmark.select(item_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    words_per_hit: int = 20,
) -> DataFrame:
    """Per document, the words that lie in a window of ``window`` words of a benchmark item.

    Words are runs of letters and digits without regard to the case of A-Z. An item with fewer
    words than a window is one window; a null text, like one without words, has none.

    Returns the id, ``n_words``, ``hit_words`` (sorted positions of hit words), ``item_ids``
    (distinct ids of items with a hit, sorted as text; a null id is left out) and ``contaminated``:
    some word is hit, and there are at most ``words_per_hit`` words for each hit one. Ids are taken to be
    unique; rows that share an id are reported as one document with the hits of all of them, and
    rows without an id as one as well. Other columns of either table have no influence.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = None
    for block in benchmark_blocks(benchmark.withColumn(item_col, F.col(item_col).cast("string")), item_col, item_text_col):
        part = plain.mapInArrow(_lookup(spark.sparkContext.broadcast(block), window), _hit_schema(id_type))
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )
    n_hit = F.size("hit_words")
    return merged.select(
        F.col("id").alias(id_col), "n_words", "hit_words", "item_ids",
        ((n_hit > 0) & (n_hit * F.lit(words_per_hit) >= F.col("n_words"))).alias("contaminated"),
    )


def _hit_schema(id_type: DataType) -> StructType:
    return (
        StructType().add("id", id_type).add("n_words", LongType())
        .add("hit_words", ArrayType(IntegerType())).add("item_ids", ArrayType(StringType()))
    )


def _lookup(block, window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(block.value, window)
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), LETTERS_DIGITS, lower=True)
            hit_words, item_ids = [[]] * batch.num_rows, [[]] * batch.num_rows
            for d, hits in index.hits(words, words.hashes()).items():
                covered, items = index.passages(words.document(d), hits)
                hit_words[d] = sorted(covered)
                item_ids[d] = [index.ids[i] for i in items if index.ids[i] is not None]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(words.counts(), pa.int64()),
                    pa.array(hit_words, pa.list_(pa.int32())), pa.array(item_ids, pa.list_(pa.string())),
                ],
                names=["id", "n_words", "hit_words", "item_ids"],
            )

    return run
