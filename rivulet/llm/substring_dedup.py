"""Removal of long word sequences that occur more than once in a corpus.

Anchors come from a difference cover: a set of residues modulo ``PERIOD`` such that any two word
positions reach cover positions after one common shift below ``PERIOD``. Of every document only the
anchors (runs of ``window - PERIOD + 1`` words) at cover positions are hashed. Two copies of a
window, wherever they start, share an anchor at the same place, so a window without a repeated
anchor occurs once and is left alone. The other windows are then extended to their full length and
counted themselves.

Documents are dealt into shards of bounded size. A shard sends each of its hashes once, as a row of
its own, and gets back those that occur more than once in the corpus. A passage that a third of all
documents share is thus sent once per shard, not once per document, and no step sends more rows than
there are words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from rivulet.llm.wordhash import NOT_SPACE, Words, run_hashes, slices

PERIOD = 21
# Every difference modulo 21 is a difference of two of these.
COVER = (0, 1, 4, 14, 16)
# Documents and text bytes per shard, on average: its texts are held in memory together.
SHARD_ROWS = 2_000
SHARD_BYTES = 32_000_000

# Hashes in one or two lanes; ``times`` is 2 if the shard itself has the hash more than once. Windows
# are told apart by 96 bits: among 10**13 of them, the chance that any two clash is below a thousandth.
ANCHORS = "shard long, lane0 long, times int"
WINDOWS = "shard long, lane0 long, lane1 int, times int"
LANE_TYPES = ((np.uint64, np.int64), (np.uint32, np.int32))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words starting at two or more places.

    Words are separated by ASCII white space and compared unchanged; places may lie in one document
    or in two. All copies are cut, judged on the input as it came.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept_text`` (the words
    left, joined by one space). A null or empty text has no words and an empty ``kept_text``; rows
    with equal or null ids are separate documents. Other columns have no influence.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    size = docs.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)).alias("bytes")).first()
    shards = max(size["rows"] // SHARD_ROWS, size["bytes"] // SHARD_BYTES) + 1
    plain = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.length(text_col)), F.lit(shards)).alias("shard"),
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
    )
    by_shard = plain.groupBy("shard")
    anchors = by_shard.applyInArrow(lambda docs: _anchors(docs, window), ANCHORS)
    windows = by_shard.cogroup(_repeated(anchors).groupBy("shard")).applyInArrow(lambda docs, keys: _windows(docs, keys, window), WINDOWS)
    out = (
        StructType().add("id", docs.schema[id_col].dataType).add("n_words", LongType())
        .add("n_removed", LongType()).add("kept_text", StringType())
    )
    return (
        by_shard.cogroup(_repeated(windows).groupBy("shard"))
        .applyInArrow(lambda docs, keys: _cut(docs, keys, window), out)
        .withColumnRenamed("id", id_col)
    )


def _order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``keys`` in ascending order, and the place of each row among them."""
    order = np.lexsort(keys.T[::-1])
    ordered = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def _among(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which rows of ``keys`` are rows of ``found`` as well."""
    _, place = _order(np.concatenate([found, keys]))
    known = np.zeros(len(place), dtype=bool)
    known[place[: len(found)]] = True
    return known[place[len(found) :]]


def _repeated(keys: DataFrame) -> DataFrame:
    """The hashes that occur more than once, for each shard that has them."""
    lanes = [c for c in keys.columns if c.startswith("lane")]
    total = F.sum("times").over(Window.partitionBy(*lanes))
    return keys.withColumn("total", total).where("total > 1").select("shard", *lanes)


def _texts(docs: pa.Table) -> Iterator[Words]:
    """The words of a shard's texts, a slice at a time."""
    for batch in slices(docs.combine_chunks().to_batches(), "text"):
        yield Words(batch.column("text"), NOT_SPACE, lower=False)


def _hashes(words: Words, starts: np.ndarray, length: int, lanes: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words from each start, one column per lane."""
    columns = [run_hashes(words.hashes(lane), starts, length, lane) for lane in range(lanes)]
    columns[1:] = [lane >> np.uint64(32) for lane in columns[1:]]
    return np.stack(columns, axis=1)


def _cover_starts(words: Words, length: int) -> np.ndarray:
    """First words of the anchors at cover positions of their documents."""
    at = words.run_starts(length)
    position = at - np.repeat(words.first[:-1], words.counts())[at]
    return at[np.isin(position % PERIOD, COVER)]


def _to_table(docs: pa.Table, keys: list[np.ndarray]) -> pa.Table:
    """A row for each distinct hash of a shard."""
    distinct, place = _order(np.concatenate(keys))
    columns = {"shard": np.full(len(distinct), docs.column("shard")[0].as_py())}
    columns |= {f"lane{i}": lane.astype(plain).view(signed) for i, (lane, (plain, signed)) in enumerate(zip(distinct.T, LANE_TYPES))}
    columns["times"] = np.minimum(np.bincount(place, minlength=len(distinct)), 2).astype(np.int32)
    return pa.table(columns)


def _from_table(keys: pa.Table, lanes: int) -> np.ndarray:
    """The hashes that came back to a shard."""
    columns = [keys.column(f"lane{i}").to_numpy().astype(signed).view(plain) for i, (plain, signed) in enumerate(LANE_TYPES[:lanes])]
    return np.stack([lane.astype(np.uint64) for lane in columns], axis=1)


def _anchors(docs: pa.Table, window: int) -> pa.Table:
    length = window - PERIOD + 1
    return _to_table(docs, [_hashes(words, _cover_starts(words, length), length, lanes=1) for words in _texts(docs)])


def _windows(docs: pa.Table, repeated: pa.Table, window: int) -> pa.Table:
    """Hashes of the windows that hold a repeated anchor."""
    length, found, keys = window - PERIOD + 1, _from_table(repeated, lanes=1), []
    for words in _texts(docs):
        at = _cover_starts(words, length)
        seen = np.zeros(len(words.starts) + 1, dtype=np.int64)
        seen[at[_among(found, _hashes(words, at, length, lanes=1))] + 1] = 1
        seen = np.cumsum(seen)
        full = words.run_starts(window)
        keys.append(_hashes(words, full[seen[full + PERIOD] > seen[full]], window, lanes=2))
    return _to_table(docs, keys)


def _cut(docs: pa.Table, repeated: pa.Table, window: int) -> pa.Table:
    found = _from_table(repeated, lanes=2)
    first_lane = np.unique(found[:, 0])
    n_words, n_removed, kept = [], [], []
    for words in _texts(docs):
        at = words.run_starts(window)
        if len(first_lane):
            first = _hashes(words, at, window, lanes=1)[:, 0]
            at = at[first_lane[np.minimum(np.searchsorted(first_lane, first), len(first_lane) - 1)] == first]
        at = at[_among(found, _hashes(words, at, window, lanes=2))]
        edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + window, -1)
        gone = np.cumsum(edges)[:-1] > 0
        n_words.append(words.counts())
        removed = np.concatenate([[0], np.cumsum(gone)])
        n_removed.append(removed[words.first[1:]] - removed[words.first[:-1]])
        for d in range(len(words.first) - 1):
            text = words.document(d)
            if n_removed[-1][d]:
                text = [w for w, out in zip(text, gone[words.first[d] : words.first[d + 1]].tolist()) if not out]
            kept.append(b" ".join(text))
    return pa.table({
        "id": docs.column("id"), "n_words": pa.array(np.concatenate(n_words), pa.int64()),
        "n_removed": pa.array(np.concatenate(n_removed), pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
    })
