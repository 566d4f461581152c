"""Token counts of a SentencePiece BPE model by merging all words of a batch at once in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from rivulet.llm.word_cache import WordCache
from rivulet.llm.wordhash import slices

SPACE = "▁"  # how the model writes a space
NO_PAIR = np.int64(1) << 40


def _among(ordered: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` occur in an ascending array."""
    if not len(ordered):
        return np.zeros(len(keys), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


class PieceCounter:
    """Counts the pieces that a BPE model with byte fallback cuts words into."""

    def __init__(self, model: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        scores = {sp.id_to_piece(i): sp.get_score(i) for i in range(sp.get_piece_size()) if not any(f(i) for f in special)}
        if any(SPACE in p.lstrip(SPACE) for p in scores):
            raise ValueError("the model has pieces that reach into the next word")
        # Characters that occur in pieces take part in merges even if they are no piece themselves.
        symbols = {s: i for i, s in enumerate(dict.fromkeys([*scores, *"".join(scores)]))}
        self.width = len(symbols)
        self.of_char = np.full(0x110000, -1, dtype=np.int64)
        for s, i in symbols.items():
            if len(s) == 1:
                self.of_char[ord(s)] = i
        self.is_piece = np.array([s in scores for s in symbols])
        levels = sorted(set(scores.values()), reverse=True)
        rank = {score: r for r, score in enumerate(levels)}
        # A rank of one piece only may be merged wherever it occurs; a shared one from left to right.
        self.alone = np.bincount([rank[s] for s in scores.values()]) == 1
        pairs = sorted(
            (symbols[p[:k]] * self.width + symbols[p[k:]], rank[scores[p]], symbols[p])
            for p in scores for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols
        )
        self.pair, self.rank, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        # Neighbours that are a piece, and three characters in a row that occur inside of one.
        of_char = {s: i for s, i in symbols.items() if len(s) == 1}
        self.twos = np.array(sorted(self._key(*map(of_char.get, p)) for p in scores if len(p) == 2), dtype=np.int64)
        threes = {p[k : k + 3] for p in scores for k in range(len(p) - 2)}
        self.threes = np.array(sorted(self._key(*map(of_char.get, t)) for t in threes), dtype=np.int64)

    def _key(self, *symbols):
        """One number for characters in a row; works on arrays as well."""
        key = symbols[0]
        for s in symbols[1:]:
            key = key * self.width + s
        return key

    def may_join(self, symbol: np.ndarray) -> np.ndarray:
        """For each character but the last, whether some piece could hold it together with the next.

        Such a piece consists of the two alone, or holds the character before or after them too.
        """
        known = symbol >= 0
        two = _among(self.twos, self._key(symbol[:-1], symbol[1:]))
        three = _among(self.threes, self._key(symbol[:-2], symbol[1:-1], symbol[2:])) & known[:-2] & known[2:]
        two[:-1] |= three
        two[1:] |= three
        return two & known[:-1] & known[1:]

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (NO_PAIR if it doesn't merge) and the symbol it becomes."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        known = (self.pair[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.rank[at], NO_PAIR), self.merged[at]

    def count(self, words: list[str]) -> list[int]:
        """Pieces of each word; characters the model lacks count by their UTF-8 bytes.

        Words are first cut where no piece reaches across. The parts are merged side by side, so that
        a long text without spaces takes few rounds.
        """
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        chars = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        owner = np.repeat(np.arange(len(words)), sizes)
        symbol, size = self.of_char[chars], 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000).astype(np.int64)
        rank, merged = np.full(len(symbol), NO_PAIR), np.zeros(len(symbol), dtype=np.int64)
        begins = np.ones(len(symbol), dtype=bool)
        if len(symbol) > 1:
            begins[1:] = (owner[1:] != owner[:-1]) | ~self.may_join(symbol)
        word = np.cumsum(begins) - 1
        owner = owner[begins]
        total = np.zeros(len(owner), dtype=np.int64)
        if len(symbol) > 1:
            rank[:-1], merged[:-1] = self.lookup(symbol[:-1], symbol[1:])
            rank[:-1][word[1:] != word[:-1]] = NO_PAIR
        while len(symbol):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            length = np.diff(first, append=len(word))
            least = np.minimum.reduceat(rank, first)
            # Words without a pair left are counted and leave the arrays.
            over = np.repeat(least == NO_PAIR, length)
            if over.any():
                done = symbol[over]
                pieces = np.where((done >= 0) & self.is_piece[done], 1, size[over])
                total += np.bincount(word[over], weights=pieces, minlength=len(total)).astype(np.int64)
                symbol, size, rank, merged, word = (x[~over] for x in (symbol, size, rank, merged, word))
                continue
            at = np.flatnonzero(rank == np.repeat(least, length))
            leftmost = np.diff(word[at], prepend=-1) != 0
            run = np.arange(len(at)) - np.maximum.accumulate(np.where((np.diff(at, prepend=-2) != 1) | leftmost, np.arange(len(at)), 0))
            at = at[np.where(self.alone[rank[at]], run % 2 == 0, leftmost)]
            symbol[at] = merged[at]
            keep = np.ones(len(symbol), dtype=bool)
            keep[at + 1] = False
            # A merged symbol takes over the place of its left half and meets new neighbours.
            rank[at] = NO_PAIR
            place = (np.cumsum(keep) - 1)[at]
            symbol, size, rank, merged, word = (x[keep] for x in (symbol, size, rank, merged, word))
            near = np.unique(np.concatenate([place, place - 1]))
            near = near[(near >= 0) & (near < len(symbol) - 1)]
            rank[near], merged[near] = self.lookup(symbol[near], symbol[near + 1])
            rank[near[word[near] != word[near + 1]]] = NO_PAIR
            if place[-1] == len(symbol) - 1:
                rank[-1] = NO_PAIR
        return np.bincount(owner, weights=total, minlength=len(words)).astype(np.int64).tolist()


@lru_cache(maxsize=1)
def _counter(model: bytes) -> WordCache[int]:
    return WordCache(PieceCounter(model).count, space_first=True, size=1_000_000)


def token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of each text under a SentencePiece BPE model with byte fallback.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8) and ``n_tokens``, without begin or
    end tokens. A null text counts as empty and has none. The model must leave texts unnormalised
    but for the leading space; its file is read where the job is started. Other columns have no
    influence.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in slices(batches, "text"):
            texts = [(t or "").replace(SPACE, " ") for t in batch.column("text").to_pylist()]
            counts = [sum(n) if t else 0 for t, n in zip(texts, counter.texts(texts))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    text = F.col(text_col).cast("string")
    plain = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    out = StructType().add("id", docs.schema[id_col].dataType).add("n_bytes", LongType()).add("n_tokens", LongType())
    return plain.mapInArrow(run, out).withColumnRenamed("id", id_col)
