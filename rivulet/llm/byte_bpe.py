"""Byte-level BPE: texts to token ids and back, with character offsets."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from rivulet.llm.word_cache import CACHE_WORDS, WordCache
from rivulet.llm.wordhash import slices

# New words that the tokenizer gets as one text; its working memory is over 100 times their size.
WORDS_AT_ONCE = 4_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in vocabularies of this kind.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (c for c in range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def tokenizer_from_ranks(ranks_file: str) -> Tokenizer:
    """A tokenizer over a file of base64 tokens and their ranks, split by the usual word pattern.

    The file lists no merges. The last merge of a token joins the two parts that all merges of
    lower rank leave of it; a token that they leave in more parts is reached only as a whole word.
    """
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    name = byte_characters()
    text = {token: "".join(name[b] for b in token) for token in ranks}
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            least, at = min((ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if least >= rank:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            merges.append((text[parts[0]], text[parts[1]]))
    vocabulary = {text[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def token_table(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token, by id."""
    byte = {c: b for b, c in enumerate(byte_characters())}
    names = [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values()) + 1)]
    # A special token's name may hold characters outside the table; it stands for itself.
    return [bytes(byte[c] for c in n) if all(c in byte for c in n) else n.encode() for n in names]


def join_tokens(table: list[bytes], ids: bytes) -> bytes:
    """The bytes that a sequence of 32-bit ids stands for."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class ByteCodec:
    """Encodes texts to 32-bit ids."""

    def __init__(self, tokenizer_json: str, cache_words: int = CACHE_WORDS) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.token_bytes = token_table(self.tokenizer)
        self.lengths = np.array([len(b) for b in self.token_bytes])
        self.opens_word = np.array([b[:1] == b" " for b in self.token_bytes])
        self.words = WordCache(self._encode_words, size=cache_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as bytes. Plain words are encoded as one text and cut apart again."""
        out: list[bytes] = [b""] * len(words)
        plain, others = [], []
        for i, w in enumerate(words):
            one = w[:1] == " " and len(w) > 1 and " " not in w[1:] and not w[-1].isspace()
            (plain if one else others).append(i)
        for some in (plain[i : i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)):
            ids = self._ids("".join(words[i] for i in some))
            cuts = np.flatnonzero(self.opens_word[ids]) * 4
            raw = ids.tobytes()
            for i, a, b in zip(some, cuts.tolist(), [*cuts[1:].tolist(), len(raw)]):
                out[i] = raw[a:b]
        for i in others:
            out[i] = self._ids(words[i]).tobytes() if words[i] else b""
        return out

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [b"".join(words) for words in self.words.texts(texts)]

    def offsets(self, text: str, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last.

        A character split over several tokens belongs to each of them.
        """
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[np.frombuffer(ids, dtype="<u4")])
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        return character[starts], character[ends - 1] + 1


@lru_cache(maxsize=1)
def codec(tokenizer_json: str, cache_words: int = CACHE_WORDS) -> ByteCodec:
    """The codec of a worker process, kept from task to task with the words it knows."""
    return ByteCodec(tokenizer_json, cache_words)


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, id_col: str = "doc_id", text_col: str = "text", offsets: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Token ids of each text.

    Returns one row per input row: the id, ``ids`` (little-endian unsigned 32-bit integers in one
    binary value), ``n_tokens`` and, with ``offsets``, the arrays ``token_start`` and ``token_end``
    in characters of the text. With ``decoded``, the same task decodes the ids again, into the bytes
    ``decoded``; that takes half the Python workers of a ``decode_tokens`` after it. A null text
    counts as empty and has no tokens; names of special tokens inside a text are ordinary text. Other
    columns have no influence.
    """
    table = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(table.value)
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = own.encode(texts)
            columns = {"id": batch.column("id"), "ids": pa.array(ids, pa.binary()), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64())}
            if offsets:
                spans = [own.offsets(t, i) for t, i in zip(texts, ids)]
                columns |= {name: pa.array([s[k] for s in spans], pa.list_(pa.int32())) for k, name in enumerate(("token_start", "token_end"))}
            if decoded:
                columns["decoded"] = pa.array([join_tokens(own.token_bytes, i) for i in ids], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    out = StructType().add("id", docs.schema[id_col].dataType).add("ids", BinaryType()).add("n_tokens", LongType())
    if offsets:
        out = out.add("token_start", ArrayType(IntegerType())).add("token_end", ArrayType(IntegerType()))
    if decoded:
        out = out.add("decoded", BinaryType())
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(run, out).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``, the bytes that the ids in ``ids_col`` stand for; null ids give null.

    They are bytes, as a sequence that was cut may begin or end inside a character. ``decoded_text``
    is their text, with a replacement character for each such part.
    """
    table = encoded.sparkSession.sparkContext.broadcast(token_table(tokenizer))
    names = [c for c in encoded.columns if c not in ("decoded", "decoded_text")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = table.value
        for batch in slices(batches, ids_col):
            raw = [None if i is None else join_tokens(tokens, i) for i in batch.column(ids_col).to_pylist()]
            text = [None if r is None else r.decode(errors="replace") for r in raw]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary()), pa.array(text, pa.string())], names=[*names, "decoded", "decoded_text"])

    kept = encoded.select(*names)
    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add("decoded", "binary").add("decoded_text", "string"))
