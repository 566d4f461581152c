"""Tokenizer operators against the libraries' own results, and exact round trips."""

import base64
import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from rivulet.llm.byte_bpe import WORDS_AT_ONCE, ByteCodec, decode_tokens, encode_documents, tokenizer_from_ranks
from rivulet.llm.token_counts import PieceCounter, token_counts
from rivulet.llm.token_files import pack, read_token_files, unpack, write_token_files
from rivulet.llm.word_cache import WordCache
from tests.llm.texts import passages, table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(seed):
    """Made-up texts of characters that tokenizers treat in special ways."""
    rnd = random.Random(seed)
    pieces = ["a", "b", " ", "  ", "\n", "\t", "é", "漢字", "'s", "'ll", "12", "!", "　", "\x1c", "\x85", "🙂", "▁", "<|endoftext|>", "<s>", "the", "Word", "\x00", "ﬁ", " " * 17]
    return [(1000 + i, "".join(rnd.choice(pieces) for _ in range(rnd.randrange(30)))) for i in range(2_000)]


DOCS = passages(9) + odd_texts(9)


@pytest.fixture(scope="module")
def many_languages():
    return tokenizer_from_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_those_of_the_rank_library_and_decode_to_the_text(spark, many_languages):
    with open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_tokens(encode_documents(table(spark, DOCS), many_languages), many_languages).collect()
    got = {r["doc_id"]: (np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"]).decode(), r["decoded_text"]) for r in rows}
    assert got == {i: (library.encode_ordinary(t or ""), t or "", t or "") for i, t in DOCS}


def test_many_new_words_at_once_and_decoding_in_the_same_pass(spark, many_languages):
    # Made-up words, more than the tokenizer gets as one text.
    docs = [(1, " ".join(f"w{i * 7919}é" for i in range(3 * WORDS_AT_ONCE + 5))), (2, ""), (3, None)]
    rows = {r["doc_id"]: r for r in encode_documents(table(spark, docs), many_languages, decoded=True).collect()}
    many_languages.encode_special_tokens = True
    assert np.frombuffer(rows[1]["ids"], "<u4").tolist() == many_languages.encode(docs[0][1]).ids
    assert [bytes(rows[i]["decoded"]).decode() for i in (1, 2, 3)] == [docs[0][1], "", ""]


def test_offsets_cover_the_text_and_split_characters_belong_to_all_their_tokens(spark, many_languages):
    docs = [(1, "añ 🙂🙂 漢字"), (2, ""), (3, None)]
    rows = {r["doc_id"]: r for r in encode_documents(table(spark, docs), many_languages, offsets=True).collect()}
    codec = ByteCodec(many_languages.to_str())
    text, row = docs[0][1], rows[1]
    for token, start, end in zip(np.frombuffer(row["ids"], "<u4"), row["token_start"], row["token_end"]):
        assert codec.token_bytes[token] in text[start:end].encode()
    assert row["token_start"][0] == 0 and row["token_end"][-1] == len(text)
    assert rows[2]["token_start"] == rows[3]["token_start"] == []


def test_cut_sequences_decode_with_replacement(spark, many_languages):
    ids = encode_documents(table(spark, [(1, "🙂")]), many_languages).first()["ids"]
    cut = spark.createDataFrame([(bytes(ids)[:4],), (None,)], "ids binary")
    texts = [r["decoded_text"] for r in decode_tokens(cut, many_languages).collect()]
    assert len(ids) > 4 and "�" in texts[0] and texts[1] is None


def test_counts_equal_those_of_the_piece_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(table(spark, DOCS), vocabulary("piece_bpe_32k.model")).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in DOCS}


def test_long_texts_without_spaces_are_counted_in_parts_and_not_remembered():
    rnd = random.Random(4)
    file = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    with open(file, "rb") as f:
        counter = PieceCounter(f.read())
    words = "the of and to in that is was he for it with as his on be at by had not are but from or have".split()
    # Made-up texts: joined words, random letters, one letter, characters of which few form pieces.
    texts = [
        "".join(rnd.choices(words, k=20_000)), "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=50_000)), "a" * 20_001,
        "".join(chr(rnd.randrange(0x4E00, 0x5200)) for _ in range(20_000)), "é", "=-" * 5_000,
    ]
    cache = WordCache(counter.count, space_first=True)
    assert [sum(n) for n in cache.texts(texts)] == [len(library.encode(t)) for t in texts]
    assert set(cache.known) == {"é"}


def test_token_files_hold_every_document_in_order(spark, scratch):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    write_token_files(table(spark, DOCS), tokenizer, 2, f"{scratch}/tokens")
    rows = sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r["doc_id"])
    tokenizer.encode_special_tokens = True
    start = 0
    for row, (doc_id, text) in zip(rows, sorted(DOCS, key=lambda d: d[0]), strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(want))
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        start += len(want)


def test_packed_values_come_back():
    rnd = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 1000):
        values = (rnd.integers(0, 2**32, n) >> rnd.integers(0, 32, n)).astype(np.uint32)
        control, data = pack(values)
        assert len(control) == -(-n // 4) and unpack(control, data, n).tolist() == values.tolist()


def test_empty_tables(spark, scratch, many_languages):
    none = table(spark, [])
    assert encode_documents(none, many_languages).count() == 0
    assert token_counts(none, vocabulary("piece_bpe_32k.model")).count() == 0
    write_token_files(none, many_languages, 2, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
