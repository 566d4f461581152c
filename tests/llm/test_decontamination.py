import re

import pytest

from rivulet.llm import decontamination
from rivulet.llm.decontamination import benchmark_overlap
from tests.llm.texts import passages, table


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=13):
    out = {}
    for i, text in docs:
        words, hit, ids = split(text), set(), set()
        for item_id, item in items:
            own = split(item)
            n = min(window, len(own))
            windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else set()
            at = [k for k in range(len(words) - n + 1) if tuple(words[k : k + n]) in windows]
            if at:
                hit |= {k + j for k in at for j in range(n)}
                ids.add(str(item_id))
        out[i] = (len(words), sorted(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words))
    return out


@pytest.mark.parametrize("seed,block_chars", [(1, 20_000_000), (2, 300)])
def test_finds_what_a_search_of_all_windows_finds(spark, monkeypatch, seed, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    docs = passages(seed)
    long_items = [t for _, t in docs if t and len(split(t)) > 13][5:15]
    # Items shorter than a window, one of a single word, a repeated one and ones without words.
    texts = [*long_items, long_items[0], "ANT bee, cöw", "gnu", "one", "zebra", "", None, "--"]
    items = [(k, t) for k, t in enumerate(texts)]
    benchmark = spark.createDataFrame([(k, t, "x") for k, t in items], "item_id long, text string, doc_id string")
    rows = benchmark_overlap(table(spark, docs), benchmark).collect()
    got = {r["doc_id"]: (r["n_words"], r["hit_words"], r["item_ids"], r["contaminated"]) for r in rows}
    assert got == expected(docs, items)


def test_empty_tables(spark):
    docs, benchmark = table(spark, [(1, "a b")]), spark.createDataFrame([], "item_id long, text string")
    assert [(r["n_words"], r["contaminated"]) for r in benchmark_overlap(docs, benchmark).collect()] == [(2, False)]
    assert benchmark_overlap(docs.limit(0), benchmark).count() == 0
