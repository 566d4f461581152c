import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rivulet.llm import source_divergence
from rivulet.llm.source_divergence import SourceDivergence, _shares, gallop

SCHEMA = "lang string, source string, text string, term string, n int, total long"


def expected(rows, min_docs):
    rows = [tuple(x or "" for x in r) for r in rows]
    n, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        n[lang, source].update(words)
        n[lang].update(words)
        docs[lang].update(set(words))
    between, terms = set(), set()
    for lang in docs:
        kept = [t for t, d in docs[lang].items() if d >= min_docs]

        def share(group):
            total = sum(n[group][t] for t in kept)
            return {t: 1 + 10**9 * (n[group][t] + 2) // (total + 2 * len(kept)) for t in kept}

        sources = sorted({s for la, s, _ in rows if la == lang})
        shares, q = {s: share((lang, s)) for s in sources}, share(lang)
        for a in sources:
            between |= {(lang, a, b, sum((shares[a][t] - shares[b][t]) ** 2 // (shares[a][t] + shares[b][t]) for t in kept))
                        for b in sources if b != a}
            terms |= {(lang, a, t, (shares[a][t] - q[t]) ** 2 // (shares[a][t] + q[t]))
                      for t in kept if n[lang, a][t] and shares[a][t] > q[t]}
    return between, terms


def texts(seed, n=150):
    rnd = random.Random(seed)
    words = ["Ant", "ANT", "bee", "cöw", "É", "漢字", "x1y", "it's", "zebra"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for _ in range(n):
        source = rnd.choice(["a", "a", "a", "b", "c", None, "ü"])
        rows.append((rnd.choice(["en", "en", "de", None]), source, " ".join(rnd.choice(words[: 9 + 3 * len(source or "")]) for _ in range(rnd.randrange(40)))))
    odd = [("en", "empty", None), ("en", "digits", "12 34"), ("fr", "x", "once"), ("fr", "y", ""), ("it", "alone", "solo " * 3_000), ("", "", "a" * 9_000)]
    return rows + odd


@pytest.mark.parametrize("seed,min_docs,chunk,held", [(1, 10, 1_000_000, 500_000), (2, 3, 4, 5), (3, 1, 1, 1)])
def test_same_as_counting_every_word_of_every_group(spark, monkeypatch, seed, min_docs, chunk, held):
    monkeypatch.setattr(source_divergence, "CHUNK_TERMS", chunk)
    rows = texts(seed)
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(4)

    def run(batches):
        source_divergence.HELD_TERMS, source_divergence.PIECE = held, held  # in the worker
        yield from batches

    found = SourceDivergence(table.mapInArrow(run, SCHEMA), min_docs=min_docs)
    between, terms = expected(rows, min_docs)
    assert {tuple(r) for r in found.between_sources().collect()} == between
    assert {tuple(r) for r in found.overused_terms().collect()} == terms


def test_empty_table(spark):
    found = SourceDivergence(spark.createDataFrame([], SCHEMA))
    assert found.between_sources().count() == found.overused_terms().count() == 0


@pytest.mark.parametrize("few,many", [(0, 5), (5, 0), (1, 1), (3, 5_000), (300, 5_000), (700, 700)])
@pytest.mark.parametrize("block", [1, 7, 1_024])
def test_gallop_finds_shared_values(few, many, block):
    rng = np.random.default_rng(few + many)
    a, b = (np.sort(rng.choice(10_000, n, replace=False)) for n in (few, many))
    in_a, in_b = gallop(a, b, block)
    assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_shares_of_large_counts_are_exact():
    counts = np.array([0, 1, 10**15, 3 * 10**14 + 7])
    total, terms = int(counts.sum()), 123_456
    assert _shares(counts, total, terms).tolist() == [1 + 10**9 * (int(c) + 2) // (total + 2 * terms) for c in counts]
