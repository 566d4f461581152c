import random

import numpy as np
import xxhash

from rivulet.llm.simhash import anchors, fingerprint_links, near_duplicates
from tests.llm.texts import passages, table


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected(docs, max_bits=2):
    prints = {i: plain_fingerprint(t) for i, t in docs}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= max_bits)
    return {i: (prints[i], group[i]) for i in prints}


def test_groups_match_comparison_of_all_pairs(spark):
    rnd = random.Random(5)
    docs = passages(5, n_docs=40)
    # Long texts that differ in a word or two have fingerprints a few bits apart.
    base = [str(rnd.randrange(500)) for _ in range(600)]
    for i in range(40):
        base[rnd.randrange(600)] = f"edit{i}"
        docs.append((1000 - i, " ".join(base)))
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in near_duplicates(table(spark, docs)).collect()}
    want = expected(docs)
    assert got == want
    assert len({g for _, g in want.values()}) < len(docs)


def test_neighbours_share_an_anchor():
    rnd = np.random.default_rng(3)
    prints = rnd.integers(0, 2**64, 500, dtype=np.uint64)
    home = anchors(prints, 0)
    assert home[0].tolist() == list(range(500))
    for _ in range(20):
        other = prints.copy()
        for _ in range(2):
            other ^= np.uint64(1) << rnd.integers(0, 64, 500, dtype=np.uint64)
        reached = set(zip(*(x.tolist() for x in anchors(other, 2))))
        assert all(pair in reached for pair in zip(*(x.tolist() for x in home)))


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    rows = near_duplicates(table(spark, [(None, "a"), (3, "a"), (None, "b c")])).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in rows) == [("3", "3"), ("None", "3"), ("None", "None")]


def test_replicas_are_never_broadcast(spark, capsys):
    links = fingerprint_links(spark.createDataFrame([(0,), (3,), (7,), (31,)], "fingerprint long"))
    assert {tuple(r) for r in links.collect()} == {(0, 3), (3, 7), (7, 31)}
    links.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
