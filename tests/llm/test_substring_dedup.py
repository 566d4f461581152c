import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from rivulet.llm import substring_dedup
from rivulet.llm.substring_dedup import COVER, PERIOD, drop_repeated_passages
from tests.llm.texts import passages, table


def expected(docs, window):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    times = Counter(tuple(w[k : k + window]) for w in split.values() for k in range(len(w) - window + 1))
    out = {}
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - window + 1) if times[tuple(w[k : k + window])] > 1 for j in range(window)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("seed,window,shard_rows", [(1, 35, 2_000), (2, 35, 7), (3, 21, 7), (4, 50, 1)])
def test_cuts_what_a_search_of_all_windows_finds(spark, monkeypatch, seed, window, shard_rows):
    monkeypatch.setattr(substring_dedup, "SHARD_ROWS", shard_rows)
    docs = passages(seed)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in drop_repeated_passages(table(spark, docs), window=window).collect()}
    assert got == expected(docs, window)


def test_cover_reaches_every_pair_of_residues():
    assert all(any((i + s) % PERIOD in COVER and (j + s) % PERIOD in COVER for s in range(PERIOD)) for i in range(PERIOD) for j in range(PERIOD))


def test_empty_table_and_rows_without_id(spark):
    assert drop_repeated_passages(table(spark, [])).count() == 0
    text = " ".join(map(str, range(40)))
    rows = drop_repeated_passages(table(spark, [(None, text), (None, text), (7, "x")])).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in rows) == [("7", 0), ("None", 40), ("None", 40)]


def test_each_step_may_get_its_rows_in_another_order():
    docs = passages(5)
    rows = pa.table({
        "shard": pa.array([0] * len(docs), pa.int64()), "id": pa.array([i for i, _ in docs], pa.int64()),
        "text": pa.array([t for _, t in docs]),
    })

    def shuffled(seed):
        return rows.take(np.random.default_rng(seed).permutation(len(docs)))

    def repeated(keys):
        """What the only shard gets back: the hashes that it has more than once itself."""
        return keys.filter(pc.greater(keys["times"], 1))

    anchors = substring_dedup._anchors(shuffled(1), 35)
    windows = substring_dedup._windows(shuffled(2), repeated(anchors), 35)
    cut = substring_dedup._cut(shuffled(3), repeated(windows), 35).to_pylist()
    assert {r["id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in cut} == expected(docs, 35)


def test_shards_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 2_000)
    docs = passages(6)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in drop_repeated_passages(table(spark, docs)).collect()}
    assert got == expected(docs, 35)
