from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rivulet.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.texts import passages, table


def test_groups_match_plain_grouping(spark):
    docs = passages(7) + [(200 + i, "copied text") for i in range(300)] + [(600, "Copied text"), (601, "copied text ")]
    groups = defaultdict(list)
    for i, text in docs:
        groups[text or ""].append(i)
    want = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(table(spark, docs)).collect()}
    assert got == want


def test_texts_are_compared_and_not_their_digests(spark):
    """With a digest that takes only the length, different texts meet; they are never merged."""
    docs = table(spark, [(1, "ab"), (2, "cd"), (3, "e")])
    with pytest.raises(PySparkException, match="share the digest"):
        exact_duplicates(docs, digest=lambda text: F.length(text).cast("string")).collect()


def test_empty_table_and_rows_without_id(spark):
    assert exact_duplicates(table(spark, [])).count() == 0
    rows = exact_duplicates(table(spark, [(None, "a"), (3, "a"), (None, "b"), (4, "c"), (4, "c")])).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["kept"]) for r in rows) == [
        ("3", "3", True), ("4", "4", True), ("4", "4", True), ("None", "3", False), ("None", "None", True),
    ]


def test_one_whole_row_of_each_text_stays(spark):
    docs = [*passages(7), (None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b"), (3, "c"), (3, "d")]
    largest = defaultdict(lambda: -1)
    for i, text in docs:
        largest[text or ""] = max(largest[text or ""], -1 if i is None else i)
    kept = drop_exact_duplicates(table(spark, docs))
    assert kept.schema.names == table(spark, docs).schema.names
    rows = kept.collect()
    assert {(-1 if r["doc_id"] is None else r["doc_id"], r["text"] or "") for r in rows} == {(i, t) for t, i in largest.items()}
    assert len(rows) == len(largest) and {(r["id"], r["shard"], r["bucket"]) for r in rows} == {("x", None, 3)}
    assert {r["text"] for r in drop_exact_duplicates(table(spark, [(1, ""), (2, None)])).collect()} == {None}
    assert drop_exact_duplicates(table(spark, [])).count() == 0
