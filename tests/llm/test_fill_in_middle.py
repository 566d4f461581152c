import hashlib
import random
import re

import pytest

from rivulet.llm import fill_in_middle as fim
from rivulet.llm.fill_in_middle import fill_in_middle, restore_texts
from tests.llm.texts import passages, table


def expected(i, text, percent=100, spm_percent=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or any(m in text for m in fim.MARKERS) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm_percent:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def line_texts(seed):
    rnd = random.Random(seed)
    odd = [None, "", "\n", "\n\n\n", "no break", "a\n", "\na", "x<P>y\nz", "<", "<S\n>", "é\n漢字\n𝄞", "\r\n\r\n", "long\n" * 5_000]
    return list(enumerate(odd + ["".join(rnd.choice(["ab", "ö", "<", ">", "M>", "\n", "𝄞"]) for _ in range(rnd.randrange(60))) for _ in range(150)]))


@pytest.mark.parametrize("percent,spm_percent,block", [(100, 50, 4_000_000), (60, 0, 7), (100, 100, 1), (0, 50, 64)])
def test_output_and_restored_text(spark, percent, spm_percent, block):
    docs = line_texts(percent) + [(1_000 + i, t) for i, t in passages(1)]

    def run(batches):
        fim.BLOCK = block  # in the worker
        yield from batches

    rows = table(spark, docs)
    rows = rows.mapInArrow(run, rows.schema)
    got = restore_texts(fill_in_middle(rows, percent=percent, spm_percent=spm_percent)).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == {i: expected(i, t, percent, spm_percent) for i, t in docs}
    assert {r["doc_id"]: r["restored"] for r in got} == {i: t or "" for i, t in docs}


def test_empty_table_null_ids_and_other_markers(spark):
    assert restore_texts(fill_in_middle(table(spark, []))).count() == 0
    got = fill_in_middle(table(spark, [(None, "a\nb\n"), (None, "a\nb\n"), (3, "<P>")]), markers=("<<pre>>", "<<suf>>", "<<mid>>"))
    rows = restore_texts(got, markers=("<<pre>>", "<<suf>>", "<<mid>>")).collect()
    assert sorted(r["restored"] for r in rows) == ["<P>", "a\nb\n", "a\nb\n"]
    assert all(r["form"] != "plain" and "<<mid>>" in r["output"] for r in rows)
    with pytest.raises(ValueError):
        fill_in_middle(got, markers=("a", "a", "b"))
