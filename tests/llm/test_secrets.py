import hashlib
import random

import pytest

from rivulet.llm.secrets import common_words, find_candidates, fit_secret_model, scan_secrets

SCHEMA = "doc_id long, text string, source string, id string, path string, candidate int"


def line(i):
    """A made-up finding: a hash in the role of a credential or of a checksum, or a place-holder."""
    h = hashlib.sha256(str(i).encode()).hexdigest()
    kinds = [(f"api token = {h[:40]} end", 1), (f'password: "{h[:24]}" set', 1), (f"see commit {h[:40]} for", 0), (f"token = your-secret-token-{i % 10} here", 0)]
    return kinds[i % 4]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(*line(i), f"dir{i % 3}") for i in range(400)] + [("no finding", 1, None), (None, 0, None), ("x" * 30 + "1", None, "dir1")]
    findings = spark.createDataFrame(rows, "text string, is_secret int, path string")
    return fit_secret_model(findings, ["your", "secret", "token"])


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "dir1", "x", "y", 1) for i, t in rows], SCHEMA)


def test_held_out_findings_are_judged_right(spark, model):
    filler = ["lorem", "ipsum", "dolor", "überlängen-wörterbuch-eintrag"]
    rnd = random.Random(2)
    rows = [(i, " ".join([*rnd.choices(filler, k=5), line(i)[0], *rnd.choices(filler, k=5)])) for i in range(1_000, 1_400)]
    got = {r["doc_id"]: r["is_secret"] for r in scan_secrets(docs(spark, rows), model).collect()}
    right = sum(got[i] == bool(line(i)[1]) for i, _ in rows)
    assert len(got) == 400 and right >= 392


def test_places_repeats_and_odd_texts(spark, model):
    secret = line(0)[0]
    rows = [(1, f"{secret} {secret}"), (2, None), (3, ""), (None, secret), (4, "a " * 50_000 + secret)]
    found = scan_secrets(docs(spark, rows), model).collect()
    assert sorted((r["doc_id"] or 0, r["word_at"]) for r in found) == [(0, 3), (1, 3), (1, 8), (4, 50_003)]
    assert scan_secrets(docs(spark, []), model).count() == 0


def test_every_run_of_a_word_is_judged(spark, model):
    """Made-up keys behind long names, and several in JSON without spaces."""
    a, b = (hashlib.sha256(x).hexdigest()[:40] for x in (b"a", b"b"))
    rows = [(1, f'export aws_secret_access_key="{a}"'), (2, f'{{"primary_api_token":"{a}","n":1,"password":"{b}"}}')]
    found = scan_secrets(docs(spark, rows), model).collect()
    assert sorted((r["doc_id"], r["word_at"], r["run_at"], r["candidate"]) for r in found) == [(1, 1, 1, a), (2, 0, 1, a), (2, 0, 2, b)]
    near = find_candidates(docs(spark, rows), "doc_id", "text", None).collect()
    assert sorted(r["before"] for r in near) == ["awssecretaccesskey=", "n:password:", "primaryapitoken:"]


def test_labels_of_one_kind_are_refused(spark):
    with pytest.raises(ValueError, match="both"):
        fit_secret_model(spark.createDataFrame([(line(0)[0], 1, None)], "text string, is_secret int, path string"), [])


def test_common_words(spark):
    assert common_words(docs(spark, [(1, "Some words some WORDS a b"), (2, "some"), (3, None)])) == ["some", "words"]
