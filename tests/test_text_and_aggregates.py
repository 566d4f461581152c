from pyspark.sql import functions as F

from rivulet.functions.text import piece_count, strip_chars, strip_whitespace
from rivulet.operators.aggregates import (
    count_by_value, first_by_key, group_count, group_list, mean_by_key, rank_by_count, top_k, word_count,
)

LINES = [
    ("the cat  sat",),
    ("",),
    (" padded ",),
    ("tab\tinside the",),
    ("no break space",),
    ("The the THE.",),
    ("   ",),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "value string")


def test_space_split_keeps_empty_tokens(spark):
    got = {r["word"]: r["count"] for r in word_count(_lines(spark), "value", "space").collect()}
    expected = {}
    for (line,) in LINES:
        for tok in line.split(" "):
            expected[tok] = expected.get(tok, 0) + 1
    assert got == expected
    assert sum(got.values()) == len(LINES) + sum(line.count(" ") for (line,) in LINES)


def test_whitespace_split_matches_python(spark):
    got = {r["word"]: r["count"] for r in word_count(_lines(spark), "value", "whitespace").collect()}
    expected = {}
    for (line,) in LINES:
        for tok in line.split():
            expected[tok] = expected.get(tok, 0) + 1
    assert got == expected
    assert "" not in got


def test_rank_and_top_k_order(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count long")
    assert [r["word"] for r in rank_by_count(counts).collect()] == ["c", "a", "b", "d"]
    top = top_k(counts, 2, [F.col("count").desc(), F.col("word").asc()]).collect()
    assert [(r["rank"], r["word"]) for r in top] == [(1, "c"), (2, "a")]


def test_piece_count(spark):
    rows = _lines(spark).select("value", piece_count("value").alias("n")).collect()
    assert all(r["n"] == len(r["value"].split(" ")) for r in rows)


def test_strip_helpers(spark):
    df = spark.createDataFrame([('""Port, Emberly"',), ("  x \t",)], "s string")
    out = df.select(strip_chars("s", '"').alias("q"), strip_whitespace("s").alias("w")).collect()
    assert out[0]["q"] == "Port, Emberly"
    assert out[1]["w"] == "x"


def test_count_by_value_keeps_null_group(spark):
    df = spark.createDataFrame([("90",), ("90",), (None,), (" 90",)], "grade string")
    got = {r["grade"]: r["count"] for r in count_by_value(df, "grade").collect()}
    assert got == {"90": 2, None: 1, " 90": 1}


def test_mean_by_key_from_sum_and_count(spark):
    df = spark.createDataFrame([(1, 10), (1, None), (1, 20), (2, None)], "k int, price int")
    got = {r["k"]: (r["price_sum"], r["price_count"], r["mean_price"]) for r in mean_by_key(df, "k", "price").collect()}
    assert got == {1: (30, 2, 15.0), 2: (None, 0, None)}


def test_group_list_keeps_duplicates_and_nulls(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 3), ("b", None), ("b", 2), (None, 7)], "k string, v int")
    got = {r["k"]: r["l"] for r in group_list(df, "k", "v", "l").collect()}
    assert got == {"a": [1, 3, 3], "b": [None, 2], None: [7]}


def test_group_count_orders_and_first_by_key(spark):
    df = spark.createDataFrame([("x",), ("y",), ("y",), (None,), (None,)], "c string")
    got = [(r["c"], r["n"]) for r in group_count(df, "c", "n").collect()]
    assert got == [("y", 2), (None, 2), ("x", 1)]
    pairs = spark.createDataFrame([("b", 1), ("1", 3), ("a", 2)], "key string, value long")
    assert first_by_key(pairs, "key").collect()[0]["key"] == "1"


def test_tokenisers_match_python_on_random_lines(spark):
    import random

    rnd = random.Random(11)
    # Made-up lines over an alphabet of letters, punctuation, accents and many kinds of white space.
    alphabet = ["a", "B", "z", ".", ",", "é", "ß", "字", " ", " ", "  ", "\t", " ", " ", "　", "\x0b", "\x1c", "\r"]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(500)]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    space = {r["word"]: r["count"] for r in word_count(df, "value", "space").collect()}
    white = {r["word"]: r["count"] for r in word_count(df, "value", "whitespace").collect()}
    expected_space, expected_white = {}, {}
    for line in lines:
        for tok in line.split(" "):
            expected_space[tok] = expected_space.get(tok, 0) + 1
        for tok in line.split():
            expected_white[tok] = expected_white.get(tok, 0) + 1
    assert space == expected_space
    assert white == expected_white
