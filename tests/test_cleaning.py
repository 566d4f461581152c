import pytest
from pyspark.sql import functions as F

from rivulet.functions.values import celsius_to_fahrenheit, parse_double, parse_int, thousands
from rivulet.operators.cleaning import (
    drop_header_copies, drop_rows_with_nulls, fill_nulls, fill_number_nulls, fill_text_nulls, filter_missing_marker,
    filter_range, impute_mean,
)

SCHEMA = "id int, occupation string, salary int"
ROWS = [(1, "a", 100), (2, None, None), (3, "", 5), (4, None, 6), (None, None, None)]


def test_dropna_variants(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert drop_rows_with_nulls(df).count() == 2
    assert drop_rows_with_nulls(df, thresh=2).count() == 3
    assert drop_rows_with_nulls(df, subset=["salary"]).count() == 3


def test_fill_by_type_and_subset(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    text = fill_text_nulls(df, "fill").collect()
    assert [r["occupation"] for r in text] == ["a", "fill", "", "fill", "fill"]
    assert text[1]["salary"] is None
    nums = fill_number_nulls(df, 0)
    assert dict(nums.dtypes) == dict(df.dtypes)
    assert [r["salary"] for r in nums.collect()] == [100, 0, 5, 6, 0]
    only = fill_nulls(df, "NA", ["occupation"]).collect()
    assert only[4]["id"] is None and only[4]["occupation"] == "NA"


def test_impute_mean_truncates_and_keeps_type(spark):
    df = spark.createDataFrame([(1, 2), (2, 3), (3, 3), (4, None)], "id int, salary int")
    out = impute_mean(df, "salary")
    assert dict(out.dtypes)["salary"] == "int"
    assert [r["salary"] for r in out.orderBy("id").collect()] == [2, 3, 3, 2]
    wide = impute_mean(df, "salary", widen=True)
    assert wide.orderBy("id").collect()[3]["salary"] == pytest.approx(8 / 3)


def test_impute_mean_all_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, salary int")
    assert [r["salary"] for r in impute_mean(df, "salary").collect()] == [None, None]


def test_filters(spark):
    df = spark.createDataFrame([(70000,), (100000,), (69999,), (None,)], "c long")
    assert sorted(r["c"] for r in filter_range(df, "c", 70000, 100000).collect()) == [70000, 100000]
    t = spark.createDataFrame([("41.3",), ("NA",), ("NA ",), (None,), ("xNAy",)], "t string")
    assert [r["t"] for r in filter_missing_marker(t, "t").collect()] == ["41.3"]
    h = spark.createDataFrame([("station",), ("S1",), (None,)], "s string")
    assert drop_header_copies(h, "s", "station").count() == 2


def test_value_parsers(spark):
    df = spark.createDataFrame([(" 42 ",), ("-7",), ("4.5",), ("NA",), ("",), (None,), ("99999999999",), ("+3",)], "t string")
    got = [r["i"] for r in df.select(parse_int("t").alias("i")).collect()]
    assert got == [42, -7, None, None, None, None, None, 3]
    d = spark.createDataFrame([(" 41.3",), ("",), ("NA",)], "t string").select(parse_double("t").alias("d")).collect()
    assert [r["d"] for r in d] == [41.3, None, None]


def test_fahrenheit_and_number_format(spark):
    df = spark.createDataFrame([(100.0, 1234567.125), (-40.0, 2.675)], "c double, x double")
    out = df.select(celsius_to_fahrenheit("c").alias("f"), thousands("x", 2).alias("t")).collect()
    assert [r["f"] for r in out] == [212.0, -40.0]
    assert [r["t"] for r in out] == ["1,234,567.12", "2.67"]


def test_parse_int_matches_rule_on_random_text(spark):
    import random
    import re

    rnd = random.Random(5)
    # Made-up age texts: digits, signs, spaces, fractions, letters and out-of-range values.
    parts = ["", " ", "\t", "+", "-", "0", "7", "42", "2147483647", "2147483648", "-2147483648", ".", "5", "NA", "x"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 4))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(parse_int("t").alias("v")).collect()]

    def rule(t):
        if t is None:
            return None
        s = t.strip()
        if not re.fullmatch(r"[+-]?[0-9]+", s):
            return None
        v = int(s)
        return v if -2**31 <= v < 2**31 else None

    assert got == [rule(t) for t in texts]
