import os

import pytest

from rivulet.sinks.files import publish, write_csv, write_single_csv, write_snapshot, write_text
from rivulet.sources.files import parse_delimited, profile_csv, read_csv_typed, scan_csv_header, scan_csv_schema, scan_text
from rivulet.sources.topics import scan_topic


def test_text_round_trip_keeps_bytes(spark, scratch):
    lines = ["plain", "", "  padded  ", "tab\there", "café  nbsp", "carriage\rreturn"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    write_text(df, f"{scratch}/t")
    assert sorted(r["value"] for r in scan_text(spark, f"{scratch}/t").collect()) == sorted(lines)


def test_csv_round_trip_null_empty_commas_quotes(spark, scratch):
    # Made-up rows with awkward values.
    rows = [("1", "Last, First", "", None, 7), ("2", 'say "hi"', " lead", "trail ", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, n int")
    write_csv(df, f"{scratch}/c", header=True)
    back = scan_csv_header(spark, f"{scratch}/c")
    assert back.dtypes == [(c, "string") for c in df.columns]
    assert sorted(tuple(r) for r in back.collect()) == [("1", "Last, First", "", None, "7"), ("2", 'say "hi"', " lead", "trail ", None)]
    with pytest.raises(Exception):
        write_csv(df, f"{scratch}/c", header=True)
    typed = read_csv_typed(spark, f"{scratch}/c", "a string, b string, c string, d string, n int", header=True)
    assert sorted(tuple(r) for r in typed.collect()) == sorted(rows)


def test_single_csv_file(spark, scratch):
    df = spark.range(100).selectExpr("cast(id as string) as hero", "'A,B' as connection").repartition(4)
    write_single_csv(df, f"{scratch}/one")
    parts = [f for f in os.listdir(f"{scratch}/one") if f.startswith("part-")]
    assert len(parts) == 1
    assert scan_csv_header(spark, f"{scratch}/one").count() == 100


def test_declared_schema_flags_malformed_and_strict_fails(spark, scratch):
    # Made-up readings: a ragged line, a bad integer, a header copy and a quoted city.
    text = 'S1,Quillon,2024-01-01,5,41.3\nS2,"Port, Emberly",2024-01-01,6, 42.7\nS3,Port, Emberly,2024-01-01,7,44\n' \
           'station,city,observed_date,,temp_f\nS4,Lirren,2024-01-01,x,NA \nS5,Lirren\n'
    os.makedirs(f"{scratch}/w")
    with open(f"{scratch}/w/part.csv", "w") as f:
        f.write(text)
    schema = "station string, city string, observed_date string, temp_c int, temp_f string"
    rows = {r["station"]: r for r in scan_csv_schema(spark, f"{scratch}/w", schema).collect()}
    assert rows["S2"]["city"] == "Port, Emberly" and rows["S2"]["temp_f"] == " 42.7" and not rows["S2"]["malformed"]
    assert rows["S3"]["malformed"] and rows["S3"]["temp_c"] is None
    assert rows["S4"]["malformed"] and rows["S4"]["temp_f"] == "NA "
    assert rows["S5"]["malformed"] and rows["S5"]["observed_date"] is None
    assert not rows["station"]["malformed"]
    flags_only = scan_csv_schema(spark, f"{scratch}/w", schema).select("station", "malformed").collect()
    assert sorted((r["station"], r["malformed"]) for r in flags_only) == sorted((k, v["malformed"]) for k, v in rows.items())
    with pytest.raises(Exception, match="malformed CSV line"):
        scan_csv_schema(spark, f"{scratch}/w", schema, strict=True).collect()
    with pytest.raises(Exception, match="malformed CSV line"):
        scan_csv_schema(spark, f"{scratch}/w", schema, strict=True).count()
    os.makedirs(f"{scratch}/clean")
    with open(f"{scratch}/clean/part.csv", "w") as f:
        f.write('S1,Quillon,2024-01-01,5,41.3\nS2,"Port, Emberly",,6,\n')
    assert scan_csv_schema(spark, f"{scratch}/clean", schema, strict=True).count() == 2


def test_pipe_lines_lenient_and_strict(spark):
    lines = spark.createDataFrame([("ann|Dastia|a@x.test|70000",), ("|||",), ("bob|X|b@x.test|12.5",), ("short|line",)], "value string")
    fields = [("name", "string"), ("country", "string"), ("email", "string"), ("compensation", "bigint")]
    got = [tuple(r) for r in parse_delimited(lines, "|", fields).collect()]
    assert got == [("ann", "Dastia", "a@x.test", 70000), (None, None, None, None), ("bob", "X", "b@x.test", None), ("short", "line", None, None)]
    with pytest.raises(Exception, match="fewer than 4 fields"):
        parse_delimited(lines, "|", fields, strict=True).collect()


def test_snapshot_never_overwrites_and_topic_files(spark, scratch):
    df = spark.createDataFrame([("1", "a")], "login_id string, user_name string")
    path = write_snapshot(df, f"{scratch}/snaps", "2025-03-01")
    assert spark.read.parquet(path).count() == 1
    with pytest.raises(Exception):
        write_snapshot(df, f"{scratch}/snaps", "2025-03-01")
    publish(df.selectExpr("cast(null as binary) as key", "user_name as value"), "transformed", root=f"{scratch}/topics")
    assert scan_topic(spark, f"{scratch}/topics/transformed").count() == 1


def test_inferred_csv_types(spark, scratch):
    from rivulet.sources.files import scan_csv_infer, table_from_rows

    # Made-up dated numbers, as in a header CSV export.
    rows = table_from_rows(spark, [("2021-12-18", 1200), ("2022-01-02", 15)], "date string, number int")
    write_csv(rows, f"{scratch}/d", header=True)
    df = scan_csv_infer(spark, f"{scratch}/d")
    assert dict(df.dtypes) == {"date": "date", "number": "int"}
    assert sorted(r["number"] for r in df.collect()) == [15, 1200]


def test_csv_round_trip_on_random_text(spark, scratch):
    import random

    rnd = random.Random(9)
    # Made-up values mixing quotes, commas, spaces, backslashes and accents; some empty, some NULL.
    alphabet = ["a", "Z", ",", '"', " ", "\\", "é", "'", ";", "|", "\t"]
    def value():
        roll = rnd.random()
        if roll < 0.1:
            return None
        if roll < 0.2:
            return ""
        return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 8)))
    rows = [(str(i), value(), value()) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    write_csv(df, f"{scratch}/r", header=True)
    back = sorted(tuple(r) for r in scan_csv_header(spark, f"{scratch}/r").collect())
    assert back == sorted(rows)


def test_csv_profile(spark, scratch):
    # Made-up rows: the same number written in three ways, a number with a suffix, gaps and a line break.
    rows = [("7", "1.5", "a\nb", 3), ("07", "12d", "", None), (" 7", None, None, 3), ("7", "2", "a\nb", 4)]
    write_csv(spark.createDataFrame(rows, "a string, b string, c string, n int"), f"{scratch}/c", header=True)
    got = {r["column_name"]: tuple(r)[1:] for r in profile_csv(spark, f"{scratch}/c").collect()}
    assert got["b"] == (2, "string", 3, 1, 3)
    assert got["c"] == (3, "string", 2, 2, 1)
    assert got["n"] == (4, "int", 3, 1, 2)
    assert got["a"][0] == 1 and got["a"][2:] == (4, 0, 3)
