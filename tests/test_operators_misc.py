import datetime as dt

from pyspark.sql import functions as F

from rivulet.functions.udf import python_column
from rivulet.functions.values import add_duration, date_parts, parse_event_time, seconds_between
from rivulet.operators.pairs import map_entries_rows, pair_keys, pair_map_values, pair_values
from rivulet.operators.sql import sql_over_views
from rivulet.sources.topics import kafka_batch_options, kafka_stream_options
from rivulet.streaming.sinks import console_sink_options, rows_dropped_by_watermark


def test_pairs_and_map_entries(spark):
    depths = spark.createDataFrame([("lagoon", 7), ("trench", 6100), ("reef", 18), ("lagoon", 9)], "site string, metres long").coalesce(1)
    assert sorted(r[0] for r in pair_keys(depths, "site").collect()) == ["lagoon", "lagoon", "reef", "trench"]
    assert sorted(r[0] for r in pair_values(depths, "metres").collect()) == [7, 9, 18, 6100]
    assert sorted(r["metres"] for r in pair_map_values(depths, "metres", F.col("metres") * 100).collect()) == [700, 900, 1800, 610000]
    tags = spark.createDataFrame([(11, {"hull": "steel", "masts": "3"}), (12, {}), (13, None)], "boat long, m map<string,string>")
    got = sorted((r["boat"], r["key"], r["value"]) for r in map_entries_rows(tags, "m", ["boat"]).collect())
    assert got == [(11, "hull", "steel"), (11, "masts", "3")]


def test_python_column_udf(spark):
    codes = {"1100": "engineer"}
    df = spark.createDataFrame([("1100",), ("9",)], "code string")
    got = [r["name"] for r in df.select(python_column(lambda c: codes.get(c, "unknown"), "code").alias("name")).collect()]
    assert got == ["engineer", "unknown"]


def test_time_helpers(spark):
    df = spark.createDataFrame([("2025-03-01 00:04:59",), ("2025-03-01 00:05:00.5",)], "s string")
    out = df.select(parse_event_time("s").alias("t")).select(
        "t", add_duration("t", minutes=5).alias("t5"), *[c.alias(n) for n, c in date_parts("t").items()]
    ).collect()
    assert out[0]["t5"] == dt.datetime(2025, 3, 1, 0, 9, 59) and out[0]["day_of_year"] == 60
    assert out[1]["t"] is None and out[1]["year"] is None
    later = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0, 1, 500000), dt.datetime(2025, 1, 1))], "a timestamp, b timestamp")
    assert later.select(seconds_between("a", "b").alias("s")).collect()[0]["s"] == 1
    assert later.select(seconds_between("b", "a").alias("s")).collect()[0]["s"] == -2


def test_sql_over_views_comma_join(spark):
    a = spark.createDataFrame([("1", "x"), ("2", None)], "k string, v string")
    b = spark.createDataFrame([("1", "name")], "k string, n string")
    out = sql_over_views(spark, "SELECT a.k, b.n FROM left_rows a, right_rows b WHERE a.k == b.k", {"left_rows": a, "right_rows": b})
    assert [tuple(r) for r in out.collect()] == [("1", "name")]


def test_connector_options():
    batch = kafka_batch_options("raw", **{"kafka.bootstrap.servers": "broker:9092"})
    assert batch == {"subscribe": "raw", "startingOffsets": "earliest", "endingOffsets": "latest",
                     "kafka.bootstrap.servers": "broker:9092"}
    live = kafka_stream_options("pos", startingOffsets="earliest")
    assert live["startingOffsets"] == "earliest" and live["failOnDataLoss"] == "false"
    assert console_sink_options()["format"] == "console"


def test_rows_dropped_by_watermark_counts_late_rows(spark, scratch):
    from rivulet.streaming.aggregates import windowed
    from rivulet.streaming.sinks import run_until_caught_up, start

    schema = "ts timestamp, v long"
    for rows in ([(dt.datetime(2025, 3, 1, 0, 1), 1)], [(dt.datetime(2025, 3, 1, 1, 0), 1)], [(dt.datetime(2025, 3, 1, 1, 1), 1)],
                 [(dt.datetime(2025, 3, 1, 0, 2), 1)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    agg = windowed(stream, "ts", "5 minutes", [F.sum("v").alias("n")], watermark="10 minutes")
    q = start(agg, f"{scratch}/ck", output_mode="append", format="parquet", path=f"{scratch}/out", trigger={"availableNow": True})
    run_until_caught_up(q)
    assert rows_dropped_by_watermark(q) == 1


def test_line_stream_and_keyed_table_reads(spark, scratch):
    from rivulet.operators.aggregates import word_count
    from rivulet.sources.topics import scan_keyed_table, stream_lines
    from rivulet.streaming.sinks import complete_result_writer, read_complete_result, run_until_caught_up, start

    spark.createDataFrame([("a b",), ("b",)], "value string").write.text(f"{scratch}/lines")
    lines = stream_lines(spark, f"{scratch}/lines")
    q = start(word_count(lines), f"{scratch}/ck", output_mode="complete",
              foreach_batch=complete_result_writer(f"{scratch}/out"), trigger={"availableNow": True})
    run_until_caught_up(q)
    assert {r["word"]: r["count"] for r in read_complete_result(spark, f"{scratch}/out").collect()} == {"a": 1, "b": 2}
    spark.createDataFrame([("100", "ann")], "login_id string, user_name string").write.parquet(f"{scratch}/store")
    assert [tuple(r) for r in scan_keyed_table(spark, f"{scratch}/store").collect()] == [("100", "ann")]


def test_projection_helpers(spark):
    from rivulet.operators.aggregates import global_mean, group_mean, group_sum, min_by_key, sort_by_key
    from rivulet.operators.cleaning import derive, filter_equals_text, flatten_struct, project, rename

    df = spark.createDataFrame([("1", 2, ("x", 3)), ("a", 4, ("y", None)), ("1", 6, None)], "id string, n int, s struct<t:string,u:int>")
    assert project(df, "id", exprs=["n * 2 AS twice"]).columns == ["id", "twice"]
    assert [r["m"] for r in derive(df, {"m": F.col("n") + 1}).collect()] == [3, 5, 7]
    assert rename(df, {"n": "amount"}).columns == ["id", "amount", "s"]
    flat = flatten_struct(df, "s", keep=["id"])
    assert flat.columns == ["id", "t", "u"] and flat.collect()[2]["t"] is None
    assert flatten_struct(df, "s", fields=["u"]).columns == ["u"]
    assert filter_equals_text(df, "id", 1).count() == 2
    assert [r["id"] for r in sort_by_key(df, "id").collect()][-1] == "a"
    assert {r["id"]: r["total"] for r in group_sum(df, "id", "n", "total").collect()} == {"1": 8, "a": 4}
    assert {r["id"]: r["avg"] for r in group_mean(df, "id", "n", "avg").collect()} == {"1": 4.0, "a": 4.0}
    assert {r["id"]: r["low"] for r in min_by_key(df, "id", F.col("n"), "low").collect()} == {"1": 2, "a": 4}
    row = global_mean(df, "n", "mean", "values").collect()[0]
    assert (row["mean"], row["values"]) == (4.0, 3)


def test_event_time_is_utc_whatever_the_session_zone(spark):
    from rivulet.functions.values import parse_event_time

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09 02:30:00",), ("2025-03-01 07:10:21",)], "s string")
        micros = [r["m"] for r in df.select(F.unix_micros(parse_event_time("s")).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = [int(dt.datetime(2025, 3, 9, 2, 30, tzinfo=dt.timezone.utc).timestamp() * 1e6),
                int(dt.datetime(2025, 3, 1, 7, 10, 21, tzinfo=dt.timezone.utc).timestamp() * 1e6)]
    assert micros == expected


def test_console_sink_runs(spark, scratch):
    from rivulet.streaming.sinks import run_until_caught_up, start

    spark.createDataFrame([("a",)], "value string").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("value string").parquet(f"{scratch}/in")
    q = start(stream, f"{scratch}/ck", output_mode="append", trigger={"availableNow": True}, **console_sink_options())
    run_until_caught_up(q)
    assert q.lastProgress["numInputRows"] == 1


def test_bounded_topic_jobs_read_kafka_through_the_connector(spark, monkeypatch, sf001):
    """With KafkaTopics a bounded job reads earliest..latest offsets of the mapped topic; the
    connector is replaced here by the record table itself."""
    import rivulet.sources.topics as topics
    from rivulet.plans.message_jobs import pos_payload_field_census
    from rivulet.sources.tables import read_table

    calls = []

    def fake_scan_topic(spark_, topic, format="parquet", **options):
        calls.append((topic, format, options))
        return read_table(spark_, sf001, "pos_msgs")

    monkeypatch.setattr(topics, "scan_topic", fake_scan_topic)
    source = topics.KafkaTopics(options={"kafka.bootstrap.servers": "broker:9092"})
    via_kafka = sorted(tuple(r) for r in pos_payload_field_census(spark, source).collect())
    assert calls == [("pos", "kafka", {"kafka.bootstrap.servers": "broker:9092"})]
    assert via_kafka == sorted(tuple(r) for r in pos_payload_field_census(spark, sf001).collect())
