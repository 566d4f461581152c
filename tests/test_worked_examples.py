"""One day at an invented harbour, worked through by hand with the operators on small tables."""

import datetime as dt
import json

from rivulet.functions.json import json_decode
from rivulet.functions.values import parse_double
from rivulet.operators.aggregates import count_by_value, group_list, mean_by_key, reduce_by_key, word_count
from rivulet.operators.cleaning import drop_rows_with_nulls, impute_mean
from rivulet.operators.graph import connected_groups
from rivulet.operators.messages import decode_pos
from rivulet.sinks.files import write_csv
from rivulet.sources.files import scan_csv_header
from rivulet.sources.topics import stream_json_files
from rivulet.streaming.aggregates import running_sum
from rivulet.streaming.sinks import complete_result_writer, read_complete_result, run_until_caught_up, start


def test_log_book_words(spark):
    log = spark.createDataFrame([("fog at dawn",), ("fog lifts",), ("tug leaves at noon",)], "value string")
    assert {r["word"]: r["count"] for r in word_count(log).collect()} == {
        "fog": 2, "at": 2, "dawn": 1, "lifts": 1, "tug": 1, "leaves": 1, "noon": 1,
    }


def test_cargo_by_pier(spark):
    cargo = spark.createDataFrame([("north", 12), ("south", 31), ("north", 5), ("east", 40), ("south", 2), ("north", 1)], "pier string, tons long")
    assert {r["pier"]: r["tons"] for r in reduce_by_key(cargo, "pier", "tons").collect()} == {"north": 18, "south": 33, "east": 40}
    assert {r["pier"]: r["mean_tons"] for r in mean_by_key(cargo, "pier", "tons").collect()} == {"north": 6.0, "south": 16.5, "east": 40.0}
    assert {r["pier"]: sorted(r["all"]) for r in group_list(cargo, "pier", "tons", "all").collect()}["north"] == [1, 5, 12]
    assert {r["pier"]: r["count"] for r in count_by_value(cargo, "pier").collect()} == {"north": 3, "south": 2, "east": 1}


def test_missing_draughts(spark):
    boats = spark.createDataFrame([("Kestrel", 4, "sail"), ("Osprey", None, "motor"), ("Merlin", 9, None), (None, None, "sail")], "name string, draught int, kind string")
    assert [r["name"] for r in drop_rows_with_nulls(boats).collect()] == ["Kestrel"]
    assert drop_rows_with_nulls(boats, thresh=2).count() == 3
    assert sorted(r["draught"] for r in impute_mean(boats, "draught").collect())[0] == 4


def test_fuel_sold_so_far(spark, scratch):
    schema = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key binary, msg_value binary"
    sales = [("diesel", 75), ("petrol", 20), ("diesel", 5), ("oil", 3), ("petrol", 41)]
    noon = dt.datetime(2025, 6, 2, 12, tzinfo=dt.timezone.utc)
    rows = [("fuel", 0, i, noon, None, bytearray(json.dumps({"product_id": p, "amount": a}).encode())) for i, (p, a) in enumerate(sales)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
    totals = running_sum(decode_pos(stream, keep=[]), "product_id", "amount", "total")
    writer = complete_result_writer(f"{scratch}/out")
    run_until_caught_up(start(totals, f"{scratch}/ck", output_mode="complete", foreach_batch=writer, trigger={"availableNow": True}))
    assert {r["product_id"]: r["total"] for r in read_complete_result(spark, f"{scratch}/out").collect()} == {"diesel": 80, "petrol": 61, "oil": 3}


def test_every_line_of_a_watched_folder_gives_a_row(spark, scratch):
    """Blank lines, white space and broken JSON included (made up for the test)."""
    lines = ['{"berth": "4"}', "", "  ", '{"berth": ', '{"berth": "5"} and more', '{"berth": "6", "x": 1}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/in")
    rows = stream_json_files(spark, f"{scratch}/in", "berth string")
    run_until_caught_up(start(rows, f"{scratch}/ck", output_mode="append", format="parquet", path=f"{scratch}/out", trigger={"processingTime": "1 second"}))
    got = [r["berth"] for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(got, key=str) == ["4", "6", None, None, None, None]


def test_only_whole_json_objects_and_decimal_numbers_are_read(spark):
    texts = spark.createDataFrame([('{"a": 1}', "4.5"), ('{"a": 1} junk', "12d"), ('{"a": 1}, {"a": 2}', "NaN"), (None, "Infinity"), ("[1]", " -3e2 ")], "j string, n string")
    rows = texts.select(json_decode("j", "a int").getField("a").alias("a"), parse_double("n").alias("n")).collect()
    assert [(r["a"], r["n"]) for r in rows] == [(1, 4.5), (None, None), (None, None), (None, None), (None, -300.0)]


def test_line_breaks_survive_a_csv_file(spark, scratch):
    notes = [("Kestrel", "one\ntwo"), ("Osprey", "a\r\nb"), ("Merlin", 'say "ahoy"')]
    write_csv(spark.createDataFrame(notes, "boat string, note string"), f"{scratch}/csv", header=True)
    assert sorted(tuple(r) for r in scan_csv_header(spark, f"{scratch}/csv").collect()) == sorted(notes)


def test_a_boat_moored_to_two_others_joins_their_groups(spark):
    ropes = spark.createDataFrame([(4, 0), (6, 2), (6, 5), (5, 4), (9, 8)], "a long, b long")
    groups = {r["node"]: r["group_id"] for r in connected_groups(ropes, "a", "b").collect()}
    assert groups == {0: 0, 2: 0, 4: 0, 5: 0, 6: 0, 8: 8, 9: 8}
