import datetime as dt

from rivulet.operators.messages import (
    as_message, decode_clickstream, decode_login, decode_pos, duplicate_payloads, field_census, lateness_profile,
    split_valid_pos,
)

UTC = dt.timezone.utc
# Made-up broker records for the test, including deliberately broken payloads.
PAYLOADS = [
    b'{"product_id": "1042", "amount": 300, "create_date": "2025-03-01 07:10:21"}',
    b'{"amount": "300", "product_id": 1042, "create_date": "2025-03-01 07:10:21.5"}',
    b'{"product_id": " 1042 ", "amount": 3000000000, "create_date": "2025-03-01T07:10:21Z"}',
    b'{"product_id": "7", "amount": -20, "create_date": "not-a-date", "store": "S1"}',
    b'{"product_id": null, "amount": 5, "create_date": "2025-03-02 00:00:00"}',
    b'{"product_id": "1042", "amount": 300, "create_da',
    None,
    b'{"product_id": "1042", "amount": 300, "create_date": "2025-03-01 07:10:21"}',
]


def _records(spark):
    ts = dt.datetime(2025, 3, 1, 7, 30, tzinfo=UTC)
    rows = [("pos", 0, i, ts, None, v) for i, v in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key binary, msg_value binary")


def test_decode_pos_field_rules(spark):
    got = [tuple(r) for r in decode_pos(_records(spark), keep=[]).collect()]
    t = dt.datetime(2025, 3, 1, 7, 10, 21)
    assert got[0] == ("1042", 300, t)
    assert got[1] == ("1042", None, None)
    assert got[2] == (" 1042 ", None, None)
    assert got[3] == ("7", -20, None)
    assert got[4][0] is None and got[4][1] == 5
    assert got[5] == (None, None, None)
    assert got[6] == (None, None, None)


def test_validation_and_quarantine(spark):
    valid, bad = split_valid_pos(_records(spark))
    assert sorted(r["kafka_offset"] for r in valid.collect()) == [0, 7]
    reasons = {r["kafka_offset"]: r["reason"] for r in bad.collect()}
    assert reasons[6] == "null value"
    assert reasons[5] == "not a JSON object"
    assert reasons[4] == "missing product_id"
    assert reasons[1] == "amount not a 32-bit integer"
    assert reasons[3] == "create_date not yyyy-MM-dd HH:mm:ss"


def test_field_census(spark):
    got = {r["field"]: (r["records"], r["null_values"]) for r in field_census(_records(spark)).collect()}
    assert got == {"product_id": (6, 1), "amount": (6, 0), "create_date": (6, 0), "store": (1, 0)}


def test_duplicates_report(spark):
    got = duplicate_payloads(_records(spark)).collect()
    assert len(got) == 1 and got[0]["copies"] == 2 and got[0]["payload"].startswith('{"product_id": "1042"')


def test_lateness(spark):
    decoded = decode_pos(_records(spark), keep=["kafka_ts"])
    row = lateness_profile(decoded).collect()[0]
    assert (row["records"], row["timed"], row["late"]) == (8, 3, 2)
    assert row["max_delay_seconds"] == 19 * 60 + 39


def test_clickstream_reshape_message(spark):
    # Made-up clickstream payloads, one truncated.
    rows = [(b'{"city": "  Zh\xc3\x94UPAN ", "domain": "a.test", "event": "view", "session": 1}',),
            (b'{"city": null, "domain": "b.test"}',), (b'{"city": "X"',), (None,)]
    df = spark.createDataFrame(rows, "msg_value binary")
    out = as_message(decode_clickstream(df), ["lower_city", "domain", "behavior"]).collect()
    assert out[0]["key"] is None
    assert [r["value"] for r in out] == ['{"lower_city":"  zhôupan ","domain":"a.test","behavior":"view"}',
                                         '{"domain":"b.test"}', "{}", "{}"]


def test_login_ids_as_text(spark):
    rows = [(b'{"create_date":"2025-03-01 06:49:26","login_id": 1071}',), (b'{"login_id": "1084", "create_date": ""}',)]
    got = [tuple(r) for r in decode_login(spark.createDataFrame(rows, "msg_value binary")).collect()]
    assert got == [("1071", dt.datetime(2025, 3, 1, 6, 49, 26)), ("1084", None)]


def test_validated_job_writes_both_outcomes_in_one_pass(spark, scratch):
    from rivulet.plans.message_jobs import pos_messages_validated_to, read_quarantine

    valid = pos_messages_validated_to(spark, _records(spark), f"{scratch}/records")
    assert sorted(r["kafka_offset"] for r in valid.collect()) == [0, 7]
    bad = {r["kafka_offset"]: (r["reason"], r["raw_value"]) for r in read_quarantine(spark, f"{scratch}/records").collect()}
    assert sorted(bad) == [1, 2, 3, 4, 5, 6]
    assert bad[5] == ("not a JSON object", PAYLOADS[5].decode())
    assert bad[6] == ("null value", None)


def test_reshape_matches_python_json_on_random_payloads(spark):
    import json
    import random

    rnd = random.Random(4)
    # Made-up clickstream payloads with quotes, backslashes, accents, padding and missing fields.
    alphabet = ["a", "Q", " ", '"', "\\", "é", "Ö", "/", "\t", "İ", "ß"]
    payloads, expected = [], []
    for _ in range(300):
        record = {}
        for field in ("city", "domain", "event"):
            roll = rnd.random()
            if roll < 0.15:
                continue
            record[field] = None if roll < 0.25 else "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6)))
        payloads.append((bytearray(json.dumps(record).encode()),))
        out = {"lower_city": record.get("city").lower() if record.get("city") is not None else None,
               "domain": record.get("domain"), "behavior": record.get("event")}
        expected.append(json.dumps({k: v for k, v in out.items() if v is not None}, ensure_ascii=False, separators=(",", ":")))
    df = spark.createDataFrame(payloads, "msg_value binary")
    got = [r["value"] for r in as_message(decode_clickstream(df), ["lower_city", "domain", "behavior"]).collect()]
    assert got == expected


def test_pos_decoding_matches_rules_on_random_payloads(spark):
    import json
    import random
    import re

    rnd = random.Random(8)
    amounts = [0, 300, -25, 2147483647, 2147483648, -2147483649, "300", 12.5, None, "missing"]
    products = ["1042", 1042, " 1042 ", None, "missing", "p-9"]
    dates = ["2025-03-01 07:10:21", "2025-03-01 07:10:21.5", "2025-03-01T07:10:21Z", "", "not-a-date",
             None, "missing", "2025-02-29 00:00:00", "2024-02-29 23:59:59"]
    # Made-up point-of-sale payloads covering every decoding rule, plus broken JSON.
    payloads, expected = [], []
    for _ in range(400):
        record = {}
        for field, choices in (("product_id", products), ("amount", amounts), ("create_date", dates)):
            v = rnd.choice(choices)
            if v != "missing":
                record[field] = v
        text = json.dumps(record)
        if rnd.random() < 0.05:
            text = text[: len(text) // 2]
        payloads.append((bytearray(text.encode()),))
        try:
            obj = json.loads(text)
        except ValueError:
            expected.append((None, None, None))
            continue
        pid = obj.get("product_id")
        pid = None if pid is None else str(pid)
        amt = obj.get("amount")
        amt = amt if isinstance(amt, int) and not isinstance(amt, bool) and -2**31 <= amt < 2**31 else None
        cd = obj.get("create_date")
        when = None
        if isinstance(cd, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", cd):
            try:
                when = dt.datetime.strptime(cd, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                when = None
        expected.append((pid, amt, when))
    df = spark.createDataFrame(payloads, "msg_value binary")
    got = [tuple(r) for r in decode_pos(df, keep=[]).collect()]
    assert got == expected


def test_validating_an_empty_topic_gives_no_rows(spark, scratch):
    from rivulet.plans.message_jobs import pos_messages_validated_to

    schema = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key binary, msg_value binary"
    assert pos_messages_validated_to(spark, spark.createDataFrame([], schema), f"{scratch}/out").collect() == []
