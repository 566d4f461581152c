"""Decoding and checking broker records (``msg_key``/``msg_value`` bytes plus broker position).

The same functions serve a bounded topic read and a stream: they are projections and filters
only, except the report operators at the end, which aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json import json_decode, json_encode, json_fields, payload_text
from rivulet.functions.values import micros_between, parse_event_time, utc_date

# Payload schemas of the topics, as declared by their producers.
POS_SCHEMA = "product_id string, amount int, create_date string"
CLICKSTREAM_SCHEMA = "city string, domain string, event string"
LOGIN_SCHEMA = "create_date string, login_id string"
IMPRESSION_SCHEMA = "placement_id string, uuid string, create_date string, campaign string"
CLICK_SCHEMA = "placement_id string, uuid string, create_date string"

BROKER_COLUMNS = ["kafka_partition", "kafka_offset"]


def _decoded(df: DataFrame, schema: str, keep: list[str]) -> DataFrame:
    """Parse each payload exactly once into a struct column ``__j``.

    Field reads and filters on a plain ``from_json`` column are rewritten by the optimizer into one
    parse per field and per filter. Emitting the struct through ``inline`` (a one-element generator)
    keeps the parse in one place: filters on the decoded fields stay above it.
    """
    parsed = F.array(F.struct(json_decode("msg_value", schema).alias("__j")))
    return df.select(*keep, F.inline(parsed))


def decode_pos(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Point-of-sale records to (product_id text, amount int, create_date timestamp).

    A JSON number in product_id keeps its digits; amount is NULL when quoted, fractional, null,
    missing or beyond 32 bits; create_date must be exactly 'yyyy-MM-dd HH:mm:ss'.
    """
    keep = BROKER_COLUMNS if keep is None else keep
    return _decoded(df, POS_SCHEMA, keep).select(
        *keep,
        F.col("__j.product_id").alias("product_id"),
        F.col("__j.amount").alias("amount"),
        parse_event_time(F.col("__j.create_date")).alias("create_date"),
    )


def _pos_fields_ok() -> Column:
    return F.col("product_id").isNotNull() & F.col("amount").isNotNull() & F.col("create_date").isNotNull()


def pos_problems(df: DataFrame) -> DataFrame:
    """Add ``reason``: why a decoded point-of-sale record is unusable, NULL when it is valid.

    Valid records are recognised first, so only invalid ones are parsed again to tell a payload
    that is not a JSON object from one with a missing or badly typed field.
    """
    reason = (
        F.when(_pos_fields_ok(), F.lit(None).cast("string"))
        .when(F.col("msg_value").isNull(), F.lit("null value"))
        .when(json_fields("msg_value").isNull(), F.lit("not a JSON object"))
        .when(F.col("product_id").isNull(), F.lit("missing product_id"))
        .when(F.col("amount").isNull(), F.lit("amount not a 32-bit integer"))
        .otherwise(F.lit("create_date not yyyy-MM-dd HH:mm:ss"))
    )
    return df.withColumn("reason", reason)


def checked_pos(raw: DataFrame) -> DataFrame:
    """Every point-of-sale record decoded, with ``reason`` (NULL when valid) and, for invalid
    records only, the raw payload text."""
    decoded = pos_problems(decode_pos(raw, keep=[*BROKER_COLUMNS, "kafka_ts", "msg_value"]))
    raw_text = F.when(F.col("reason").isNotNull(), payload_text("msg_value"))
    return decoded.select(
        *BROKER_COLUMNS, "kafka_ts", "product_id", "amount", "create_date", raw_text.alias("raw_value"), "reason"
    )


def split_valid_pos(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantine rows with raw value and reason) from point-of-sale records."""
    checked = checked_pos(raw)
    valid = checked.where(F.col("reason").isNull()).select(*BROKER_COLUMNS, "product_id", "amount", "create_date")
    quarantine = checked.where(F.col("reason").isNotNull()).select(*BROKER_COLUMNS, "kafka_ts", "raw_value", "reason")
    return valid, quarantine


def valid_pos(raw: DataFrame) -> DataFrame:
    """Only the records whose product_id, amount and create_date all decode."""
    return decode_pos(raw).where(_pos_fields_ok())


def decode_clickstream(df: DataFrame) -> DataFrame:
    """Clickstream records to (lower_city, domain, behavior); lower-casing keeps padding and accents."""
    return _decoded(df, CLICKSTREAM_SCHEMA, []).select(
        F.lower(F.col("__j.city")).alias("lower_city"),
        F.col("__j.domain").alias("domain"),
        F.col("__j.event").alias("behavior"),
    )


def as_message(df: DataFrame, fields: list[str], key: str | None = None) -> DataFrame:
    """Rows to broker messages: ``key`` (NULL binary unless a key column is named) and ``value``,
    compact JSON of ``fields`` in order with NULL fields left out."""
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), json_encode(*fields).alias("value"))


def decode_login(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Login records to (login_id text, create_date timestamp); a JSON number id keeps its digits."""
    keep = keep or []
    return _decoded(df, LOGIN_SCHEMA, keep).select(
        *keep, F.col("__j.login_id").alias("login_id"), parse_event_time(F.col("__j.create_date")).alias("create_date")
    )


def decode_impressions(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return _decoded(df.where(F.col("topic") == "impression"), IMPRESSION_SCHEMA, keep).select(
        *keep, F.col("__j.placement_id").alias("placement_id"), F.col("__j.uuid").alias("uuid"),
        parse_event_time(F.col("__j.create_date")).alias("create_date"), F.col("__j.campaign").alias("campaign"),
    )


def decode_clicks(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return _decoded(df.where(F.col("topic") == "click"), CLICK_SCHEMA, keep).select(
        *keep, F.col("__j.placement_id").alias("placement_id"), F.col("__j.uuid").alias("uuid"),
        parse_event_time(F.col("__j.create_date")).alias("create_date"),
    )


def field_census(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Per top-level field name of JSON-object payloads: records holding it and how many hold null.

    Each record contributes each distinct field once; the aggregation is partial per task.
    """
    m = json_fields(value_col)
    per_field = df.select(m.alias("m")).where(F.col("m").isNotNull()).select(
        "m", F.explode(F.array_distinct(F.map_keys("m"))).alias("field")
    )
    is_null = F.try_element_at(F.col("m"), F.col("field")).isNull()
    return per_field.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(is_null, F.lit(1))).alias("null_values")
    )


def payload_entries(df: DataFrame, keep: list[str] | None = None, value_col: str = "msg_value") -> DataFrame:
    """One row per top-level field of each JSON-object payload: ``field`` and ``value`` as text
    (a number keeps its digits, a nested value its JSON text, JSON null is NULL). Payloads that
    are not JSON objects give no rows."""
    keep = keep or []
    fields = df.select(*keep, json_fields(value_col).alias("__m"))
    return fields.select(*keep, F.explode("__m").alias("field", "value"))


def duplicate_payloads(df: DataFrame) -> DataFrame:
    """Per topic, payloads that arrive more than once, byte for byte, with copies and first arrival.

    Most payloads occur once, so shuffling every payload to compare them would move the whole
    topic. Records are first grouped by (topic, 64-bit hash of the payload), which shuffles a few
    bytes per distinct hash; only records whose hash repeats are then grouped by their exact bytes,
    so a hash collision can add a candidate but never merge two different payloads.
    """
    present = df.where(F.col("msg_value").isNotNull()).withColumn("__h", F.xxhash64("msg_value"))
    repeated = (
        present.groupBy("topic", "__h").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= 2).select("topic", "__h")
    )
    candidates = present.join(repeated, ["topic", "__h"], "left_semi")
    return (
        candidates.groupBy("topic", "msg_value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("kafka_ts").alias("first_seen"))
        .where(F.col("copies") >= 2)
        .select("topic", payload_text("msg_value").alias("payload"), "copies", "first_seen")
    )


def lateness_profile(decoded: DataFrame, late_after_minutes: int = 10) -> DataFrame:
    """Per arrival day (UTC date of the broker time): records, records with an event time, records
    later than the bound, and the largest delay in whole seconds."""
    delay = micros_between("kafka_ts", "create_date")
    return decoded.groupBy(utc_date("kafka_ts").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("create_date").alias("timed"),
        F.count(F.when(delay > F.lit(late_after_minutes * 60_000_000), F.lit(1))).alias("late"),
        F.max(F.floor(delay / F.lit(1_000_000)).cast("bigint")).alias("max_delay_seconds"),
    )
