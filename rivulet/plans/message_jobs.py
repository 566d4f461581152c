"""Bounded reads of the message topics: validation, reports and reshaping."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.asof import asof_join
from rivulet.operators.messages import (
    as_message, checked_pos, decode_clicks, decode_clickstream, decode_impressions, decode_login, decode_pos,
    duplicate_payloads,
    field_census, lateness_profile, payload_entries, valid_pos,
)
from rivulet.operators.joins import semi_join_within
from rivulet.operators.lateness import late_rows_per_window
from rivulet.functions.values import utc_date, utc_hour_start
from rivulet.session import work_dir
from rivulet.sinks.files import write_snapshot
from rivulet.sources.tables import read_table, table_path
from rivulet.sources.topics import record_table, scan_keyed_table
from rivulet.streaming.aggregates import windowed
from rivulet.streaming.joins import enrich_from_table

MESSAGE_TABLES = ["pos_msgs", "raw_msgs", "login_msgs", "ad_msgs"]

# DuckDB pieces shared by the oracle queries: the point-of-sale payload decoded like the jobs do.
POS_DECODED_SQL = """
SELECT kafka_partition, kafka_offset, kafka_ts, v,
  json_extract_string(v, '$.product_id') AS product_id,
  CASE WHEN json_type(v, '$.amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.amount') AS INTEGER) END AS amount,
  try_strptime(json_extract_string(v, '$.create_date'), '%Y-%m-%d %H:%M:%S') AS create_date
FROM (SELECT kafka_partition, kafka_offset, kafka_ts,
             CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS v
      FROM (SELECT *, decode(msg_value) AS t FROM pos_msgs))
"""
POS_VALID_SQL = f"SELECT * FROM ({POS_DECODED_SQL}) WHERE product_id IS NOT NULL AND amount IS NOT NULL AND create_date IS NOT NULL"


def pos_messages_validated_to(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Typed point-of-sale rows in ``<target>/outcome=valid``; invalid records with their raw value
    and reason in ``<target>/outcome=quarantine``. One pass decodes and writes both."""
    checked = checked_pos(raw).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    checked.write.mode("errorifexists").partitionBy("outcome").parquet(target)
    valid = spark.read.schema(checked.schema).parquet(target).where(F.col("outcome") == "valid")
    return valid.select("kafka_partition", "kafka_offset", "product_id", "amount", "create_date")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined records written by :func:`pos_messages_validated_to`."""
    bad = spark.read.parquet(target).where(F.col("outcome") == "quarantine")
    return bad.select("kafka_partition", "kafka_offset", "kafka_ts", "raw_value", "reason")


def pos_messages_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded read of the point-of-sale topic into typed rows, with a quarantine for the rest."""
    raw = record_table(spark, base_dir, "pos_msgs")
    return pos_messages_validated_to(spark, raw, f"{work_dir(spark, 'pos_messages_validated')}/records")


POS_MESSAGES_VALIDATED_SQL = f"SELECT kafka_partition, kafka_offset, product_id, amount, create_date FROM ({POS_VALID_SQL})"


def pos_payload_field_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and JSON-null counts per top-level field of point-of-sale payloads."""
    return field_census(record_table(spark, base_dir, "pos_msgs").select("msg_value"))


POS_PAYLOAD_FIELD_CENSUS_SQL = """
SELECT k AS field, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE json_type(v, '$."' || k || '"') = 'NULL')::BIGINT AS null_values
FROM (SELECT v, unnest(list_distinct(json_keys(v))) AS k FROM
      (SELECT decode(msg_value) AS v FROM pos_msgs) WHERE json_valid(v) AND json_type(v) = 'OBJECT')
GROUP BY k
"""


def pos_payload_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-of-sale payloads flattened to one (record, field, value) row per top-level field, the
    key-value form used to inspect fields that the typed schema drops (such as ``store``)."""
    return payload_entries(record_table(spark, base_dir, "pos_msgs"), keep=["kafka_partition", "kafka_offset"])


POS_PAYLOAD_ENTRIES_SQL = """
SELECT kafka_partition, kafka_offset, k AS field, json_extract_string(v, '$."' || k || '"') AS value
FROM (SELECT kafka_partition, kafka_offset, v, unnest(json_keys(v)) AS k FROM
      (SELECT kafka_partition, kafka_offset,
              CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS v
       FROM (SELECT *, decode(msg_value) AS t FROM pos_msgs)) WHERE v IS NOT NULL)
"""


def pos_hourly_product_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and amount per product and event-time hour over valid point-of-sale records."""
    valid = valid_pos(record_table(spark, base_dir, "pos_msgs"))
    return valid.groupBy("product_id", utc_hour_start("create_date").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("amount").cast("bigint").alias("total_amount")
    )


POS_HOURLY_PRODUCT_TOTALS_SQL = f"""
SELECT product_id, date_trunc('hour', create_date) AS hour_start, count(*)::BIGINT AS records,
       sum(amount)::BIGINT AS total_amount FROM ({POS_VALID_SQL}) GROUP BY 1, 2
"""


def pos_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: records, records with event time, records over 10 minutes late, worst delay."""
    decoded = decode_pos(record_table(spark, base_dir, "pos_msgs"), keep=["kafka_ts"])
    return lateness_profile(decoded, late_after_minutes=10)


POS_LATENESS_PROFILE_SQL = f"""
SELECT (kafka_ts AT TIME ZONE 'UTC')::DATE AS arrival_day, count(*)::BIGINT AS records,
       count(create_date)::BIGINT AS timed,
       count(*) FILTER (WHERE epoch_us(kafka_ts) - epoch_us(create_date) > 600000000)::BIGINT AS late,
       max(floor((epoch_us(kafka_ts) - epoch_us(create_date)) / 1000000))::BIGINT AS max_delay_seconds
FROM ({POS_DECODED_SQL}) GROUP BY 1
"""


WATERMARK_DELAY = _dt.timedelta(minutes=10)


def pos_watermark_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 5-minute event-time window: point-of-sale records with an event time, and how many of
    them would be dropped by a 10-minute watermark when the topic is replayed in arrival order
    (broker time, then partition and offset)."""
    decoded = decode_pos(record_table(spark, base_dir, "pos_msgs"), keep=["kafka_ts", "kafka_partition", "kafka_offset"])
    return late_rows_per_window(
        decoded, "create_date", ["kafka_ts", "kafka_partition", "kafka_offset"], WATERMARK_DELAY, "5 minutes"
    )


POS_WATERMARK_LATE_ROWS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, create_date) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, create_date) + INTERVAL 5 MINUTE AS window_end,
       count(*)::BIGINT AS records,
       count(*) FILTER (WHERE time_bucket(INTERVAL 5 MINUTE, create_date) + INTERVAL 5 MINUTE
                              <= seen - INTERVAL 10 MINUTE)::BIGINT AS late_records
FROM (SELECT create_date, max(create_date) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM ({POS_DECODED_SQL}) WHERE create_date IS NOT NULL)
GROUP BY 1, 2
"""


def duplicate_payload_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads seen more than once per topic across the four message tables."""
    tables = [record_table(spark, base_dir, t).select("topic", "msg_value", "kafka_ts") for t in MESSAGE_TABLES]
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return duplicate_payloads(union)


DUPLICATE_PAYLOAD_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT topic, decode(msg_value) AS payload, count(*)::BIGINT AS copies, min(kafka_ts) AS first_seen
FROM {t} WHERE msg_value IS NOT NULL GROUP BY topic, msg_value HAVING count(*) >= 2"""
    for t in MESSAGE_TABLES
)

CLICKSTREAM_DECODED_SQL = """
SELECT lower(json_extract_string(v, '$.city')) AS lower_city, json_extract_string(v, '$.domain') AS domain,
       json_extract_string(v, '$.event') AS behavior
FROM (SELECT CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS v
      FROM (SELECT decode(msg_value) AS t FROM raw_msgs))
"""


def clickstream_city_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clickstream records per lower-cased city and behavior."""
    decoded = decode_clickstream(record_table(spark, base_dir, "raw_msgs"))
    return decoded.groupBy("lower_city", "behavior").agg(F.count(F.lit(1)).alias("events"))


CLICKSTREAM_CITY_BEHAVIOR_COUNTS_SQL = f"SELECT lower_city, behavior, count(*)::BIGINT AS events FROM ({CLICKSTREAM_DECODED_SQL}) GROUP BY 1, 2"


CLICKSTREAM_RESHAPE_BATCH_SQL = """
SELECT NULL::BLOB AS key, '{' || concat_ws(',',
         CASE WHEN lower_city IS NOT NULL THEN '"lower_city":' || to_json(lower_city) END,
         CASE WHEN domain IS NOT NULL THEN '"domain":' || to_json(domain) END,
         CASE WHEN behavior IS NOT NULL THEN '"behavior":' || to_json(behavior) END) || '}' AS value
FROM (""" + CLICKSTREAM_DECODED_SQL + ")"


def clickstream_reshape_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clickstream record as a key-less JSON message {lower_city, domain, behavior}."""
    decoded = decode_clickstream(record_table(spark, base_dir, "raw_msgs"))
    return as_message(decoded, ["lower_city", "domain", "behavior"])


CLICK_WINDOW = _dt.timedelta(minutes=5)


def campaign_click_through(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: impressions, impressions clicked within five minutes, and their ratio.

    A semi join on (uuid, five-minute time bucket) finds each clicked impression once without
    pairing every impression of a uuid with every click of it; one aggregation over impressions
    and clicked impressions (tagged) gives both counts without joining aggregates back together.
    """
    ads = record_table(spark, base_dir, "ad_msgs").select("topic", "msg_value")
    impr = decode_impressions(ads)
    clicks = decode_clicks(ads).where(F.col("uuid").isNotNull() & F.col("create_date").isNotNull())
    clicked = semi_join_within(impr, clicks, "uuid", "create_date", "create_date", int(CLICK_WINDOW.total_seconds()))
    tagged = impr.select("campaign", F.lit(1).alias("imp"), F.lit(0).alias("clk")).unionByName(
        clicked.select("campaign", F.lit(0).alias("imp"), F.lit(1).alias("clk"))
    )
    out = tagged.groupBy("campaign").agg(
        F.sum("imp").cast("bigint").alias("impressions"), F.sum("clk").cast("bigint").alias("clicked")
    )
    return out.withColumn("ctr", F.col("clicked").cast("double") / F.col("impressions").cast("double"))


IMPRESSIONS_DECODED_SQL = """
SELECT json_extract_string(v, '$.placement_id') AS placement_id, json_extract_string(v, '$.uuid') AS uuid,
       try_strptime(json_extract_string(v, '$.create_date'), '%Y-%m-%d %H:%M:%S') AS create_date,
       json_extract_string(v, '$.campaign') AS campaign, record_id
FROM (SELECT record_id, CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS v
      FROM (SELECT record_id, decode(msg_value) AS t FROM ad_msgs WHERE topic = 'impression'))
"""
CLICKS_DECODED_SQL = """
SELECT json_extract_string(v, '$.placement_id') AS placement_id, json_extract_string(v, '$.uuid') AS uuid,
       try_strptime(json_extract_string(v, '$.create_date'), '%Y-%m-%d %H:%M:%S') AS create_date, record_id
FROM (SELECT record_id, CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS v
      FROM (SELECT record_id, decode(msg_value) AS t FROM ad_msgs WHERE topic = 'click'))
"""

CAMPAIGN_CLICK_THROUGH_SQL = f"""
SELECT campaign, count(*)::BIGINT AS impressions, count(*) FILTER (WHERE clicked)::BIGINT AS clicked,
       (count(*) FILTER (WHERE clicked))::DOUBLE / count(*)::DOUBLE AS ctr
FROM (SELECT i.campaign, EXISTS (SELECT 1 FROM ({CLICKS_DECODED_SQL}) c WHERE c.uuid = i.uuid
        AND c.create_date >= i.create_date AND c.create_date <= i.create_date + INTERVAL 5 MINUTE) AS clicked
      FROM ({IMPRESSIONS_DECODED_SQL}) i)
GROUP BY campaign
"""


def clicks_last_impression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with the latest impression shown in its placement up to then, whatever the click's uuid."""
    ads = record_table(spark, base_dir, "ad_msgs")
    clicks = decode_clicks(ads, keep=["record_id"]).select(F.col("record_id").alias("click_id"), "placement_id", F.col("create_date").alias("click_date"))
    shown = decode_impressions(ads, keep=["record_id"]).select(
        "placement_id", F.col("record_id").alias("impression_id"), F.col("create_date").alias("impr_date"), "campaign"
    )
    return asof_join(clicks, shown, "placement_id", "click_date", "impr_date", "impression_id", ["impression_id", "impr_date", "campaign"])


CLICKS_LAST_IMPRESSION_SQL = f"""
SELECT click_id, placement_id, click_date, shown.id AS impression_id, shown.t AS impr_date, shown.campaign AS campaign
FROM (SELECT c.record_id AS click_id, c.placement_id, c.create_date AS click_date,
             max({{'t': i.create_date, 'id': i.record_id, 'campaign': i.campaign}}) AS shown
      FROM ({CLICKS_DECODED_SQL}) c LEFT JOIN ({IMPRESSIONS_DECODED_SQL}) i
        ON i.placement_id = c.placement_id AND i.create_date <= c.create_date
      GROUP BY ALL)
"""


def enriched_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Login events of known users with the user's name; the event time becomes last_login.

    An inner join on the login id (events with no or an unknown id drop out); it works on a
    bounded read and, as a stream-static join, on a stream.
    """
    events = decode_login(logins)
    accounts = users.select(F.col("login_id").alias("account_login_id"), "user_name")
    joined = enrich_from_table(events, accounts, "login_id", "account_login_id")
    return joined.select("login_id", "user_name", F.col("create_date").alias("last_login"))


def daily_login_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event-time day: login events of known users and distinct users among them."""
    enriched = enriched_logins(record_table(spark, base_dir, "login_msgs"), read_table(spark, base_dir, "user_logins"))
    dated = enriched.where(F.col("last_login").isNotNull())
    return dated.groupBy(utc_date("last_login").alias("day")).agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("login_id").alias("users")
    )


LOGINS_DECODED_SQL = """
SELECT json_extract_string(v, '$.login_id') AS login_id,
       try_strptime(json_extract_string(v, '$.create_date'), '%Y-%m-%d %H:%M:%S') AS create_date, kafka_ts
FROM (SELECT kafka_ts, CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS v
      FROM (SELECT kafka_ts, decode(msg_value) AS t FROM login_msgs))
"""

DAILY_LOGIN_ACTIVITY_SQL = f"""
SELECT l.create_date::DATE AS day, count(*)::BIGINT AS logins, count(DISTINCT l.login_id)::BIGINT AS users
FROM ({LOGINS_DECODED_SQL}) l JOIN user_logins u ON l.login_id = u.login_id
WHERE l.create_date IS NOT NULL GROUP BY 1
"""


def pos_daily_distinct_products_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct products per event-time day (HyperLogLog++, 1% relative standard error)."""
    valid = valid_pos(record_table(spark, base_dir, "pos_msgs"))
    return valid.groupBy(utc_date("create_date").alias("day")).agg(
        F.approx_count_distinct("product_id", rsd=0.01).alias("distinct_products")
    )


# Rank error of percentile_approx is at most n / accuracy: 1,000 keeps it under one rank for up to
# 1,000 records and under 0.1% of n beyond, inside the 1%-of-n (at least one rank) allowance.
QUANTILE_ACCURACY = 1_000


def pos_amount_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: exact record count and approximate median and 90th percentile of amount.

    ``percentile_approx`` keeps a mergeable sketch per task, so a product with a third of all
    records is summarised map-side instead of being sorted in one task.
    """
    valid = valid_pos(record_table(spark, base_dir, "pos_msgs"))
    q = F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return valid.groupBy("product_id").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "product_id", "records", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def pos_sliding_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount per 5-minute window sliding every 2 minutes; each record counts in every window covering it."""
    decoded = decode_pos(record_table(spark, base_dir, "pos_msgs"), keep=[]).where(F.col("create_date").isNotNull())
    total = F.sum("amount").cast("bigint").alias("total_amount")
    return windowed(decoded, "create_date", "5 minutes", [total], slide="2 minutes")


POS_SLIDING_TOTALS_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, sum(amount)::BIGINT AS total_amount FROM (
  SELECT amount, time_bucket(INTERVAL 2 MINUTE, create_date) - k * INTERVAL 2 MINUTE AS ws, create_date
  FROM ({POS_DECODED_SQL}), range(0, 3) r(k) WHERE create_date IS NOT NULL)
WHERE create_date < ws + INTERVAL 5 MINUTE GROUP BY ws
"""


USER_STORE_SNAPSHOT_SQL = "SELECT login_id, user_name, last_login FROM user_logins"


def user_store_snapshot_to(spark: SparkSession, store: DataFrame, snapshots_root: str, label: str) -> DataFrame:
    """Write the store as a new dated snapshot folder (never over the folder being read); read it back."""
    path = write_snapshot(store.select("login_id", "user_name", "last_login"), snapshots_root, label)
    return spark.read.parquet(path)


def user_store_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed user store written as a new dated snapshot and read back."""
    store = read_table(spark, base_dir, "user_logins")
    label = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d")
    return user_store_snapshot_to(spark, store, f"{work_dir(spark, 'user_store_snapshot')}/snapshots", label)


def dormant_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users of the keyed store without a single login record, whatever the record's time."""
    users = scan_keyed_table(spark, table_path(base_dir, "user_logins")).select("login_id", "user_name", "last_login")
    seen = decode_login(record_table(spark, base_dir, "login_msgs")).select("login_id").distinct()
    return users.join(seen, "login_id", "left_anti")


DORMANT_ACCOUNTS_SQL = f"""
SELECT login_id, user_name, last_login FROM user_logins u
WHERE NOT EXISTS (SELECT 1 FROM ({LOGINS_DECODED_SQL}) l WHERE l.login_id = u.login_id)
"""
