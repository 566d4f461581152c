"""Streaming jobs over the message topics and text lines.

Each job has a ``start_*`` entry point taking the source (a folder of record tables, or
:class:`rivulet.sources.topics.KafkaTopics` to read the live topics), sink and checkpoint locations,
a trigger and an optional ``files_per_trigger`` bound on micro-batch size, which returns the
running query; and a bounded form taking (spark, base_dir) that runs the query over everything
present, stops it and returns what the sink holds.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.aggregates import word_count
from rivulet.plans.message_jobs import (
    enriched_logins, CLICKS_DECODED_SQL, CLICKSTREAM_DECODED_SQL, CLICKSTREAM_RESHAPE_BATCH_SQL, IMPRESSIONS_DECODED_SQL,
    LOGINS_DECODED_SQL, POS_DECODED_SQL,
)
from rivulet.plans.text_jobs import WORD_COUNT_SPACE_SPLIT_SQL
from rivulet.operators.messages import (
    as_message, decode_clicks, decode_clickstream, decode_impressions, decode_login, decode_pos,
)
from rivulet.session import work_dir
from rivulet.sources.tables import read_table, stream_table
from rivulet.functions.json import json_decode, payload_text
from rivulet.functions.text import strip_whitespace
from rivulet.sources.topics import KafkaTopics, record_stream, stream_json_files, stream_lines
from rivulet.streaming.aggregates import running_sum, windowed
from rivulet.streaming.corrections import CorrectedTotals
from rivulet.streaming.heartbeat import emit_heartbeat, heartbeat_folder
from rivulet.streaming.joins import match_on_key, match_within
from rivulet.streaming.sinks import (
    STATE_ON_DISK, ChangedRows, batch_folder_writer, changed_rows_writer, complete_result_writer, latest_per_key, read_batch_folders,
    read_complete_result, run_until_caught_up, start,
)
from rivulet.streaming.upsert import ARRIVAL, EVENT_TIME, KeyedStore

BOUNDED = {"availableNow": True}
EVERY_5_SECONDS = {"processingTime": "5 seconds"}


def _paths(spark: SparkSession, job: str) -> tuple[str, str, str]:
    root = work_dir(spark, job)
    return root, f"{root}/sink", f"{root}/checkpoint"


# ---- running totals -------------------------------------------------------------------------

def start_pos_running_totals(
    spark: SparkSession, source_dir: str | KafkaTopics, sink: str, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running amount per product (NULL product is one group), complete result on every trigger."""
    pos = decode_pos(record_stream(spark, source_dir, "pos_msgs", files_per_trigger), keep=[])
    totals = running_sum(pos, "product_id", "amount", "total_amount")
    return start(totals, checkpoint, output_mode="complete", foreach_batch=complete_result_writer(sink), trigger=trigger)


def pos_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run: running amount per product after the whole topic."""
    _, sink, ckpt = _paths(spark, "pos_running_totals")
    run_until_caught_up(start_pos_running_totals(spark, base_dir, sink, ckpt, BOUNDED))
    return read_complete_result(spark, sink)


def start_pos_running_totals_update_mode(
    spark: SparkSession, source_dir: str | KafkaTopics, log: str, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running product totals in update mode: each trigger appends only the products that changed."""
    pos = decode_pos(record_stream(spark, source_dir, "pos_msgs", files_per_trigger), keep=[])
    totals = running_sum(pos, "product_id", "amount", "total_amount")
    return start(totals, checkpoint, output_mode="update",
                 foreach_batch=changed_rows_writer(log, ["product_id"]), trigger=trigger)


def pos_running_totals_update_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest update per product, read from the update log."""
    _, log, ckpt = _paths(spark, "pos_running_totals_update_mode")
    run_until_caught_up(start_pos_running_totals_update_mode(spark, base_dir, log, ckpt, BOUNDED))
    return ChangedRows(spark, log, ["product_id"]).latest()


# ---- event-time windows ---------------------------------------------------------------------

def _timed_pos(spark, source_dir, files_per_trigger=None):
    pos = decode_pos(record_stream(spark, source_dir, "pos_msgs", files_per_trigger), keep=[])
    return pos.where(F.col("create_date").isNotNull())


def start_pos_tumbling_totals(
    spark: SparkSession, source_dir: str | KafkaTopics, sink: str, checkpoint: str,
    trigger: dict | None = EVERY_5_SECONDS, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Amount per 5-minute window, no watermark (late rows still count), complete result per trigger."""
    totals = windowed(_timed_pos(spark, source_dir, files_per_trigger), "create_date", "5 minutes",
                      [F.sum("amount").cast("bigint").alias("total_amount")])
    return start(totals, checkpoint, output_mode="complete", foreach_batch=complete_result_writer(sink), trigger=trigger)


def pos_tumbling_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run on the 5-second trigger, stopped once every record of the topic is in."""
    _, sink, ckpt = _paths(spark, "pos_tumbling_totals")
    run_until_caught_up(start_pos_tumbling_totals(spark, base_dir, sink, ckpt, EVERY_5_SECONDS))
    return read_complete_result(spark, sink)


def start_pos_watermark_totals(
    spark: SparkSession, source_dir: str | KafkaTopics, sink: str, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """5-minute window totals emitted once, when the watermark (max event time - 10 min) passes
    the window's end; state of closed windows is dropped."""
    totals = windowed(_timed_pos(spark, source_dir, files_per_trigger), "create_date", "5 minutes",
                      [F.sum("amount").cast("bigint").alias("total_amount")], watermark="10 minutes")
    return start(totals, checkpoint, output_mode="append", format="parquet", path=sink, trigger=trigger)


def pos_watermark_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run: 5-minute window totals emitted once their window closed under the watermark."""
    _, sink, ckpt = _paths(spark, "pos_watermark_totals")
    run_until_caught_up(start_pos_watermark_totals(spark, base_dir, sink, ckpt, BOUNDED))
    return spark.read.parquet(sink)


def start_placement_clicks_tumbling(
    spark: SparkSession, source_dir: str | KafkaTopics, sink: str, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clicks per placement per 5-minute window, no watermark, complete result per trigger."""
    clicks = decode_clicks(record_stream(spark, source_dir, "ad_msgs", files_per_trigger, "click"))
    clicks = clicks.where(F.col("create_date").isNotNull())
    counts = windowed(clicks, "create_date", "5 minutes", [F.count(F.lit(1)).alias("clicks")], keys=["placement_id"])
    return start(counts, checkpoint, output_mode="complete", foreach_batch=complete_result_writer(sink), trigger=trigger)


def placement_clicks_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run: clicks per placement per 5-minute window, late clicks included."""
    _, sink, ckpt = _paths(spark, "placement_clicks_tumbling")
    run_until_caught_up(start_placement_clicks_tumbling(spark, base_dir, sink, ckpt, BOUNDED))
    return read_complete_result(spark, sink)


def start_login_window_users_approx(
    spark: SparkSession, source_dir: str | KafkaTopics, sink: str, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per closed 5-minute window (10-minute watermark): login events and estimated distinct users."""
    logins = decode_login(record_stream(spark, source_dir, "login_msgs", files_per_trigger)).where(
        F.col("login_id").isNotNull() & F.col("create_date").isNotNull()
    )
    counts = windowed(
        logins, "create_date", "5 minutes",
        [F.count(F.lit(1)).alias("events"), F.approx_count_distinct("login_id", rsd=0.01).alias("users")],
        watermark="10 minutes",
    )
    return start(counts, checkpoint, output_mode="append", format="parquet", path=sink, trigger=trigger)


def login_window_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run: per closed 5-minute window, login events and estimated distinct users."""
    _, sink, ckpt = _paths(spark, "login_window_users_approx")
    run_until_caught_up(start_login_window_users_approx(spark, base_dir, sink, ckpt, BOUNDED))
    return spark.read.parquet(sink)


def start_login_bursts_sliding(
    spark: SparkSession, source_dir: str | KafkaTopics, log: str, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Logins per user in 5-minute windows that start every 2 minutes, late ones included. Each
    trigger appends only the windows that it changed."""
    logins = decode_login(record_stream(spark, source_dir, "login_msgs", files_per_trigger)).where(
        F.col("login_id").isNotNull() & F.col("create_date").isNotNull()
    )
    counts = windowed(logins, "create_date", "5 minutes", [F.count(F.lit(1)).alias("logins")], slide="2 minutes", keys=["login_id"])
    return start(counts, checkpoint, output_mode="update", foreach_batch=batch_folder_writer(log), trigger=trigger)


def login_bursts_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run: logins per user and overlapping window, to spot bursts."""
    _, log, ckpt = _paths(spark, "login_bursts_sliding")
    run_until_caught_up(start_login_bursts_sliding(spark, base_dir, log, ckpt, BOUNDED))
    return latest_per_key(spark, log, ["login_id", "window_start"])


def pos_corrected_totals(spark: SparkSession, root: str) -> CorrectedTotals:
    """The tables of :func:`start_pos_late_corrections` under ``root``."""
    return CorrectedTotals(spark, root, "create_date", "amount", "5 minutes", _dt.timedelta(minutes=10))


def start_pos_late_corrections(
    spark: SparkSession, source_dir: str | KafkaTopics, root: str, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """5-minute sales totals that close after 10 minutes, with the records that come later in a side
    table. ``pos_corrected_totals(spark, root).corrected()`` gives the totals with nothing lost."""
    return start(_timed_pos(spark, source_dir, files_per_trigger), checkpoint, output_mode="append",
                 foreach_batch=pos_corrected_totals(spark, root).write, trigger=trigger)


# ---- enrichment and upserts -----------------------------------------------------------------

def _enriched_login_stream(spark, source_dir, users: DataFrame, files_per_trigger=None) -> DataFrame:
    """The login stream joined to the user store (stream-static, stateless); the batch job
    ``daily_login_activity`` uses the same transform on the bounded topic."""
    return enriched_logins(record_stream(spark, source_dir, "login_msgs", files_per_trigger), users)


def start_login_events_enriched(
    spark: SparkSession, source_dir: str | KafkaTopics, store_dir: str, sink: str, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Login events of known users with their names (stream-static join; unknown users dropped)."""
    users = read_table(spark, store_dir, "user_logins")
    return start(_enriched_login_stream(spark, source_dir, users, files_per_trigger), checkpoint, output_mode="append",
                 format="parquet", path=sink, trigger=trigger)


def login_events_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run of the login enrichment stream: events of known users with their names."""
    _, sink, ckpt = _paths(spark, "login_events_enriched")
    run_until_caught_up(start_login_events_enriched(spark, base_dir, base_dir, sink, ckpt, BOUNDED))
    return spark.read.parquet(sink)


def _login_store(spark, store_dir, changes, policy) -> KeyedStore:
    base = read_table(spark, store_dir, "user_logins").select("login_id", "user_name", "last_login")
    return KeyedStore(spark, base, changes, "login_id", "last_login", policy)


def start_login_last_seen(
    spark: SparkSession, source_dir: str | KafkaTopics, store_dir: str, changes: str, checkpoint: str,
    policy: str = ARRIVAL, trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert each known user's last login from the login stream into the keyed store."""
    store = _login_store(spark, store_dir, changes, policy)
    kept = _enriched_login_stream(spark, source_dir, store.base, files_per_trigger).where(F.col("last_login").isNotNull())
    return start(kept.select("login_id", "last_login"), checkpoint, output_mode="append",
                 foreach_batch=store.writer(), trigger=trigger)


def _login_last_seen(spark, base_dir, policy, job) -> DataFrame:
    _, changes, ckpt = _paths(spark, job)
    run_until_caught_up(start_login_last_seen(spark, base_dir, base_dir, changes, ckpt, policy, BOUNDED))
    return _login_store(spark, base_dir, changes, policy).current()


def login_last_seen_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user store after the login stream: later writes win, even with an earlier time."""
    return _login_last_seen(spark, base_dir, ARRIVAL, "login_last_seen_upsert")


def login_last_seen_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user store after the login stream, where a last login never moves back in time."""
    return _login_last_seen(spark, base_dir, EVENT_TIME, "login_last_seen_event_time")


def start_pos_batches_to_table(
    spark: SparkSession, source_dir: str | KafkaTopics, table: str, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Every point-of-sale record decoded and appended to a table, one folder per micro-batch."""
    pos = decode_pos(record_stream(spark, source_dir, "pos_msgs", files_per_trigger))
    return start(pos, checkpoint, output_mode="append", foreach_batch=batch_folder_writer(table), trigger=trigger)


def pos_batches_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run: the table written batch by batch from the point-of-sale stream."""
    _, table, ckpt = _paths(spark, "pos_batches_to_table")
    run_until_caught_up(start_pos_batches_to_table(spark, base_dir, table, ckpt, BOUNDED))
    return read_batch_folders(spark, table)


# ---- message reshaping ----------------------------------------------------------------------

TRANSFORMED_TOPIC = "transformed"
RESHAPED_FIELDS = ["lower_city", "domain", "behavior"]


def _topic_sink_options(topic_root: str, topic: str, topic_format: str, options: dict) -> dict:
    if topic_format == "kafka":
        return {"format": "kafka", "topic": topic, **options}
    return {"format": topic_format, "path": f"{topic_root}/{topic}"}


def start_clickstream_reshape_stream(
    spark: SparkSession, source_dir: str | KafkaTopics, topic_root: str, checkpoint: str,
    trigger: dict | None = None, topic: str = TRANSFORMED_TOPIC, topic_format: str = "parquet",
    files_per_trigger: int | None = None, **options,
) -> StreamingQuery:
    """Clickstream records reshaped and published as key-less JSON messages to a topic."""
    records = record_stream(spark, source_dir, "raw_msgs", files_per_trigger)
    messages = as_message(decode_clickstream(records), RESHAPED_FIELDS)
    return start(messages, checkpoint, output_mode="append", trigger=trigger,
                 **_topic_sink_options(topic_root, topic, topic_format, options))


def clickstream_reshape_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run of the reshape stream: the messages on the output topic after the whole topic."""
    root, topics, ckpt = _paths(spark, "clickstream_reshape_stream")
    run_until_caught_up(start_clickstream_reshape_stream(spark, base_dir, topics, ckpt, BOUNDED))
    return spark.read.parquet(f"{topics}/{TRANSFORMED_TOPIC}")


UNIQUE_TOPIC = "pos_unique"


def start_pos_topic_without_retries(
    spark: SparkSession, source_dir: str | KafkaTopics, topic_root: str, checkpoint: str,
    trigger: dict | None = None, topic: str = UNIQUE_TOPIC, topic_format: str = "parquet",
    files_per_trigger: int | None = None, **options,
) -> StreamingQuery:
    """The point-of-sale topic republished with every payload once, byte for byte and without a key.
    The payloads already sent are state of the query, so a retry is recognised however late it comes."""
    records = record_stream(spark, source_dir, "pos_msgs", files_per_trigger).where(F.col("msg_value").isNotNull())
    messages = records.select(F.lit(None).cast("binary").alias("key"), F.col("msg_value").alias("value"))
    return start(messages.dropDuplicates(["value"]), checkpoint, output_mode="append", trigger=trigger,
                 **_topic_sink_options(topic_root, topic, topic_format, options))


def pos_topic_without_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run: the messages on the output topic after the whole point-of-sale topic."""
    _, topics, ckpt = _paths(spark, "pos_topic_without_retries")
    run_until_caught_up(start_pos_topic_without_retries(spark, base_dir, topics, ckpt, BOUNDED))
    return spark.read.parquet(f"{topics}/{UNIQUE_TOPIC}")


def start_clickstream_fan_out(
    spark: SparkSession, source_dir: str | KafkaTopics, json_folder: str, topic_root: str,
    checkpoint_root: str, trigger: dict | None = None, topic: str = TRANSFORMED_TOPIC,
    topic_format: str = "parquet", files_per_trigger: int | None = None, **options,
) -> list[StreamingQuery]:
    """One clickstream transform feeding a JSON file folder and a topic: two named queries, each
    with its own checkpoint. They are not atomic with each other; each is complete on its own."""
    reshaped = decode_clickstream(record_stream(spark, source_dir, "raw_msgs", files_per_trigger))
    to_files = start(reshaped, f"{checkpoint_root}/json", output_mode="append", format="json", path=json_folder,
                     query_name="clickstream_to_json", trigger=trigger)
    to_topic = start(as_message(reshaped, RESHAPED_FIELDS), f"{checkpoint_root}/topic", output_mode="append",
                     query_name="clickstream_to_topic", trigger=trigger,
                     **_topic_sink_options(topic_root, topic, topic_format, options))
    return [to_files, to_topic]


def clickstream_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run of the fan-out: the JSON file folder read back after the whole topic is consumed."""
    root = work_dir(spark, "clickstream_fan_out")
    for q in start_clickstream_fan_out(spark, base_dir, f"{root}/json", f"{root}/topics", f"{root}/checkpoints", BOUNDED):
        run_until_caught_up(q)
    return spark.read.schema("lower_city string, domain string, behavior string").json(f"{root}/json")


# ---- stream-stream joins --------------------------------------------------------------------

def start_impression_click_matches(
    spark: SparkSession, source_dir: str | KafkaTopics, sink: str, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Impressions and clicks paired on uuid alone (watermarks 30 and 10 minutes, no time bound,
    so join state is kept for the life of the query, on disk)."""
    impr = decode_impressions(record_stream(spark, source_dir, "ad_msgs", files_per_trigger, "impression"))
    clicks = decode_clicks(record_stream(spark, source_dir, "ad_msgs", files_per_trigger, "click"))
    impr, clicks = impr.where(F.col("uuid").isNotNull()), clicks.where(F.col("uuid").isNotNull())
    pairs = match_on_key(impr, clicks, "uuid", "create_date", "create_date", "30 minutes", "10 minutes")
    out = pairs.select(
        F.col("l.uuid").alias("uuid"), F.col("l.placement_id").alias("impr_placement_id"),
        F.col("l.create_date").alias("impr_date"), F.col("l.campaign").alias("campaign"),
        F.col("r.placement_id").alias("click_placement_id"), F.col("r.create_date").alias("click_date"),
    )
    return start(out, checkpoint, output_mode="append", format="parquet", path=sink, trigger=trigger, settings=STATE_ON_DISK)


def impression_click_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run of the uuid-only stream join: every impression-click pair with equal uuid."""
    _, sink, ckpt = _paths(spark, "impression_click_matches")
    run_until_caught_up(start_impression_click_matches(spark, base_dir, sink, ckpt, BOUNDED))
    return spark.read.parquet(sink)


CLICK_WINDOW = _dt.timedelta(minutes=5)
HEARTBEAT_TIME = "2999-01-01 00:00:00"
HEARTBEAT_IMPRESSION = "heartbeat-impression"
HEARTBEAT_CLICK = "heartbeat-click"


def _ads_schema(spark, source_dir):
    return read_table(spark, source_dir, "ad_msgs").schema


def start_impression_click_within_5min(
    spark: SparkSession, source_dir: str | KafkaTopics, sink: str, checkpoint: str,
    heartbeat_dir: str | None = None, trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Each impression with every click on its uuid within [t, t + 5 min]; an impression without
    one is emitted once with NULL click fields after the watermark (5 minutes on both sides)
    passes its bound. Impressions that can never match (no uuid or no time) come out at once."""
    impr_records = record_stream(spark, source_dir, "ad_msgs", files_per_trigger, "impression")
    click_records = record_stream(spark, source_dir, "ad_msgs", files_per_trigger, "click")
    if heartbeat_dir is not None:
        beats = heartbeat_folder(spark, heartbeat_dir, impr_records.schema)
        impr_records, click_records = impr_records.unionByName(beats), click_records.unionByName(beats)
    impr = decode_impressions(impr_records)
    clicks = decode_clicks(click_records).where(F.col("uuid").isNotNull() & F.col("create_date").isNotNull())
    joined = match_within(
        impr, clicks, "uuid", "create_date", "create_date", CLICK_WINDOW, "5 minutes", "5 minutes", "left"
    )
    out = joined.select(
        F.col("l.placement_id").alias("placement_id"), F.col("l.uuid").alias("impr_uuid"),
        F.col("l.create_date").alias("impr_date"), F.col("l.campaign").alias("campaign"),
        F.col("r.create_date").alias("click_date"),
    )
    # Heartbeat rows are removed in the writer: a filter in the plan would be pushed below the
    # watermark and stop the heartbeat from moving event time.
    return start(out, checkpoint, output_mode="append", foreach_batch=_without_heartbeats(sink), trigger=trigger)


def _without_heartbeats(path: str):
    write = batch_folder_writer(path)

    def write_real_rows(batch: DataFrame, batch_id: int) -> None:
        real = F.col("impr_uuid").isNull() | ~F.col("impr_uuid").isin(HEARTBEAT_IMPRESSION, HEARTBEAT_CLICK)
        write(batch.where(real), batch_id)

    return write_real_rows


def heartbeat_records(schema) -> list[tuple]:
    """One far-future record per side of the join, in the topic's record layout."""
    rows = []
    for topic, uuid in (("impression", HEARTBEAT_IMPRESSION), ("click", HEARTBEAT_CLICK)):
        payload = json.dumps({"uuid": uuid, "create_date": HEARTBEAT_TIME}).encode()
        record = {"record_id": -1, "topic": topic, "kafka_partition": -1, "kafka_offset": -1,
                  "kafka_ts": _dt.datetime(2999, 1, 1, tzinfo=_dt.timezone.utc), "msg_key": None,
                  "msg_value": bytearray(payload)}
        rows.append(tuple(record.get(f.name) for f in schema.fields))
    return rows


def impression_click_within_5min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run: consume the topic, then send a far-future heartbeat per side so the watermark
    releases every impression still waiting for a click, and return the sink."""
    root, sink, ckpt = _paths(spark, "impression_click_within_5min")
    beats = f"{root}/heartbeats"
    run_until_caught_up(start_impression_click_within_5min(spark, base_dir, sink, ckpt, beats, BOUNDED))
    schema = _ads_schema(spark, base_dir)
    emit_heartbeat(spark, beats, heartbeat_records(schema), schema)
    run_until_caught_up(start_impression_click_within_5min(spark, base_dir, sink, ckpt, beats, BOUNDED))
    return read_batch_folders(spark, sink)


# ---- text lines -----------------------------------------------------------------------------

def start_stream_word_count_running(
    spark: SparkSession, source_dir: str | KafkaTopics, sink: str, checkpoint: str,
    trigger: dict | None = None, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running counts of space-separated tokens over a stream of lines; complete result per trigger.
    Counts live in the query's checkpoint, so a restart continues them."""
    if isinstance(source_dir, KafkaTopics):
        lines = record_stream(spark, source_dir, "text_lines").select(payload_text("msg_value").alias("value"))
    else:
        lines = stream_table(spark, source_dir, "text_lines", files_per_trigger).select("value")
    return start(word_count(lines, "value", split="space"), checkpoint, output_mode="complete",
                 foreach_batch=complete_result_writer(sink), trigger=trigger)


def stream_word_count_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded run: running counts of space-separated tokens over the line stream."""
    _, sink, ckpt = _paths(spark, "stream_word_count_running")
    run_until_caught_up(start_stream_word_count_running(spark, base_dir, sink, ckpt, BOUNDED))
    return read_complete_result(spark, sink)


READING_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def start_station_board(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, trigger: dict | None = None, **options,
) -> StreamingQuery:
    """Lines, valid readings, coldest and warmest reading per weather station, from text files that
    arrive in ``folder``. A line is a JSON object with ``station`` and ``temp_f_text``; copies of the
    header are left out. The complete board is written on each trigger."""
    lines = stream_lines(spark, folder, lineSep="\n", **options)
    rows = lines.select(json_decode("value", "station string, temp_f_text string").alias("line")).select("line.*")
    text = strip_whitespace(F.col("temp_f_text"))
    reading = F.when(text.rlike(READING_TEXT), text.try_cast("double"))
    board = rows.where("station != 'station'").withColumn("reading", reading).groupBy("station").agg(
        F.count(F.lit(1)).alias("lines"), F.count("reading").alias("readings"),
        F.min("reading").alias("coldest_f"), F.max("reading").alias("warmest_f"),
    )
    return start(board, checkpoint, output_mode="complete", foreach_batch=complete_result_writer(sink), trigger=trigger)


CLICKSTREAM_FILE_SCHEMA = "city string, domain string, event string"


def start_json_folder_select(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, trigger: dict | None = EVERY_5_SECONDS,
) -> StreamingQuery:
    """Watch a folder of JSON-lines clickstream files (one new file per trigger, every 5 seconds)
    and keep city, domain and event. The checkpoint records the files already read."""
    rows = stream_json_files(spark, folder, CLICKSTREAM_FILE_SCHEMA, max_files_per_trigger=1)
    return start(rows.select("city", "domain", "event"), checkpoint, output_mode="append", format="parquet",
                 path=sink, trigger=trigger)


# ---- oracle SQL (DuckDB) for the final results of the bounded runs ---------------------------

POS_RUNNING_TOTALS_SQL = f"SELECT product_id, sum(amount)::BIGINT AS total_amount FROM ({POS_DECODED_SQL}) GROUP BY product_id"
POS_RUNNING_TOTALS_UPDATE_MODE_SQL = POS_RUNNING_TOTALS_SQL
POS_TUMBLING_TOTALS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, create_date) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, create_date) + INTERVAL 5 MINUTE AS window_end, sum(amount)::BIGINT AS total_amount
FROM ({POS_DECODED_SQL}) WHERE create_date IS NOT NULL GROUP BY 1, 2
"""
POS_WATERMARK_TOTALS_SQL = f"""
SELECT * FROM ({POS_TUMBLING_TOTALS_SQL})
WHERE window_end <= (SELECT max(create_date) FROM ({POS_DECODED_SQL})) - INTERVAL 10 MINUTE
"""
PLACEMENT_CLICKS_TUMBLING_SQL = f"""
SELECT placement_id, time_bucket(INTERVAL 5 MINUTE, create_date) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, create_date) + INTERVAL 5 MINUTE AS window_end, count(*)::BIGINT AS clicks
FROM ({CLICKS_DECODED_SQL}) WHERE create_date IS NOT NULL GROUP BY 1, 2, 3
"""
LOGIN_EVENTS_ENRICHED_SQL = f"""
SELECT l.login_id, u.user_name, l.create_date AS last_login FROM ({LOGINS_DECODED_SQL}) l JOIN user_logins u ON l.login_id = u.login_id
"""
KEPT_LOGINS_SQL = f"""
SELECT l.login_id, max(l.create_date) AS seen FROM ({LOGINS_DECODED_SQL}) l JOIN user_logins u ON l.login_id = u.login_id
WHERE l.create_date IS NOT NULL GROUP BY l.login_id
"""
LOGIN_LAST_SEEN_UPSERT_SQL = f"""
SELECT u.login_id, u.user_name, CASE WHEN k.seen IS NOT NULL THEN k.seen ELSE u.last_login END AS last_login
FROM user_logins u LEFT JOIN ({KEPT_LOGINS_SQL}) k ON u.login_id = k.login_id
"""
LOGIN_LAST_SEEN_EVENT_TIME_SQL = f"""
SELECT u.login_id, u.user_name,
       CASE WHEN k.seen IS NULL THEN u.last_login WHEN u.last_login IS NULL THEN k.seen
            ELSE greatest(k.seen, u.last_login) END AS last_login
FROM user_logins u LEFT JOIN ({KEPT_LOGINS_SQL}) k ON u.login_id = k.login_id
"""
POS_BATCHES_TO_TABLE_SQL = f"SELECT kafka_partition, kafka_offset, product_id, amount, create_date FROM ({POS_DECODED_SQL})"
LOGIN_BURSTS_SLIDING_SQL = f"""
SELECT login_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*)::BIGINT AS logins
FROM (SELECT login_id, create_date, time_bucket(INTERVAL 2 MINUTE, create_date) - to_minutes(2 * k) AS window_start
      FROM ({LOGINS_DECODED_SQL}), range(0, 3) r(k) WHERE login_id IS NOT NULL AND create_date IS NOT NULL)
WHERE create_date < window_start + INTERVAL 5 MINUTE GROUP BY login_id, window_start
"""
POS_TOPIC_WITHOUT_RETRIES_SQL = """
SELECT DISTINCT NULL::BLOB AS key, msg_value AS value FROM pos_msgs WHERE msg_value IS NOT NULL
"""
CLICKSTREAM_RESHAPE_STREAM_SQL = CLICKSTREAM_RESHAPE_BATCH_SQL
CLICKSTREAM_FAN_OUT_SQL = CLICKSTREAM_DECODED_SQL
IMPRESSION_CLICK_MATCHES_SQL = f"""
SELECT i.uuid, i.placement_id AS impr_placement_id, i.create_date AS impr_date, i.campaign,
       c.placement_id AS click_placement_id, c.create_date AS click_date
FROM ({IMPRESSIONS_DECODED_SQL}) i JOIN ({CLICKS_DECODED_SQL}) c ON i.uuid = c.uuid
"""
IMPRESSION_CLICK_WITHIN_5MIN_SQL = f"""
SELECT i.placement_id, i.uuid AS impr_uuid, i.create_date AS impr_date, i.campaign, c.create_date AS click_date
FROM ({IMPRESSIONS_DECODED_SQL}) i LEFT JOIN ({CLICKS_DECODED_SQL}) c ON i.uuid = c.uuid
  AND c.create_date >= i.create_date AND c.create_date <= i.create_date + INTERVAL 5 MINUTE
"""
STREAM_WORD_COUNT_RUNNING_SQL = WORD_COUNT_SPACE_SPLIT_SQL
