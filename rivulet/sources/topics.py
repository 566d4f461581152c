"""Message topics, line streams, JSON folders and the keyed store.

A topic is read through any Spark source that yields broker records. With ``format='kafka'``
the options go to the Kafka connector unchanged (``kafka.bootstrap.servers``, ``subscribe``,
``startingOffsets``, ``failOnDataLoss``); its ``key``/``value``/``partition``/``offset``/``timestamp``
columns are renamed to the record layout used here. Any other format (parquet by default) reads
files that already hold records in that layout, which is how topic dumps and tests are served.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rivulet.functions.json import json_decode

RECORD_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "msg_value"]

_KAFKA_RENAMES = {
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_ts",
    "key": "msg_key",
    "value": "msg_value",
}


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(_KAFKA_RENAMES).select(*RECORD_COLUMNS)


def kafka_batch_options(topic: str, **options) -> dict:
    """Connector options for a bounded read: every offset from earliest to latest (a bounded read
    cannot start at 'latest'). Caller options such as ``kafka.bootstrap.servers`` win."""
    return {"subscribe": topic, "startingOffsets": "earliest", "endingOffsets": "latest", **options}


def kafka_stream_options(topic: str, **options) -> dict:
    """Connector options for a live read: start at the latest offset and keep going when old
    offsets have been deleted, as a consumer of a live topic does."""
    return {"subscribe": topic, "startingOffsets": "latest", "failOnDataLoss": "false", **options}


def scan_topic(spark: SparkSession, path_or_topic: str, format: str = "parquet", **options) -> DataFrame:
    """Bounded read of a topic. Kafka reads default to earliest..latest offsets."""
    if format == "kafka":
        return _from_kafka(spark.read.format("kafka").options(**kafka_batch_options(path_or_topic, **options)).load())
    return spark.read.format(format).options(**options).load(path_or_topic)


def stream_topic(spark: SparkSession, path_or_topic: str, format: str = "parquet", schema=None, **options) -> DataFrame:
    """Unbounded read of a topic. Kafka streams default to the latest offset and tolerate lost
    offsets, as a live consumer does; a file-backed topic needs its record schema."""
    if format == "kafka":
        return _from_kafka(spark.readStream.format("kafka").options(**kafka_stream_options(path_or_topic, **options)).load())
    reader = spark.readStream.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path_or_topic)


def stream_lines(
    spark: SparkSession, path: str | None = None, host: str | None = None, port: int | None = None, **options,
) -> DataFrame:
    """Unbounded lines of text: new files in a folder, or a socket when ``host``/``port`` are given."""
    if host is not None:
        return spark.readStream.format("socket").option("host", host).option("port", port).load()
    return spark.readStream.options(**options).text(path)


def stream_json_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Watch a folder of JSON-lines files with a pinned schema (DDL text). Every line gives a row:
    blank lines, lines that are not a JSON object, and fields that are missing or null give NULLs.
    ``maxFilesPerTrigger`` is a reader option here."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(json_decode("value", schema).alias("record")).select("record.*")


def scan_keyed_table(spark: SparkSession, path_or_table: str, format: str = "parquet", **options) -> DataFrame:
    """Read a keyed store as a table: a Cassandra table through its connector
    (``format='org.apache.spark.sql.cassandra'``, ``keyspace=..``, ``table=..``) or a snapshot folder."""
    if options.get("table") or options.get("keyspace"):
        return spark.read.format(format).options(**options).load()
    return spark.read.format(format).options(**options).load(path_or_table)


# Broker topics behind each record table: point of sale, raw clickstream, login events, ad
# impressions and clicks (one table, two topics), and plain text lines.
DEFAULT_TOPICS = {
    "pos_msgs": "pos",
    "raw_msgs": "raw",
    "login_msgs": "login_event",
    "ad_msgs": "impression,click",
    "text_lines": "quickstart",
}


@dataclass(frozen=True)
class KafkaTopics:
    """Read the record tables live from Kafka instead of from record files.

    ``options`` go to the connector (``kafka.bootstrap.servers``, security settings,
    ``maxOffsetsPerTrigger``, ...); ``topics`` maps a record table name to its topic list.
    """

    options: dict = field(default_factory=dict)
    topics: dict = field(default_factory=lambda: dict(DEFAULT_TOPICS))


def record_stream(
    spark: SparkSession, source, table: str, files_per_trigger: int | None = None, topic: str | None = None,
) -> DataFrame:
    """A stream of broker records for ``table``: from Kafka when ``source`` is :class:`KafkaTopics`,
    otherwise from the record files ``<source>/<table>.parquet``.

    ``topic`` narrows a table that holds several topics (ads: impressions and clicks) to one: a
    Kafka read then subscribes to that topic alone; a file read keeps every record and the
    decoder's topic filter, pushed into the scan, selects the rows.
    """
    if isinstance(source, KafkaTopics):
        return stream_topic(spark, topic or source.topics[table], format="kafka", **source.options)
    from rivulet.sources.tables import stream_table

    return stream_table(spark, source, table, files_per_trigger)


def record_table(spark: SparkSession, source, table: str) -> DataFrame:
    """Bounded broker records for ``table``: every offset from earliest to latest when ``source``
    is :class:`KafkaTopics`, otherwise the record file ``<source>/<table>.parquet``."""
    if isinstance(source, KafkaTopics):
        return scan_topic(spark, source.topics[table], format="kafka", **source.options)
    from rivulet.sources.tables import read_table

    return read_table(spark, source, table)
