"""Streaming readers for the price feed and the rate topic.

Both feeds can be read live (a socket for the feed, Kafka for the topic) or
from stored tables.  A stored table is a replayable source: Spark's file
source tracks the files it has read in the checkpoint, so a restarted query
resumes where it stopped, and ``max_files_per_trigger`` sets the batch size.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.functions import feed as ff

# Fixed schemas of the stored stream tables; streams never infer a schema.
FEED_SCHEMA = ("payload_id BIGINT, source_host STRING, received_at TIMESTAMP, "
               "sent_at TIMESTAMP, value STRING")
TOPIC_SCHEMA = ("key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
                "`timestamp` TIMESTAMP, timestampType INT")
DELIVERY_SCHEMA = f"delivery_id BIGINT, delivered_at TIMESTAMP, {TOPIC_SCHEMA}"
CHUNK_SCHEMA = "connection_id BIGINT, seq INT, received_at TIMESTAMP, closed BOOLEAN, data BINARY"


def _file_source_path(path: str) -> str:
    """A pattern that matches exactly one stored table, file or folder, on any store.

    A file stream takes a plain path for a folder; as a pattern it may name either,
    and unlike a prefix it leaves neighbours with longer names alone.
    """
    path = path.rstrip("/")
    return path if any(ch in path for ch in "*?[{") else f"{path[:-1]}[{path[-1]}]"


def read_price_feed(spark: SparkSession, fmt: str = "table", path: str | None = None,
                    options: dict[str, str] | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The price feed as a stream of payloads.

    * ``table``: the stored payload table at ``path`` (columns of ``FEED_SCHEMA``);
    * ``text``: a folder of payload files, one payload per file, read whole;
      ``payload_id`` is a hash of the file path, ``received_at`` its modification
      time, and one final newline is stripped;
    * ``socket``: a live text socket (``options`` host and port); each line is
      a payload stamped with its arrival time.  Sockets cannot be replayed.
    """
    reader = spark.readStream.options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "table":
        return reader.schema(FEED_SCHEMA).parquet(_file_source_path(path))
    if fmt == "text":
        files = reader.text(path, wholetext=True)
        return files.select(
            F.xxhash64(F.col("_metadata.file_path")).alias("payload_id"),
            F.lit(None).cast("string").alias("source_host"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.lit(None).cast("timestamp").alias("sent_at"),
            ff.strip_final_newline("value").alias("value"))
    if fmt == "socket":
        lines = reader.format("socket").option("includeTimestamp", True).load()
        return lines.select(
            F.xxhash64("value", "timestamp").alias("payload_id"),
            F.lit(None).cast("string").alias("source_host"),
            F.col("timestamp").alias("received_at"),
            F.lit(None).cast("timestamp").alias("sent_at"),
            "value")
    raise ValueError(f"unknown price feed format {fmt!r}")


def read_sender_chunks(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pieces of bytes received over connections to senders, in order of arrival, from the table at ``path``."""
    return _stored_stream(spark, CHUNK_SCHEMA, path, max_files_per_trigger)


def read_rate_deliveries(spark: SparkSession, topic: str, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """What a broker delivered of one topic, repeats included, from the table at ``path``."""
    return _stored_stream(spark, DELIVERY_SCHEMA, path, max_files_per_trigger).where(F.col("topic") == F.lit(topic))


def _stored_stream(spark: SparkSession, schema: str, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_file_source_path(path))


def read_rate_topic(spark: SparkSession, topic: str, fmt: str = "table", path: str | None = None,
                    options: dict[str, str] | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """One topic of the rate message stream, from its earliest offset.

    * ``kafka``: subscribe to ``topic`` (``options`` carries
      ``kafka.bootstrap.servers``), starting from the earliest offset;
    * ``table``: a stored topic dump at ``path`` with the Kafka source columns,
      keeping the rows of ``topic``.
    """
    if fmt == "kafka":
        return (spark.readStream.format("kafka")
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .options(**(options or {}))
                .load()
                .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType"))
    if fmt == "table":
        reader = spark.readStream.options(**(options or {}))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return (reader.schema(TOPIC_SCHEMA).parquet(_file_source_path(path))
                .where(F.col("topic") == F.lit(topic)))
    raise ValueError(f"unknown rate topic format {fmt!r}")
