"""Publish rate messages to a topic.

With ``fmt="kafka"`` the messages go to a Kafka topic through Spark's Kafka
sink, compressed with gzip.  With ``fmt="files"`` the topic is a folder of
gzip-compressed Parquet files with the columns of Spark's Kafka source, which
the rate jobs read exactly like a topic dump; it needs no broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def as_topic_rows(messages: DataFrame, topic: str, first_partition: int = 0) -> DataFrame:
    """Keyless topic rows in the message-source layout.

    ``partition`` is ``first_partition`` plus the writing task, and ``offset``
    increases within it, the way a broker numbers the messages of a partition.
    """
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (F.spark_partition_id() + F.lit(first_partition)).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def write_topic(messages: DataFrame, topic: str, fmt: str = "files", path: str | None = None,
                options: dict[str, str] | None = None) -> None:
    """Publish the ``value`` column of ``messages`` as keyless messages on ``topic``.

    ``fmt="kafka"`` needs ``options["kafka.bootstrap.servers"]``; ``fmt="files"``
    appends to the topic folder ``path``.
    """
    if fmt == "kafka":
        (messages.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka")
         .option("topic", topic)
         .option("kafka.compression.type", "gzip")
         .options(**(options or {}))
         .save())
        return
    if fmt != "files" or path is None:
        raise ValueError("fmt must be 'kafka', or 'files' with a path")
    # Each append writes to partitions after those already in the folder, so
    # (topic, partition, offset) stays unique across appends.
    spark = messages.sparkSession
    try:
        top = spark.read.parquet(path).agg(F.max("partition")).first()[0]
    except AnalysisException:
        top = None
    first = 0 if top is None else top + 1
    (as_topic_rows(messages, topic, first).write.mode("append")
     .option("compression", "gzip").parquet(path))
