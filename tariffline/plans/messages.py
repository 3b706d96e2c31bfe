"""Publish current prices to a topic that refuses long messages.

A hotel's payload is cut into messages between records.  Where a message ends depends on
all before it, so a hotel's records pass through one task, in order; the task only ever
holds the message that it is filling.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.functions import feed as ff
from tariffline.plans.prices import current_room_prices
from tariffline.session import new_work_dir
from tariffline.sinks.topic import write_topic
from tariffline.sources.tables import materialize

PRICE_TOPIC = "room-prices"
# The longest message allowed, in bytes.
DEFAULT_LIMIT = 1000
_ROWS = 1000


def filled(records: Iterable[tuple[str, bytes]], limit: int) -> Iterator[tuple[str, int, bytes]]:
    """(hotel, part, message) from (hotel, record) in order; a message ends where the
    hotel's next record would take it over ``limit``."""
    hotel, part, message = None, 0, b""
    for owner, record in records:
        if message and (owner != hotel or len(message) + len(record) > limit):
            yield hotel, part, message
            part, message = part + 1, b""
        if owner != hotel:
            hotel, part = owner, 0
        message += record
    if message:
        yield hotel, part, message


def price_records(prices: DataFrame) -> DataFrame:
    """``hotel_id, room_type, record``: each current price as the bytes of a feed record.

    A field holding ``,`` or ``;`` cannot be written in the unescaped format and fails the job.
    """
    bad = ff.has_separator("hotel_id") | ff.has_separator("room_type")
    record = F.when(bad, F.raise_error(F.lit("price feed field holds ',' or ';'")).cast("string")).otherwise(
        ff.feed_record("hotel_id", "room_type", ff.price_text("price")))
    return prices.select("hotel_id", "room_type", record.cast("binary").alias("record"))


def price_messages(records: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """``hotel_id, part, value``: the records of each hotel in messages of at most ``limit`` bytes.

    Records follow ``room_type``; those over the limit themselves are left out.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["hotel_id"], r["record"]) for batch in batches for r in batch.to_pylist())
        done = []
        for hotel, part, value in filled(rows, limit):
            done.append({"hotel_id": hotel, "part": part, "value": value})
            if len(done) == _ROWS:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    schema = pa.schema([("hotel_id", pa.string()), ("part", pa.int32()), ("value", pa.binary())])
    return (records.where(F.octet_length("record") <= limit)
            .repartition("hotel_id").sortWithinPartitions("hotel_id", "room_type")
            .mapInArrow(fill, "hotel_id string, part int, value binary"))


def publish_prices(prices: DataFrame, work: str, limit: int = DEFAULT_LIMIT, **topic) -> tuple[DataFrame, DataFrame]:
    """Publish ``prices`` (hotel_id, room_type, price) and return (messages, records too long for any).

    Both are kept below ``work``, so what is published is what is returned.  ``topic`` says
    where to (``fmt``, ``path`` and ``options`` of ``write_topic``).
    """
    records = materialize(price_records(prices), os.path.join(work, "records"))
    messages = materialize(price_messages(records, limit), os.path.join(work, "messages"))
    write_topic(messages, PRICE_TOPIC, **topic)
    return messages, records.where(F.octet_length("record") > limit)


def price_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Every hotel's current prices, published in messages of bounded length."""
    work = new_work_dir(spark, "price-topic")
    messages, _ = publish_prices(current_room_prices(spark, folder), work, path=os.path.join(work, "topic"))
    return messages
