"""Streaming laws: micro-batching, restarts and replays do not change the final tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tariffline.operators.records import RECORD_ORDER, payload_price_records
from tariffline.plans.tables import price_table, rate_table
from tariffline.sources.tables import table_path

from .conftest import data_dir

FOLDER = data_dir("odd")


def _split(spark, name, target, parts=4):
    """Store a table as several files so that a file stream sees several micro-batches."""
    spark.read.parquet(table_path(FOLDER, name)).repartition(parts).write.parquet(target)
    return target


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _batches(path):
    return sorted(d for d in os.listdir(path) if d.startswith("batch="))


def test_keyed_table_rows_keep_their_order_columns(spark, scratch):
    records = payload_price_records(spark.read.parquet(table_path(FOLDER, "feed_payloads"))
                                    .select("payload_id", "received_at", "value"))
    table = price_table(os.path.join(scratch, "t"))
    valid = records.where(F.col("reason").isNull()).select(
        "hotel_id", "room_type", *RECORD_ORDER, F.col("amount").alias("price"))
    table.write_batch(valid, 0)
    table.write_batch(valid, 0)  # a retried batch replaces itself
    assert _batches(table.path) == ["batch=0"]
    assert set(table.read(spark).columns) >= {"hotel_id", "room_type", "price", *RECORD_ORDER}


def test_store_batches_write_the_latest_row_per_key_in_bulk(spark, scratch):
    from tariffline.sinks.external import store_batches
    store = os.path.join(scratch, "store")
    # A Parquet folder stands in for the key-value store's data source here.
    write = store_batches(["k"], ["t"], ["v"], {"path": store}, fmt="parquet")
    write(spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("b", 1, 5)], "k string, t int, v int"), 0)
    write(spark.createDataFrame([("a", 3, 30)], "k string, t int, v int"), 1)
    assert _rows(spark.read.parquet(store)) == [("a", 20), ("a", 30), ("b", 5)]
