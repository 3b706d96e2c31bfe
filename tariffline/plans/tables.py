"""Jobs that write the keyed price and rate tables, the price history and the rate topic.

Writes go to a new folder under the session's checkpoint folder (or a caller's
folder), and every job returns what it wrote, read back.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.operators.keyed import latest_by_key, one_per_key
from tariffline.operators.records import RECORD_ORDER, payload_price_records
from tariffline.plans import prices as prices_plan
from tariffline.plans import rates as rates_plan
from tariffline.plans import stays as stays_plan
from tariffline.session import new_work_dir
from tariffline.sinks.keyed_table import KeyedTable, SnapshotTable
from tariffline.sinks.topic import write_topic
from tariffline.sources.tables import (PAYLOADS_A_TASK, RECORDS_A_TASK, deal_out, materialize, read_table,
                                       spread)

ROOM_KEY = ("hotel_id", "room_type")


def price_table(path: str) -> KeyedTable:
    """The keyed price table: latest valid record per (hotel_id, room_type)."""
    return KeyedTable(path, ROOM_KEY, RECORD_ORDER, ("price",))


def rate_table(path: str) -> KeyedTable:
    """The keyed rate table: latest stored message per month."""
    return KeyedTable(path, ("month",), rates_plan.MESSAGE_ORDER, ("rate",))


# --------------------------------------------------------------------------
# Merges into the stored tables
# --------------------------------------------------------------------------

def merge_prices(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the feed's latest valid price per key into the stored price table.

    ``latest`` has ``hotel_id, room_type, price, updated_at``.  A key takes the
    feed price when it is not stored or its feed record is newer than the
    stored ``written_at``; otherwise the stored row stays as it is.
    """
    s = stored.select(*ROOM_KEY, F.col("price").alias("_s_price"), F.col("written_at").alias("_s_at"))
    f = latest.select(*ROOM_KEY, F.col("price").alias("_f_price"), F.col("updated_at").alias("_f_at"))
    merged = s.join(f, list(ROOM_KEY), "full_outer")
    take_feed = F.col("_f_at").isNotNull() & (F.col("_s_at").isNull() | (F.col("_f_at") > F.col("_s_at")))
    return merged.select(
        *ROOM_KEY,
        F.when(take_feed, F.col("_f_price")).otherwise(F.col("_s_price")).cast("decimal(12,2)").alias("price"),
        F.when(take_feed, F.col("_f_at")).otherwise(F.col("_s_at")).alias("written_at"))


def price_changes_between(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Keys of ``merged`` that are new or whose price differs from ``stored``."""
    s = stored.select(*ROOM_KEY, F.col("price").alias("old_price"), F.lit(True).alias("_stored"))
    both = merged.select(*ROOM_KEY, F.col("price").alias("new_price")).join(s, list(ROOM_KEY), "left")
    change = F.when(F.col("_stored").isNull(), F.lit("insert")) \
        .when(~F.col("old_price").eqNullSafe(F.col("new_price")), F.lit("update"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*ROOM_KEY, "old_price", "new_price", "change"))


def run_price_merge(spark: SparkSession, folder: str, target: str) -> SnapshotTable:
    """Merge the feed into the price table at ``target``, which starts as the stored table.

    The feed is parsed once: its records are written to ``<target>_records``
    (valid and rejected, with the reason), the rejects are what the merge
    quarantines, and the latest valid price per key comes from the same file.
    The merged table replaces the current one atomically; running the merge
    again with the same feed gives the same table.
    """
    table = SnapshotTable(target)
    current = (table.read(spark) if table.committed_version(spark) is not None else
               read_table(spark, folder, "stored_prices", "hotel_id", "room_type", "price", "written_at"))
    payloads = spread(prices_plan.load_payloads(spark, folder))
    rejected = F.col("reason").isNotNull()
    records = materialize(
        payload_price_records(payloads).select(
            "payload_id", F.col("pos").cast("int").alias("pos"), "received_at",
            F.when(rejected, F.col("record")).alias("record"), "hotel_id", "room_type", "amount", "reason"),
        target.rstrip("/") + "_records")
    valid = deal_out(records, RECORDS_A_TASK, "payload_id").where(F.col("reason").isNull())
    latest = latest_by_key(valid, ROOM_KEY, RECORD_ORDER, ["amount"])
    feed_prices = latest.select(*ROOM_KEY, F.col("amount").alias("price"),
                                F.col("received_at").alias("updated_at"))
    table.publish(spark, merge_prices(current, feed_prices))
    return table


def merge_rejects(target: str, spark: SparkSession) -> DataFrame:
    """The quarantined records of the last price merge into ``target``."""
    rejects = (spark.read.parquet(target.rstrip("/") + "_records").where(F.col("reason").isNotNull())
               .select("payload_id", "pos", "record", "reason"))
    return one_per_key(rejects, ["payload_id", "pos"])


def price_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's latest valid prices into the stored price table, newer write winning."""
    target = new_work_dir(spark, "price-table")
    return run_price_merge(spark, folder, target).read(spark)


def price_table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change set the price merge applies to the stored table: new rooms and changed prices."""
    stored = read_table(spark, folder, "stored_prices", "hotel_id", "room_type", "price", "written_at")
    merged = merge_prices(stored, prices_plan.current_room_prices(spark, folder))
    return price_changes_between(stored, merged)


def merge_rates(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Months with a stored message take its latest rate; all other stored months stay."""
    s = stored.select("month", F.col("rate").alias("_s_rate"))
    c = current.select("month", F.col("rate").alias("_c_rate"), F.lit(True).alias("_has"))
    return s.join(c, "month", "full_outer").select(
        "month", F.when(F.col("_has"), F.col("_c_rate")).otherwise(F.col("_s_rate")).alias("rate"))


def rate_changes_between(stored: DataFrame, merged: DataFrame) -> DataFrame:
    s = stored.select("month", F.col("rate").alias("old_rate"), F.lit(True).alias("_stored"))
    both = merged.select("month", F.col("rate").alias("new_rate")).join(s, "month", "left")
    change = F.when(F.col("_stored").isNull(), F.lit("insert")) \
        .when(~F.col("old_rate").eqNullSafe(F.col("new_rate")), F.lit("update"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("month", "old_rate", "new_rate", "change"))


def run_rate_merge(spark: SparkSession, folder: str, target: str) -> SnapshotTable:
    """Merge the topic into the rate table at ``target``, which starts as the stored table.

    Messages with a month but no rate go to ``<target>_rejects``.
    """
    table = SnapshotTable(target)
    current = (table.read(spark) if table.committed_version(spark) is not None else
               rates_plan.load_stored_rates(spark, folder))
    decoded = rates_plan.decoded_messages(spark, folder, distinct=True)
    (decoded.where(F.col("month").isNotNull() & F.col("rate").isNull())
     .write.mode("overwrite").parquet(target.rstrip("/") + "_rejects"))
    latest = rates_plan.current_rates(rates_plan.stored_messages(spark, folder, distinct=False))
    table.publish(spark, merge_rates(current, latest))
    return table


def rate_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the current rates from the topic into the stored rate table, by month."""
    return run_rate_merge(spark, folder, new_work_dir(spark, "rate-table")).read(spark)


def rate_table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change set the rate merge applies to the stored rate table."""
    stored = rates_plan.load_stored_rates(spark, folder)
    merged = merge_rates(stored, rates_plan.current_month_rates(spark, folder))
    return rate_changes_between(stored, merged)


# --------------------------------------------------------------------------
# Batched writes into the keyed tables
# --------------------------------------------------------------------------

Batches = Iterable[tuple[int, DataFrame]]


def overlapping_batches(rows: DataFrame, time_col: str) -> list[tuple[int, DataFrame]]:
    """Three writes covering ``rows``, each with its batch id: before the midpoint of
    ``time_col``, from a day before the midpoint on (overlapping the first), and the
    first again, a retry under the same id."""
    bounds = rows.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return [(0, rows)]
    mid = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    first = rows.where(F.col(time_col) < F.lit(mid))
    second = rows.where(F.col(time_col) >= F.lit(mid) - F.expr("INTERVAL 1 DAY"))
    return [(0, first), (1, second), (0, first)]


def write_price_batches(table: KeyedTable, batches: Batches) -> None:
    """Write parsed price records batch by batch: valid ones upserted, the rest rejected.

    Each batch is parsed once and kept until both of its writes are done.
    """
    for batch_id, records in batches:
        batch = records.persist()
        try:
            table.write_batch(batch.where(F.col("reason").isNull())
                              .select(*ROOM_KEY, *RECORD_ORDER, F.col("amount").alias("price")), batch_id)
            table.write_rejects(batch.where(F.col("reason").isNotNull())
                                .select("payload_id", "pos", "record", "reason"), batch_id)
        finally:
            batch.unpersist()


def price_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write parsed price rows in overlapping, repeated batches into the keyed price table."""
    table = price_table(new_work_dir(spark, "price-keyed"))
    write_price_batches(table, (
        (batch_id, payload_price_records(spread(payloads)).withColumn("pos", F.col("pos").cast("int")))
        for batch_id, payloads in overlapping_batches(prices_plan.load_payloads(spark, folder), "received_at")))
    return table.read(spark).select(*ROOM_KEY, "price")


def write_rate_batches(table: KeyedTable, batches: Batches) -> None:
    """Write decoded rate rows batch by batch: rows with a rate upserted, the rest rejected.

    Each batch is decoded once and kept until both of its writes are done.
    """
    for batch_id, rows in batches:
        batch = rows.persist()
        try:
            table.write_batch(batch.where(F.col("rate").isNotNull()), batch_id)
            table.write_rejects(batch.where(F.col("rate").isNull()), batch_id)
        finally:
            batch.unpersist()


def rate_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write decoded rate rows in overlapping, repeated batches into the keyed rate table."""
    rows = rates_plan.decoded_messages(spark, folder, distinct=False).where(F.col("month").isNotNull())
    table = rate_table(new_work_dir(spark, "rate-keyed"))
    write_rate_batches(table, overlapping_batches(rows, "timestamp"))
    return table.read(spark).select("month", "rate")


# --------------------------------------------------------------------------
# Price history
# --------------------------------------------------------------------------

HISTORY_COLUMNS = ("payload_id", "pos", "received_at", "hotel_id", "room_type", "price_text", "price")


def load_price_history(payloads: DataFrame, target: str) -> None:
    """Load every record of ``payloads`` into the table at ``target`` in one pass.

    The table is partitioned by arrival date.  Its ``kind`` is ``history`` for valid
    records, ``rejected`` for invalid ones, which keep their text and reason, and
    ``day`` for one row that marks each loaded day.  Every arrival date present in
    ``payloads`` is replaced as a whole, also when it has no valid record left, so
    loading a day again leaves only what came last.

    Payloads are spread by ranges of date and id before they are parsed: a busy day
    takes many tasks, a task writes into few date folders, and copies of a payload
    meet in one task without another shuffle.  Their number is bounded for each task, which
    sorts its records by date to write them.
    """
    dated = payloads.select("payload_id", "received_at", "value", F.to_date("received_at").alias("arrival_date"))
    tasks = payloads.count() // PAYLOADS_A_TASK + 1
    unique = one_per_key(dated.repartitionByRange(tasks, "arrival_date", "payload_id"), ["arrival_date", "payload_id"])
    valid = F.col("reason").isNull()
    rows = payload_price_records(unique).select(
        "payload_id", F.col("pos").cast("int").alias("pos"), "received_at",
        "hotel_id", "room_type", F.col("price").alias("price_text"), F.col("amount").alias("price"),
        F.when(~valid, F.col("record")).alias("record"), "reason",
        F.when(valid, F.lit("history")).otherwise(F.lit("rejected")).alias("kind"), "arrival_date")
    days = dated.select("arrival_date", F.lit("day").alias("kind")).distinct()
    (rows.unionByName(days, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date").parquet(target))


def read_price_history(spark: SparkSession, target: str) -> DataFrame:
    """The valid records of the history at ``target``."""
    return spark.read.parquet(target).where(F.col("kind") == "history").select(*HISTORY_COLUMNS)


def read_history_rejects(spark: SparkSession, target: str) -> DataFrame:
    """The records that the history at ``target`` could not take, with the reason."""
    return (spark.read.parquet(target).where(F.col("kind") == "rejected")
            .select("payload_id", "pos", "record", "reason"))


def price_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-load every valid feed record into a date-partitioned history."""
    target = new_work_dir(spark, "price-history")
    load_price_history(prices_plan.load_payloads(spark, folder), target)
    return read_price_history(spark, target)


# --------------------------------------------------------------------------
# Rate topic
# --------------------------------------------------------------------------

def publish_stay_rates(spark: SparkSession, folder: str, topic_path: str,
                       topic: str = rates_plan.RATE_TOPIC) -> DataFrame:
    """Compute each dated stay's seasonal rate message and publish it to ``topic_path``."""
    messages = stays_plan.rate_message_encode(spark, folder)
    write_topic(messages, topic, fmt="files", path=topic_path)
    return messages


def seasonal_rate_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seasonal rate of each dated stay and publish it as a keyless JSON message."""
    return publish_stay_rates(spark, folder, os.path.join(new_work_dir(spark, "rate-topic"), "topic"))


def rate_topic_write(spark: SparkSession, folder: str) -> DataFrame:
    """Publish encoded rate messages to an empty topic and read back what it holds."""
    topic_path = os.path.join(new_work_dir(spark, "rate-topic"), "topic")
    publish_stay_rates(spark, folder, topic_path)
    return spark.read.parquet(topic_path).select("key", "value", "topic")


# --------------------------------------------------------------------------
# DuckDB statements of the same jobs
# --------------------------------------------------------------------------

_MERGED_PRICES_SQL = prices_plan.FEED_RECORDS_SQL.rstrip() + """,
merged AS (
  SELECT coalesce(s.hotel_id, c.hotel_id) AS hotel_id, coalesce(s.room_type, c.room_type) AS room_type,
         CASE WHEN c.updated_at IS NOT NULL AND (s.written_at IS NULL OR c.updated_at > s.written_at)
              THEN c.price ELSE s.price END AS price,
         CASE WHEN c.updated_at IS NOT NULL AND (s.written_at IS NULL OR c.updated_at > s.written_at)
              THEN c.updated_at ELSE s.written_at END AS written_at
  FROM stored_prices s FULL OUTER JOIN current_prices c
    ON s.hotel_id = c.hotel_id AND s.room_type = c.room_type
)
"""

PRICE_TABLE_MERGE_SQL = _MERGED_PRICES_SQL + "SELECT * FROM merged"

PRICE_TABLE_CHANGES_SQL = _MERGED_PRICES_SQL + """
SELECT m.hotel_id, m.room_type, s.price AS old_price, m.price AS new_price,
       CASE WHEN s.hotel_id IS NULL THEN 'insert' ELSE 'update' END AS change
FROM merged m LEFT JOIN stored_prices s ON s.hotel_id = m.hotel_id AND s.room_type = m.room_type
WHERE s.hotel_id IS NULL OR s.price IS DISTINCT FROM m.price
"""

PRICE_TABLE_WRITE_SQL = prices_plan.FEED_RECORDS_SQL + \
    "SELECT hotel_id, room_type, price FROM current_prices"

PRICE_HISTORY_LOAD_SQL = prices_plan.FEED_RECORDS_SQL + """
SELECT payload_id, pos, received_at, hotel_id, room_type, price AS price_text, amount AS price
FROM valid
"""

_MERGED_RATES_SQL = rates_plan.TOPIC_MESSAGES_SQL.rstrip() + """,
merged AS (
  SELECT coalesce(c.month, s.month) AS month, CASE WHEN c.month IS NOT NULL THEN c.rate ELSE s.rate END AS rate
  FROM stored_rates s FULL OUTER JOIN current_rates c ON s.month = c.month
)
"""

RATE_TABLE_MERGE_SQL = _MERGED_RATES_SQL + "SELECT * FROM merged"

RATE_TABLE_CHANGES_SQL = _MERGED_RATES_SQL + """
SELECT m.month, s.rate AS old_rate, m.rate AS new_rate,
       CASE WHEN s.month IS NULL THEN 'insert' ELSE 'update' END AS change
FROM merged m LEFT JOIN stored_rates s ON s.month = m.month
WHERE s.month IS NULL OR s.rate IS DISTINCT FROM m.rate
"""

RATE_TABLE_WRITE_SQL = rates_plan.TOPIC_MESSAGES_SQL + "SELECT * FROM current_rates"

SEASONAL_RATE_PUBLISH_SQL = stays_plan.RATE_MESSAGE_ENCODE_SQL

RATE_TOPIC_WRITE_SQL = stays_plan.STAYS_SQL + """
SELECT CAST(NULL AS BLOB) AS key, encode('{"month":' || month || ',"rate":' || rate || '}') AS value,
       'room-rates' AS topic
FROM rated WHERE month IS NOT NULL AND rate IS NOT NULL
"""
