"""Batch jobs over the rate topic (``rate_topic``) and the stored rate table.

Only messages of the rate topic count; rows of other topics (a canary topic
shares the dump) are dropped by a filter that reaches the Parquet scan.  A row
repeated at one ``(topic, partition, offset)`` is a copy: jobs that count
messages drop copies on the narrow decoded rows (one shuffle of a few fixed-
width columns), while latest-by-order and distinct results need no copy removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffline.functions import rates as fr
from tariffline.operators.keyed import latest_by_key, one_per_key
from tariffline.sources.tables import read_table

RATE_TOPIC = "room-rates"
# The topic whose deliveries were recorded (``rate_topic_deliveries``).
LIVE_RATE_TOPIC = "room-rates-live"
MESSAGE_KEY = ("topic", "partition", "offset")
MESSAGE_ORDER = ("timestamp", "partition", "offset")

# Default allowed lateness of ``late_rate_messages``.
DEFAULT_ALLOWED_LATENESS = "10 minutes"


def load_topic(spark: SparkSession, folder: str, *columns: str, topic: str = RATE_TOPIC) -> DataFrame:
    """Rows of one topic from the stored topic dump (all seven columns by default)."""
    cols = columns or ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
    df = read_table(spark, folder, "rate_topic", *dict.fromkeys([*cols, "topic"]))
    return df.where(F.col("topic") == F.lit(topic)).select(*cols)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``month`` and ``rate`` decoded from the JSON ``value``; batches and streams alike.

    The message is parsed inside a one-row ``inline`` generator, which the optimizer
    does not look through: both fields, and filters on them, read that one parse.
    """
    others = list(messages.columns)
    parsed = messages.select(*others, F.inline(F.array(F.struct(
        fr.parse_rate_message("value").alias("_parsed")))))
    return parsed.select(*others, *fr.rate_fields("_parsed"))


def decoded_messages(spark: SparkSession, folder: str, distinct: bool) -> DataFrame:
    """``partition, offset, timestamp, month, rate`` of the rate topic's messages."""
    decoded = decode_messages(load_topic(spark, folder, "partition", "offset", "timestamp", "value"))
    narrow = decoded.select("partition", "offset", "timestamp", "month", "rate")
    return one_per_key(narrow, ["partition", "offset"]) if distinct else narrow


def stored_messages(spark: SparkSession, folder: str, distinct: bool) -> DataFrame:
    """Messages the rate job stores: month and rate both present, no range check."""
    return decoded_messages(spark, folder, distinct).where(
        F.col("month").isNotNull() & F.col("rate").isNotNull())


def rate_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each rate message into a nullable month and rate with a fixed schema."""
    return decoded_messages(spark, folder, distinct=True)


def rate_month_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded rate messages that carry a month: the only row filter of the rate job."""
    return decoded_messages(spark, folder, distinct=True).where(F.col("month").isNotNull())


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages the rate job does not store: ``no_month``, else ``no_rate``."""
    decoded = decode_messages(messages.select("partition", "offset", "value"))
    reason = (F.when(F.col("month").isNull(), F.lit("no_month"))
              .when(F.col("rate").isNull(), F.lit("no_rate")))
    rejects = (decoded.withColumn("reason", reason).where(F.col("reason").isNotNull())
               .select("partition", "offset", "value", "reason"))
    return one_per_key(rejects, ["partition", "offset"])


def rate_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the rate topic: messages not stored, with the reason."""
    return message_rejects(load_topic(spark, folder, "partition", "offset", "value"))


def current_rates(stored: DataFrame) -> DataFrame:
    """Latest stored rate per month by (timestamp, partition, offset)."""
    return latest_by_key(stored, ["month"], MESSAGE_ORDER, ["rate"]).select("month", "rate")


def current_month_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The current rate of each month from the whole retained topic, in one batch."""
    return current_rates(stored_messages(spark, folder, distinct=False))


def outdated_rates(deliveries: DataFrame) -> DataFrame:
    """Months whose last written rate is not the one of their newest message.

    ``deliveries`` may repeat messages: a store in which the last write wins then holds
    an older rate.  Rates that happen to be equal are left out.
    """
    decoded = decode_messages(deliveries.select("delivered_at", "delivery_id", *MESSAGE_ORDER, "value"))
    stored = decoded.where(F.col("month").isNotNull() & F.col("rate").isNotNull())
    written = F.struct("rate", "delivered_at", "offset")
    return (stored.groupBy("month").agg(
        F.max_by(written, F.struct("delivered_at", "delivery_id")).alias("held"),
        F.max_by(written, F.struct(*MESSAGE_ORDER)).alias("newest"))
        .where(F.col("held.rate") != F.col("newest.rate"))
        .select("month", F.col("held.rate").alias("stored_rate"), F.col("held.delivered_at").alias("written_at"),
                F.col("newest.rate").alias("newest_rate")))


def outdated_store_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a replay of the live topic left an older rate in the store."""
    deliveries = read_table(spark, folder, "rate_topic_deliveries")
    return outdated_rates(deliveries.where(F.col("topic") == F.lit(LIVE_RATE_TOPIC)))


def month_summary(stored: DataFrame) -> DataFrame:
    """Per month: messages, distinct rates, min/max/mean and the current rate."""
    per_rate = stored.groupBy("month", "rate").agg(
        F.count("*").alias("n"),
        F.max(F.struct(*MESSAGE_ORDER)).alias("_last"))
    return per_rate.groupBy("month").agg(
        F.sum("n").alias("messages"),
        F.count("*").alias("distinct_rates"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        (F.sum(F.col("rate") * F.col("n")) / F.sum("n")).alias("avg_rate"),
        F.max_by("rate", "_last").alias("current_rate"))


def monthly_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: how many rates were published, their spread and the current one."""
    return month_summary(stored_messages(spark, folder, distinct=True))


def month_quartiles(stored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: exact message count and approximate quartiles of the rates."""
    q = F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy)
    return stored.groupBy("month").agg(F.count("*").alias("messages"), q.alias("_q")).select(
        "month", "messages", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def rate_quantiles_by_month_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of published rates per month."""
    return month_quartiles(stored_messages(spark, folder, distinct=True))


def distinct_rate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The rate table under the key (month, rate): every distinct stored pair."""
    return stored_messages(spark, folder, distinct=False).select("month", "rate").distinct()


def rule_violations(stored: DataFrame) -> DataFrame:
    """Stored messages whose month is not a calendar month or whose rate is off its season range."""
    c = fr.season_coefficient("month").cast("double")
    bad_month = ~F.col("month").between(1, 12)
    off_range = (F.col("rate") < c / 100) | (F.col("rate") > c * 2 / 100)
    reason = F.when(bad_month, F.lit("bad_month")).when(off_range, F.lit("off_range"))
    return (stored.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("partition", "offset", "month", "rate", "reason"))


def rate_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rate messages breaking the calendar or their month's seasonal range."""
    return rule_violations(stored_messages(spark, folder, distinct=True))


def lagging_messages(messages: DataFrame, allowed: str = DEFAULT_ALLOWED_LATENESS,
                     block: int = 1 << 20) -> DataFrame:
    """Messages whose create time is more than ``allowed`` before the highest
    create time at lower offsets of the same partition.

    The running maximum per partition is computed in offset blocks of
    ``block`` offsets: one window per (partition, block) plus a prefix maximum
    over the small per-block series, so a topic partition is never handled
    by a single task.
    """
    # Copies of a message carry its own timestamp, so they never make it late;
    # they only repeat output rows, which are dropped at the end.
    rows = messages.select("partition", "offset", "timestamp") \
        .withColumn("_block", F.floor(F.col("offset") / F.lit(block)))
    in_block = (Window.partitionBy("partition", "_block").orderBy("offset")
                .rowsBetween(Window.unboundedPreceding, -1))
    per_block = rows.groupBy("partition", "_block").agg(F.max("timestamp").alias("_block_high"))
    before = (Window.partitionBy("partition").orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_block.select("partition", "_block",
                             F.max("_block_high").over(before).alias("_carry"))
    high = F.greatest(F.col("_in_block"), F.col("_carry"))
    lag_us = F.unix_micros(high) - F.unix_micros("timestamp")
    late = (rows.withColumn("_in_block", F.max("timestamp").over(in_block))
            .join(carry, ["partition", "_block"], "inner")
            .withColumn("high", high)
            .where(F.col("high") > F.col("timestamp") + F.expr(f"INTERVAL {allowed}"))
            .select("partition", "offset", "timestamp",
                    (lag_us / F.lit(1e6)).cast("double").alias("lag_seconds")))
    return one_per_key(late, ["partition", "offset"])


def late_rate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rate messages whose create time lags behind earlier offsets of their partition."""
    return lagging_messages(load_topic(spark, folder, "partition", "offset", "timestamp"))


def offset_gaps(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Runs of offsets between two messages of a topic partition that no message has.

    Offsets are cut into blocks of ``block``: gaps inside a block come from a window
    over it, gaps between blocks from the series of each block's ends, so a busy
    partition is never ordered by a single task.
    """
    at = messages.select("topic", "partition", "offset", F.floor(F.col("offset") / F.lit(block)).alias("_block"))
    inside = at.withColumn("_before", F.lag("offset").over(
        Window.partitionBy("topic", "partition", "_block").orderBy("offset")))
    ends = at.groupBy("topic", "partition", "_block").agg(F.min("offset").alias("offset"), F.max("offset").alias("_high"))
    between = ends.withColumn("_before", F.lag("_high").over(Window.partitionBy("topic", "partition").orderBy("_block")))
    columns = ["topic", "partition", "offset", "_before"]
    return (inside.select(columns).unionByName(between.select(columns))
            .where(F.col("offset") > F.col("_before") + 1)
            .select("topic", "partition", (F.col("_before") + 1).alias("first_missing"),
                    (F.col("offset") - 1).alias("last_missing"),
                    (F.col("offset") - F.col("_before") - 1).alias("missing")))


def rate_topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Rate messages lost before the topic was stored: the missing offsets of each partition."""
    tables = [read_table(spark, folder, name, "topic", "partition", "offset")
              for name in ("rate_topic", "rate_topic_deliveries")]
    return offset_gaps(tables[0].unionByName(tables[1]))


def load_stored_rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_rates", "month", "rate")


# --------------------------------------------------------------------------
# DuckDB statements of the same jobs
# --------------------------------------------------------------------------

# Distinct messages of the rate topic, decoded.
TOPIC_MESSAGES_SQL = r"""
WITH messages AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value,
         decode(value) AS text
  FROM rate_topic WHERE topic = 'room-rates'
), json_objects AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS obj
  FROM messages
), decoded AS (
  SELECT partition, "offset", "timestamp", value,
         CASE WHEN json_type(obj, '$.month') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(obj, '$.month') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(obj, '$.month') AS INTEGER) END AS month,
         CASE WHEN json_type(obj, '$.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(obj, '$.rate') AS DOUBLE) END AS rate
  FROM json_objects
), stored AS (
  SELECT * FROM decoded WHERE month IS NOT NULL AND rate IS NOT NULL
), current_rates AS (
  SELECT month, rate FROM stored
  QUALIFY row_number() OVER (PARTITION BY month ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
)
"""

RATE_TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, partition, before + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - before - 1 AS missing
FROM (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS before
      FROM (SELECT topic, partition, "offset" FROM rate_topic
            UNION SELECT topic, partition, "offset" FROM rate_topic_deliveries))
WHERE "offset" > before + 1
"""

# The same messages and steps for the recorded deliveries, each delivery a row of its own.
LIVE_MESSAGES_SQL = (TOPIC_MESSAGES_SQL
                     .replace('SELECT DISTINCT ON (partition, "offset") partition', 'SELECT delivery_id, delivered_at, partition')
                     .replace('SELECT partition, "offset", "timestamp", value,', 'SELECT delivery_id, delivered_at, partition, "offset", "timestamp",')
                     .replace("FROM rate_topic WHERE topic = 'room-rates'", "FROM rate_topic_deliveries WHERE topic = 'room-rates-live'"))

OUTDATED_STORE_RATES_SQL = LIVE_MESSAGES_SQL + """
SELECT month, arg_max(rate, (delivered_at, delivery_id)) AS stored_rate, max(delivered_at) AS written_at,
       arg_max(rate, ("timestamp", partition, "offset")) AS newest_rate
FROM stored GROUP BY month HAVING stored_rate <> newest_rate
"""

RATE_MESSAGE_DECODE_SQL = TOPIC_MESSAGES_SQL + \
    'SELECT partition, "offset", "timestamp", month, rate FROM decoded'

RATE_MONTH_FILTER_SQL = TOPIC_MESSAGES_SQL + \
    'SELECT partition, "offset", "timestamp", month, rate FROM decoded WHERE month IS NOT NULL'

RATE_MESSAGE_REJECTS_SQL = TOPIC_MESSAGES_SQL + """
SELECT partition, "offset", value,
       CASE WHEN month IS NULL THEN 'no_month' ELSE 'no_rate' END AS reason
FROM decoded WHERE month IS NULL OR rate IS NULL
"""

CURRENT_MONTH_RATES_SQL = TOPIC_MESSAGES_SQL + "SELECT * FROM current_rates"

MONTHLY_RATE_SUMMARY_SQL = TOPIC_MESSAGES_SQL + """
SELECT s.month, count(*) AS messages, count(DISTINCT s.rate) AS distinct_rates,
       min(s.rate) AS min_rate, max(s.rate) AS max_rate, avg(s.rate) AS avg_rate,
       any_value(c.rate) AS current_rate
FROM stored s JOIN current_rates c USING (month) GROUP BY s.month
"""

DISTINCT_RATE_PAIRS_SQL = TOPIC_MESSAGES_SQL + "SELECT DISTINCT month, rate FROM stored"

RATE_RULE_VIOLATIONS_SQL = TOPIC_MESSAGES_SQL + """
SELECT partition, "offset", month, rate,
       CASE WHEN month NOT BETWEEN 1 AND 12 THEN 'bad_month' ELSE 'off_range' END AS reason
FROM (SELECT *, CASE WHEN month IN (6, 7, 8) THEN 150 WHEN month IN (5, 9, 12) THEN 120
                     ELSE 100 END AS c FROM stored)
WHERE month NOT BETWEEN 1 AND 12 OR rate < CAST(c AS DOUBLE) / 100 OR rate > CAST(2 * c AS DOUBLE) / 100
"""

LATE_RATE_MESSAGES_SQL = TOPIC_MESSAGES_SQL + """
SELECT partition, "offset", "timestamp",
       CAST(epoch_us(high) - epoch_us("timestamp") AS DOUBLE) / 1e6 AS lag_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM messages)
WHERE high > "timestamp" + INTERVAL 10 MINUTE
"""
