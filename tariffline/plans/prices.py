"""Batch jobs over the price feed (``feed_payloads``).

Every job reads the payload table, splits payloads into records, parses and
validates them, and then reduces.  Payload rows that repeat one ``payload_id``
are copies of one delivery: jobs whose result counts rows drop the copies,
after the parsing where the result of a payload is smaller than its text, while
jobs whose result is a latest-by-order or a min/max are unaffected by copies
and skip that shuffle.

Each ``*_SQL`` constant is the same job written for DuckDB over the stored
tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffline.functions import feed as ff
from tariffline.operators.keyed import latest_by_key, one_per_key
from tariffline.operators.records import (RECORD_ORDER, hotel_counts, parse_records, rejected_records,
                                          split_payloads, valid_records, valid_rows)
from tariffline.operators.series import value_changes
from tariffline.sources.tables import PAYLOADS_A_TASK, deal_out, read_table, spread

ROOM_KEY = ("hotel_id", "room_type")

# Default moment of ``prices_as_of``.
DEFAULT_AS_OF = dt.datetime(2026, 4, 15, 0, 0, 0, tzinfo=dt.timezone.utc)

# Default allowed delivery delay of ``late_payloads``.
DEFAULT_ALLOWED_DELAY = "1 hour"


def load_payloads(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """The payload columns the record jobs need, plus ``extra`` ones."""
    return read_table(spark, folder, "feed_payloads", "payload_id", "received_at", "value", *extra)


def unique_payloads(payloads: DataFrame) -> DataFrame:
    """One row per delivered payload."""
    return one_per_key(payloads, ["payload_id"])


# --------------------------------------------------------------------------
# Records
# --------------------------------------------------------------------------

def feed_records(payloads: DataFrame) -> DataFrame:
    """``payload_id, pos, record`` for every record of every distinct payload."""
    return split_payloads(unique_payloads(payloads.select("payload_id", "value"))) \
        .select("payload_id", F.col("pos").cast("int").alias("pos"), "record")


def price_feed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each payload into its ``;``-terminated records, with 0-based positions."""
    return feed_records(load_payloads(spark, folder))


def parsed_records(payloads: DataFrame) -> DataFrame:
    """``payload_id, pos, hotel_id, room_type, price``: fields by position, untrimmed."""
    return parse_records(feed_records(payloads)).select(
        "payload_id", "pos", "hotel_id", "room_type", "price")


def price_record_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each record into hotel, room and price strings by position."""
    return parsed_records(load_payloads(spark, folder))


def record_rejects(payloads: DataFrame) -> DataFrame:
    """Records that cannot be stored, with the first reason that applies."""
    rejects = rejected_records(spread(payloads.select("payload_id", "value")))
    # Copies of a payload repeat its rejects, which are far fewer than the texts.
    return one_per_key(rejects.select("payload_id", F.col("pos").cast("int").alias("pos"), "record", "reason"),
                       ["payload_id", "pos"])


def price_record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the feed: every record that cannot be stored and why."""
    return record_rejects(load_payloads(spark, folder))


def storable_records(payloads: DataFrame, distinct: bool) -> DataFrame:
    """Valid records with ``received_at, payload_id, pos, hotel_id, room_type, price, amount``.

    ``distinct`` drops payload copies first (its shuffle also spreads the
    parsing over all tasks); jobs insensitive to copies pass False, and their
    scan is spread instead when it has fewer splits than the cluster has slots.
    """
    base = payloads.select("payload_id", "received_at", "value")
    base = unique_payloads(base) if distinct else spread(base)
    return valid_records(base).withColumn("pos", F.col("pos").cast("int"))


# --------------------------------------------------------------------------
# Current prices and their history
# --------------------------------------------------------------------------

def current_prices(payloads: DataFrame) -> DataFrame:
    """Latest valid price per exact (hotel_id, room_type), ordered by arrival, payload, position."""
    dealt = deal_out(payloads.select("payload_id", "received_at", "value"), PAYLOADS_A_TASK, "payload_id")
    latest = latest_by_key(storable_records(dealt, distinct=False), ROOM_KEY,
                           RECORD_ORDER, ["amount"])
    return latest.select("hotel_id", "room_type", F.col("amount").alias("price"),
                         F.col("received_at").alias("updated_at"))


def current_room_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The current price of every room type at every hotel, from a feed that repeats itself."""
    return current_prices(load_payloads(spark, folder))


def prices_at(payloads: DataFrame, moment: dt.datetime) -> DataFrame:
    """The price table as it stood at ``moment``: only records received at or before it count."""
    early = payloads.where(F.col("received_at") <= F.lit(moment))
    return current_prices(early)


def prices_as_of(spark: SparkSession, folder: str, moment: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The price table rebuilt from the feed as it stood at ``moment`` (arrival time)."""
    return prices_at(load_payloads(spark, folder), moment)


def price_changes(payloads: DataFrame, bucket: str = "day") -> DataFrame:
    """Change log: per room, the first valid record and every record whose amount changed."""
    records = storable_records(payloads, distinct=False).select(*ROOM_KEY, *RECORD_ORDER, "amount")
    changes = value_changes(records, ROOM_KEY, RECORD_ORDER, "amount", bucket=bucket)
    return changes.select("payload_id", "pos", "hotel_id", "room_type",
                          F.col("received_at").alias("changed_at"),
                          F.col("old_amount").alias("old_price"),
                          F.col("amount").alias("new_price"))


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """The repetitive feed turned into a change log of actual price changes."""
    return price_changes(load_payloads(spark, folder))


def price_volatility(changes: DataFrame) -> DataFrame:
    """Per hotel room: price changes, lowest and highest price, and the largest single swing.

    Works on the change log, whose rows are every price level a room went
    through, so it is much smaller than the records it summarises.
    """
    swing = F.abs(F.col("new_price") - F.col("old_price"))
    return changes.groupBy("hotel_id", "room_type").agg(
        F.count("old_price").alias("changes"),
        F.min("new_price").alias("min_price"),
        F.max("new_price").alias("max_price"),
        F.max(swing).cast("decimal(12,2)").alias("largest_swing"))


def room_price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how far each room's price moved over the feed period."""
    return price_volatility(price_change_history(spark, folder))


def changes_by_day(changes: DataFrame) -> DataFrame:
    """Per hotel room and day of arrival, how often the price changed; a room's first
    price is no change."""
    return (changes.where(F.col("old_price").isNotNull())
            .groupBy("hotel_id", "room_type", F.to_date("changed_at").alias("day"))
            .agg(F.count("*").alias("changes")))


def daily_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes per hotel room and day, to spot rooms whose price flips within a day."""
    return changes_by_day(price_change_history(spark, folder))


# Default age of ``stale_room_prices``: a room not re-sent for a week.
DEFAULT_STALE_AFTER_DAYS = 7


def stale_prices(payloads: DataFrame, days: int = DEFAULT_STALE_AFTER_DAYS) -> DataFrame:
    """Current prices last received more than ``days`` before the newest arrival in the feed.

    Hotels resend their whole catalog, so a room whose price stops arriving
    has usually been dropped from it; the price table still holds it.  The
    newest arrival is one scalar, computed by an aggregate and read back.
    """
    newest = payloads.agg(F.max("received_at")).first()[0]
    current = current_prices(payloads)
    if newest is None:
        return current.select(*ROOM_KEY, "price", "updated_at",
                              F.lit(None).cast("double").alias("age_days")).limit(0)
    age = (F.unix_micros(F.lit(newest)) - F.unix_micros("updated_at")) / F.lit(86_400e6)
    return (current.withColumn("age_days", age.cast("double"))
            .where(F.col("updated_at") < F.lit(newest) - F.expr(f"INTERVAL {int(days)} DAYS")))


def stale_room_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms whose current price has not been re-sent for a week before the newest arrival."""
    return stale_prices(load_payloads(spark, folder))


# --------------------------------------------------------------------------
# Summaries of the current prices
# --------------------------------------------------------------------------

def hotel_summary(prices: DataFrame) -> DataFrame:
    """Per hotel: priced rooms, min/max/mean current price and last update."""
    return prices.groupBy("hotel_id").agg(
        F.count("*").alias("rooms"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.max("updated_at").alias("last_update"))


def hotel_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel, the number of priced rooms and the spread of their current prices."""
    return hotel_summary(current_room_prices(spark, folder))


def room_type_summary(prices: DataFrame) -> DataFrame:
    """Per exact room type: hotels pricing it, min/max and exact median current price."""
    return prices.groupBy("room_type").agg(
        F.count("*").alias("hotels"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.median(F.col("price").cast("double")).cast("double").alias("median_price"))


def room_type_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per room type name, how many hotels price it and the spread of their current prices."""
    return room_type_summary(current_room_prices(spark, folder))


# --------------------------------------------------------------------------
# Feed volume and quality
# --------------------------------------------------------------------------

def top_senders(payloads: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` hotels by valid records (ties by hotel_id), with distinct payloads."""
    counts = hotel_counts(spread(payloads.select("payload_id", "value")))
    per_payload = one_per_key(counts.select("payload_id", F.inline("hotels")), ["payload_id", "hotel_id"])
    per_hotel = per_payload.groupBy("hotel_id").agg(
        F.sum("valid").alias("valid_records"), F.count("*").alias("payloads"))
    ranked = per_hotel.orderBy(F.col("valid_records").desc(), F.col("hotel_id")).limit(top)
    order = Window.orderBy(F.col("valid_records").desc(), F.col("hotel_id"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "hotel_id", "valid_records", "payloads")


def busiest_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """The ten hotels that send the most valid price records."""
    return top_senders(load_payloads(spark, folder))


def payload_profile(payloads: DataFrame) -> DataFrame:
    """Per payload: records carried, how many are valid, rejected, and distinct valid hotels."""
    counts = hotel_counts(spread(payloads.select("payload_id", "source_host", "received_at", "value")))
    return one_per_key(counts.select(
        "payload_id", "source_host", "received_at", F.col("records").cast("bigint").alias("records"),
        F.col("valid").cast("bigint").alias("valid"),
        (F.col("records") - F.col("valid")).cast("bigint").alias("rejected"),
        F.size("hotels").cast("bigint").alias("hotels")), ["payload_id"])


def feed_payload_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many records each received payload carried, could be stored and were rejected."""
    return payload_profile(load_payloads(spark, folder, "source_host"))


def source_summary(payloads: DataFrame) -> DataFrame:
    """Per sending host: payloads, NULL payloads, records, valid, rejected, hotels, period.

    A payload gives one row for each of its hotels, and the first of them also
    carries the payload's own counts.
    """
    base = payloads.select("payload_id", "source_host", "received_at", F.col("value").isNull().alias("is_null"), "value")
    counts = hotel_counts(spread(base))
    rows = counts.select("payload_id", "source_host", "received_at", "is_null", "records", "valid",
                         F.posexplode_outer("hotels").alias("_no", "_hotel"))
    once = one_per_key(rows.withColumn("_no", F.coalesce("_no", F.lit(0))), ["payload_id", "_no"])
    first = F.col("_no") == 0
    return once.groupBy("source_host").agg(
        F.count(F.when(first, 1)).alias("payloads"),
        F.count(F.when(first & F.col("is_null"), 1)).alias("null_payloads"),
        F.sum(F.when(first, F.col("records"))).alias("records"),
        F.sum(F.when(first, F.col("valid"))).alias("valid"),
        F.sum(F.when(first, F.col("records") - F.col("valid"))).alias("rejected"),
        F.count_distinct("_hotel.hotel_id").alias("hotels"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def feed_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sending host: volume, rejects, hotels and activity period."""
    return source_summary(load_payloads(spark, folder, "source_host"))


def resent_payloads(payloads: DataFrame) -> DataFrame:
    """Identical payload texts received in two or more distinct payloads.

    Texts are grouped by their SHA-256 digest rather than the text itself, so
    the shuffle moves 32 bytes per payload instead of the whole text; copies of
    one ``payload_id`` are counted once by a distinct count.
    """
    texts = payloads.where(F.col("value").isNotNull()).select(
        "payload_id", "source_host", "received_at",
        F.unhex(F.sha2(ff.strip_final_newline("value"), 256)).alias("digest"))
    grouped = texts.groupBy("digest").agg(
        F.min_by("payload_id", F.struct("received_at", "payload_id")).alias("first_payload_id"),
        F.count_distinct("payload_id").alias("sends"),
        F.count_distinct("source_host").alias("hosts"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return grouped.where(F.col("sends") >= 2).drop("digest")


def repeated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Resent payloads: identical texts received more than once, how often and when."""
    return resent_payloads(load_payloads(spark, folder, "source_host"))


def payload_conflicts(payloads: DataFrame) -> DataFrame:
    """Rooms priced twice with different amounts in one payload, and the amount that holds."""
    parsed = valid_rows(spread(payloads.select("payload_id", "value")))
    rows = F.col("rows")

    def same_room(one, other):
        return ((one["hotel_id"] == other["hotel_id"]) & (one["room_type"] == other["room_type"])).eqNullSafe(True)

    # Rows are sorted by room, so a room priced twice has a neighbour; few rooms do.
    repeated = F.filter(rows, lambda r, i: same_room(F.get(rows, i - 1), r) | same_room(F.get(rows, i + 1), r))
    records = one_per_key(parsed.select("payload_id", F.inline(repeated)), ["payload_id", "pos"])
    grouped = records.groupBy("payload_id", "hotel_id", "room_type").agg(
        F.count("*").alias("records"),
        F.min("amount").alias("_lo"), F.max("amount").alias("_hi"),
        F.max_by("amount", "pos").alias("kept"))
    return grouped.where(F.col("_lo") != F.col("_hi")).drop("_lo", "_hi")


def in_payload_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms priced twice with different amounts inside a single payload."""
    return payload_conflicts(load_payloads(spark, folder))


def delayed_payloads(payloads: DataFrame, allowed: str = DEFAULT_ALLOWED_DELAY) -> DataFrame:
    """Payloads received more than ``allowed`` after their sender stamped them."""
    late = payloads.where(F.col("sent_at").isNotNull()
                          & (F.col("received_at") > F.col("sent_at") + F.expr(f"INTERVAL {allowed}")))
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    return unique_payloads(late.select("payload_id", "source_host", "sent_at", "received_at")) \
        .withColumn("delay_seconds", delay.cast("double"))


def late_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Price payloads delivered long after their sender stamped them."""
    payloads = read_table(spark, folder, "feed_payloads", "payload_id", "source_host",
                          "sent_at", "received_at")
    return delayed_payloads(payloads)


# --------------------------------------------------------------------------
# Sketches
# --------------------------------------------------------------------------

def distinct_keys_estimate(payloads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct (hotel, room) keys and hotels with a valid price."""
    records = storable_records(payloads, distinct=False)
    return records.agg(
        F.approx_count_distinct(F.struct("hotel_id", "room_type"), rsd).alias("room_keys"),
        F.approx_count_distinct("hotel_id", rsd).alias("hotels"))


def distinct_room_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct hotel-room keys and hotels with a valid price."""
    return distinct_keys_estimate(load_payloads(spark, folder))


def room_type_quantiles(payloads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per exact room type: exact record count and approximate median and 90th percentile."""
    records = storable_records(payloads, distinct=True)
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return records.groupBy("room_type").agg(F.count("*").alias("records"), q.alias("_q")) \
        .select("room_type", "records",
                F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
                F.col("_q")[1].cast("decimal(12,2)").alias("p90"))


def room_type_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of valid feed prices per room type."""
    return room_type_quantiles(load_payloads(spark, folder))


# --------------------------------------------------------------------------
# Re-export
# --------------------------------------------------------------------------

def encode_price_feed(prices: DataFrame) -> DataFrame:
    """One payload per hotel: its rows in code-point order of room_type as ``hotel,room,price;``.

    A field holding ``,`` or ``;`` cannot be written in the unescaped format and
    fails the job.
    """
    bad = ff.has_separator("hotel_id") | ff.has_separator("room_type")
    checked = prices.withColumn("_record", F.when(
        bad, F.raise_error(F.lit("price feed field holds ',' or ';'")).cast("string"))
        .otherwise(ff.feed_record("hotel_id", "room_type", ff.price_text("price"))))
    grouped = checked.groupBy("hotel_id").agg(
        F.array_sort(F.collect_list(F.struct("room_type", "_record"))).alias("_rows"))
    return grouped.select("hotel_id", F.array_join(F.col("_rows._record"), "").alias("value"))


def price_feed_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Re-export the current prices as one price-feed payload per hotel."""
    return encode_price_feed(current_room_prices(spark, folder))


# --------------------------------------------------------------------------
# DuckDB statements of the same jobs
# --------------------------------------------------------------------------

# Distinct payloads, their records and the parsed, validated fields.
FEED_RECORDS_SQL = r"""
WITH payloads AS (
  SELECT DISTINCT ON (payload_id) payload_id, source_host, received_at, sent_at,
         regexp_replace(value, '\n$', '') AS value
  FROM feed_payloads
), record_lists AS (
  SELECT *, CASE WHEN value IS NULL THEN []::VARCHAR[]
                 WHEN value = '' THEN ['']
                 WHEN rtrim(value, ';') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ';'), ';') END AS recs
  FROM payloads
), records AS (
  SELECT payload_id, source_host, received_at,
         CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS pos, unnest(recs) AS record
  FROM record_lists
), parsed AS (
  SELECT *, string_split(record, ',')[1] AS hotel_id, string_split(record, ',')[2] AS room_type,
         string_split(record, ',')[3] AS price
  FROM records
), checked AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'),
                                         '[+-]?[0-9]+(\.[0-9]+)?')
                 THEN round(TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 2)
            END AS rounded
  FROM parsed
), classified AS (
  SELECT *, CASE WHEN abs(rounded) < 10000000000 THEN CAST(rounded AS DECIMAL(12,2)) END AS amount,
         CASE WHEN hotel_id IS NULL OR hotel_id = '' THEN 'empty_hotel'
              WHEN room_type IS NULL OR room_type = '' THEN 'missing_room'
              WHEN price IS NULL THEN 'missing_price'
              WHEN rounded IS NULL OR abs(rounded) >= 10000000000 THEN 'bad_price' END AS reason
  FROM checked
), valid AS (
  SELECT * FROM classified WHERE reason IS NULL
), current_prices AS (
  SELECT hotel_id, room_type, amount AS price, received_at AS updated_at
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY hotel_id, room_type
                             ORDER BY received_at DESC, payload_id DESC, pos DESC) = 1
)
"""

PRICE_FEED_SPLIT_SQL = FEED_RECORDS_SQL + "SELECT payload_id, pos, record FROM records"

PRICE_RECORD_PARSE_SQL = FEED_RECORDS_SQL + \
    "SELECT payload_id, pos, hotel_id, room_type, price FROM parsed"

PRICE_RECORD_REJECTS_SQL = FEED_RECORDS_SQL + \
    "SELECT payload_id, pos, record, reason FROM classified WHERE reason IS NOT NULL"

CURRENT_ROOM_PRICES_SQL = FEED_RECORDS_SQL + "SELECT * FROM current_prices"

PRICES_AS_OF_SQL = FEED_RECORDS_SQL + """
SELECT hotel_id, room_type, amount AS price, received_at AS updated_at
FROM valid WHERE received_at <= TIMESTAMPTZ '2026-04-15 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY hotel_id, room_type
                           ORDER BY received_at DESC, payload_id DESC, pos DESC) = 1
"""

PRICE_CHANGE_HISTORY_SQL = FEED_RECORDS_SQL + """
SELECT payload_id, pos, hotel_id, room_type, changed_at, old_price, new_price FROM (
  SELECT payload_id, pos, hotel_id, room_type, received_at AS changed_at, amount AS new_price,
         lag(amount) OVER w AS old_price, row_number() OVER w AS n
  FROM valid
  WINDOW w AS (PARTITION BY hotel_id, room_type ORDER BY received_at, payload_id, pos)
) WHERE n = 1 OR old_price <> new_price
"""

DAILY_PRICE_CHANGES_SQL = "SELECT hotel_id, room_type, CAST(changed_at AS DATE) AS day, count(*) AS changes FROM (" + \
    PRICE_CHANGE_HISTORY_SQL + ") WHERE old_price IS NOT NULL GROUP BY ALL"

HOTEL_PRICE_SUMMARY_SQL = FEED_RECORDS_SQL + """
SELECT hotel_id, count(*) AS rooms, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS avg_price, max(updated_at) AS last_update
FROM current_prices GROUP BY hotel_id
"""

ROOM_TYPE_PRICE_SUMMARY_SQL = FEED_RECORDS_SQL + """
SELECT room_type, count(*) AS hotels, min(price) AS min_price, max(price) AS max_price,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price
FROM current_prices GROUP BY room_type
"""

BUSIEST_HOTELS_SQL = FEED_RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY valid_records DESC, hotel_id) AS INTEGER) AS rank,
       hotel_id, valid_records, payloads
FROM (SELECT hotel_id, count(*) AS valid_records, count(DISTINCT payload_id) AS payloads
      FROM valid GROUP BY hotel_id)
ORDER BY valid_records DESC, hotel_id LIMIT 10
"""

FEED_PAYLOAD_PROFILE_SQL = FEED_RECORDS_SQL + """
SELECT p.payload_id, p.source_host, p.received_at,
       count(c.pos) AS records,
       count(c.pos) FILTER (WHERE c.reason IS NULL) AS valid,
       count(c.pos) FILTER (WHERE c.reason IS NOT NULL) AS rejected,
       count(DISTINCT c.hotel_id) FILTER (WHERE c.reason IS NULL) AS hotels
FROM payloads p LEFT JOIN classified c USING (payload_id)
GROUP BY p.payload_id, p.source_host, p.received_at
"""

FEED_SOURCE_SUMMARY_SQL = FEED_RECORDS_SQL + """
SELECT p.source_host, count(DISTINCT p.payload_id) AS payloads,
       count(DISTINCT p.payload_id) FILTER (WHERE p.value IS NULL) AS null_payloads,
       count(c.pos) AS records,
       count(c.pos) FILTER (WHERE c.reason IS NULL) AS valid,
       count(c.pos) FILTER (WHERE c.reason IS NOT NULL) AS rejected,
       count(DISTINCT c.hotel_id) FILTER (WHERE c.reason IS NULL) AS hotels,
       min(p.received_at) AS first_received, max(p.received_at) AS last_received
FROM payloads p LEFT JOIN classified c USING (payload_id)
GROUP BY p.source_host
"""

REPEATED_PAYLOADS_SQL = FEED_RECORDS_SQL + """
SELECT arg_min(payload_id, (received_at, payload_id)) AS first_payload_id,
       count(*) AS sends, count(DISTINCT source_host) AS hosts,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM payloads WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""

IN_PAYLOAD_CONFLICTS_SQL = FEED_RECORDS_SQL + """
SELECT payload_id, hotel_id, room_type, count(*) AS records, arg_max(amount, pos) AS kept
FROM valid GROUP BY payload_id, hotel_id, room_type
HAVING count(DISTINCT amount) >= 2
"""

LATE_PAYLOADS_SQL = FEED_RECORDS_SQL + """
SELECT payload_id, source_host, sent_at, received_at,
       CAST(epoch_us(received_at) - epoch_us(sent_at) AS DOUBLE) / 1e6 AS delay_seconds
FROM payloads WHERE sent_at IS NOT NULL AND received_at > sent_at + INTERVAL 1 HOUR
"""

DISTINCT_ROOM_KEYS_EXACT_SQL = FEED_RECORDS_SQL + """
SELECT count(DISTINCT (hotel_id, room_type)) AS room_keys, count(DISTINCT hotel_id) AS hotels
FROM valid
"""

PRICE_FEED_ENCODE_SQL = FEED_RECORDS_SQL + """
SELECT hotel_id,
       string_agg(hotel_id || ',' || room_type || ',' || CAST(price AS VARCHAR) || ';', ''
                  ORDER BY room_type) AS value
FROM current_prices GROUP BY hotel_id
"""

STALE_ROOM_PRICES_SQL = FEED_RECORDS_SQL + """
SELECT hotel_id, room_type, price, updated_at,
       CAST(epoch_us((SELECT max(received_at) FROM feed_payloads)) - epoch_us(updated_at) AS DOUBLE)
         / 86400e6 AS age_days
FROM current_prices
WHERE updated_at < (SELECT max(received_at) FROM feed_payloads) - INTERVAL 7 DAY
"""

ROOM_PRICE_VOLATILITY_SQL = "SELECT hotel_id, room_type, count(old_price) AS changes, " \
    "min(new_price) AS min_price, max(new_price) AS max_price, " \
    "CAST(max(abs(new_price - old_price)) AS DECIMAL(12,2)) AS largest_swing FROM (" + \
    PRICE_CHANGE_HISTORY_SQL + ") GROUP BY ALL"
