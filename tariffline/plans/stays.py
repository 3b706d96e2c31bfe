"""Jobs over booked room-nights (``stay_nights``): seasons, seasonal rates, rate
messages and price quotes.

A stay row repeated with one ``stay_id`` is a copy; every job here returns one
row per stay, so copies are dropped first (one shuffle on ``stay_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.functions import rates as fr
from tariffline.operators.keyed import one_per_key
from tariffline.operators.records import RECORD_ORDER
from tariffline.operators.series import asof_lookup
from tariffline.plans import prices as prices_plan
from tariffline.plans import rates as rates_plan
from tariffline.session import new_work_dir
from tariffline.sources.tables import materialize, read_table

CALENDAR_MONTHS = tuple(range(1, 13))


def load_stays(spark: SparkSession, folder: str, *columns: str, where=None) -> DataFrame:
    """One row per stay, with the requested columns.

    ``where`` filters before copies are dropped; copies are identical rows,
    so this is the same as filtering after, but it reaches the Parquet scan.
    """
    cols = columns or ("stay_id", "hotel_id", "room_type", "stay_date", "draw", "booked_at")
    stays = read_table(spark, folder, "stay_nights", *dict.fromkeys(["stay_id", *cols]))
    if where is not None:
        stays = stays.where(where)
    return one_per_key(stays, ["stay_id"]).select(*cols)


def with_season(stays: DataFrame, date_col: str = "stay_date") -> DataFrame:
    """Add ``month`` (calendar month of the date) and its season ``coefficient``."""
    month = F.month(date_col).cast("int")
    return stays.withColumn("month", month).withColumn("coefficient", fr.season_coefficient("month"))


def with_rate(stays: DataFrame, date_col: str = "stay_date", draw_col: str = "draw") -> DataFrame:
    """Add ``month``, ``coefficient`` and the seasonal ``rate`` (NULL without a date or draw)."""
    seasons = with_season(stays, date_col)
    return seasons.withColumn("rate", fr.seasonal_rate("coefficient", draw_col))


def season_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated stay's month and season coefficient."""
    return with_season(load_stays(spark, folder, "stay_id", "stay_date")).select(
        "stay_id", "month", "coefficient")


def seasonal_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each stay's seasonal rate from its season coefficient and uniform draw."""
    return with_rate(load_stays(spark, folder, "stay_id", "stay_date", "draw")).select(
        "stay_id", "month", "coefficient", "rate")


def encode_rates(rated: DataFrame) -> DataFrame:
    """``stay_id, value``: the JSON rate message of each stay with a month and a rate."""
    return (rated.where(F.col("month").isNotNull() & F.col("rate").isNotNull())
            .select("stay_id", fr.encode_rate_message("month", "rate").alias("value")))


def rate_message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each seasonal rate as a compact JSON rate message in bytes."""
    return encode_rates(seasonal_rate(spark, folder))


def stay_season_summary(rated: DataFrame) -> DataFrame:
    """Per stay month: coefficient, stays, rated stays and the spread of their rates."""
    return (rated.where(F.col("month").isNotNull())
            .groupBy("month", "coefficient").agg(
                F.count("*").alias("stays"),
                F.count("rate").alias("rated"),
                F.min("rate").alias("min_rate"),
                F.max("rate").alias("max_rate"),
                F.avg("rate").alias("avg_rate")))


def season_stay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay month, the number of stays and the spread of their seasonal rates."""
    return stay_season_summary(seasonal_rate(spark, folder))


def quote_stays(stays: DataFrame, payloads: DataFrame, bucket: str = "day",
                records_path: str | None = None, known_rooms: bool = False) -> DataFrame:
    """Stays with the room's latest valid feed price received at or before booking.

    Adds ``price`` (NULL when no such record) and, with ``known_rooms``,
    ``known_room`` (the exact room has at least one valid record at all).  The
    narrow valid records feed several branches; with ``records_path`` they are
    written there once and read back instead of parsing the feed again.
    """
    records = prices_plan.storable_records(payloads, distinct=False).select(
        "hotel_id", "room_type", *RECORD_ORDER, "amount")
    if records_path:
        records = materialize(records, records_path)
    priced = asof_lookup(stays, records, ["hotel_id", "room_type"], "booked_at",
                         list(RECORD_ORDER), ["amount"], bucket=bucket).withColumnRenamed("amount", "price")
    if not known_rooms:
        return priced
    known = records.select("hotel_id", "room_type").distinct().withColumn("known_room", F.lit(True))
    return (priced.join(known, ["hotel_id", "room_type"], "left")
            .withColumn("known_room", F.coalesce("known_room", F.lit(False))))


def stay_quotes_frame(spark: SparkSession, folder: str) -> DataFrame:
    stays = with_rate(load_stays(spark, folder))
    return quote_stays(stays, prices_plan.load_payloads(spark, folder),
                       records_path=new_work_dir(spark, "valid-records"))


def stay_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Each stay quoted as the room's feed price at booking time times the seasonal rate."""
    quoted = stay_quotes_frame(spark, folder)
    return (quoted.where(F.col("rate").isNotNull() & F.col("price").isNotNull())
            .select("stay_id", "hotel_id", "room_type", "stay_date", "price", "rate",
                    (F.col("price").cast("double") * F.col("rate")).alias("quote")))


def unpriced_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Stays that cannot be quoted because no feed price for their room existed at booking."""
    stays = load_stays(spark, folder, "stay_id", "hotel_id", "room_type", "booked_at")
    quoted = quote_stays(stays, prices_plan.load_payloads(spark, folder),
                         records_path=new_work_dir(spark, "valid-records"), known_rooms=True)
    reason = (F.when(F.col("room_type").isNull(), F.lit("no_room"))
              .when(~F.col("known_room"), F.lit("unknown_room"))
              .otherwise(F.lit("not_yet_priced")))
    return (quoted.where(F.col("price").isNull())
            .select("stay_id", "hotel_id", "room_type", reason.alias("reason")))


def month_revenue(quotes: DataFrame) -> DataFrame:
    """Per hotel and stay month: quoted stays, their total and their mean quote."""
    return (quotes.withColumn("month", F.month("stay_date").cast("int"))
            .groupBy("hotel_id", "month").agg(
                F.count("*").alias("quoted_stays"),
                F.sum("quote").alias("revenue"),
                F.avg("quote").alias("avg_quote")))


def hotel_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Expected room revenue per hotel and stay month, from the stay quotes."""
    return month_revenue(stay_quotes(spark, folder))


def quote_with_current(stays: DataFrame, prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Quotes from the current room price and the current rate of the stay's month.

    Only calendar months can match a stay, so the rate side is cut to at most
    twelve rows and broadcast.
    """
    month_rates = rates.where(F.col("month").isin(*CALENDAR_MONTHS))
    dated = stays.where(F.col("stay_date").isNotNull()).withColumn("month", F.month("stay_date").cast("int"))
    return (dated.join(prices.select("hotel_id", "room_type", "price"), ["hotel_id", "room_type"])
            .join(F.broadcast(month_rates), "month")
            .select("stay_id", "month", "price", "rate",
                    (F.col("price").cast("double") * F.col("rate")).alias("quote")))


def stay_quotes_topic_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each stay quoted from the current room price and the current published month rate."""
    return quote_with_current(
        load_stays(spark, folder, "stay_id", "hotel_id", "room_type", "stay_date",
                   where=F.col("stay_date").isNotNull()),
        prices_plan.current_room_prices(spark, folder),
        rates_plan.current_month_rates(spark, folder))


# --------------------------------------------------------------------------
# DuckDB statements of the same jobs
# --------------------------------------------------------------------------

# Distinct stays with season, coefficient and rate.
STAYS_SQL = """
WITH stays AS (
  SELECT DISTINCT ON (stay_id) * FROM stay_nights
), rated AS (
  SELECT *, floor((1 + draw) * coefficient) / 100 AS rate FROM (
    SELECT *, CAST(month(stay_date) AS INTEGER) AS month,
           CASE WHEN month(stay_date) IN (6, 7, 8) THEN 150
                WHEN month(stay_date) IN (5, 9, 12) THEN 120
                WHEN stay_date IS NOT NULL THEN 100 END AS coefficient
    FROM stays)
)
"""

SEASON_CLASSIFY_SQL = STAYS_SQL + "SELECT stay_id, month, coefficient FROM rated"

SEASONAL_RATE_SQL = STAYS_SQL + "SELECT stay_id, month, coefficient, rate FROM rated"

RATE_MESSAGE_ENCODE_SQL = STAYS_SQL + """
SELECT stay_id, encode('{"month":' || month || ',"rate":' || rate || '}') AS value
FROM rated WHERE month IS NOT NULL AND rate IS NOT NULL
"""

SEASON_STAY_SUMMARY_SQL = STAYS_SQL + """
SELECT month, coefficient, count(*) AS stays, count(rate) AS rated, min(rate) AS min_rate,
       max(rate) AS max_rate, avg(rate) AS avg_rate
FROM rated WHERE month IS NOT NULL GROUP BY month, coefficient
"""

# Stays with the latest valid price received at or before booking.
STAY_PRICES_SQL = prices_plan.FEED_RECORDS_SQL.rstrip() + """,
stays AS (
  SELECT DISTINCT ON (stay_id) * FROM stay_nights
), rated AS (
  SELECT *, floor((1 + draw) * coefficient) / 100 AS rate FROM (
    SELECT *, CASE WHEN month(stay_date) IN (6, 7, 8) THEN 150
                   WHEN month(stay_date) IN (5, 9, 12) THEN 120
                   WHEN stay_date IS NOT NULL THEN 100 END AS coefficient
    FROM stays)
), stay_prices AS (
  SELECT r.*, v.amount AS price FROM rated r
  LEFT JOIN valid v ON v.hotel_id = r.hotel_id AND v.room_type = r.room_type
                   AND v.received_at <= r.booked_at
  QUALIFY row_number() OVER (PARTITION BY r.stay_id
                             ORDER BY v.received_at DESC, v.payload_id DESC, v.pos DESC) = 1
)
"""

STAY_QUOTES_SQL = STAY_PRICES_SQL + """
SELECT stay_id, hotel_id, room_type, stay_date, price, rate, CAST(price AS DOUBLE) * rate AS quote
FROM stay_prices WHERE price IS NOT NULL AND rate IS NOT NULL
"""

UNPRICED_STAYS_SQL = STAY_PRICES_SQL + """
SELECT stay_id, hotel_id, room_type,
       CASE WHEN room_type IS NULL THEN 'no_room'
            WHEN NOT EXISTS (SELECT 1 FROM valid v WHERE v.hotel_id = s.hotel_id
                                                    AND v.room_type = s.room_type) THEN 'unknown_room'
            ELSE 'not_yet_priced' END AS reason
FROM stay_prices s WHERE price IS NULL
"""

STAY_QUOTES_TOPIC_RATES_SQL = prices_plan.FEED_RECORDS_SQL.rstrip() + """,
stays AS (SELECT DISTINCT ON (stay_id) * FROM stay_nights),
""" + rates_plan.TOPIC_MESSAGES_SQL.strip()[len("WITH "):] + """
SELECT s.stay_id, CAST(month(s.stay_date) AS INTEGER) AS month, p.price, r.rate,
       CAST(p.price AS DOUBLE) * r.rate AS quote
FROM stays s JOIN current_prices p ON p.hotel_id = s.hotel_id AND p.room_type = s.room_type
JOIN current_rates r ON r.month = month(s.stay_date)
WHERE s.stay_date IS NOT NULL
"""

HOTEL_MONTH_REVENUE_SQL = "SELECT hotel_id, CAST(month(stay_date) AS INTEGER) AS month, " \
    "count(*) AS quoted_stays, sum(quote) AS revenue, avg(quote) AS avg_quote FROM (" + \
    STAY_QUOTES_SQL + ") GROUP BY ALL"
