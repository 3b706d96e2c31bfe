"""How prices moved, and what booked stays will earn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffline.operators.keyed import latest_by_key
from tariffline.operators.records import RECORD_ORDER
from tariffline.plans import prices as prices_plan
from tariffline.plans.stays import load_stays, quote_stays, with_season
from tariffline.session import new_work_dir
from tariffline.sources.tables import materialize

ROOM_KEY = prices_plan.ROOM_KEY


def price_index(records: DataFrame) -> DataFrame:
    """Per day with records: the mean price change since the day before, and all changes chained.

    Each room counts with its last price of a day, which holds until another arrives; the
    mean is geometric, over the rooms that had a price on the previous listed day.  A new
    room therefore never moves the index on its first day.  Only prices above zero count.
    """
    priced = records.where(F.col("amount") > 0).withColumn("day", F.to_date("received_at"))
    daily = latest_by_key(priced, [*ROOM_KEY, "day"], RECORD_ORDER, ["amount"])
    # A room without a record on a day did not move, so only its own days are looked at.
    before = F.lag("amount").over(Window.partitionBy(*ROOM_KEY).orderBy("day"))
    moves = daily.select("day", F.ln(F.col("amount").cast("double")).alias("_now"), F.ln(before.cast("double")).alias("_old"))
    days = moves.groupBy("day").agg(F.count(F.when(F.col("_old").isNull(), 1)).alias("_new"),
                                    F.coalesce(F.sum(F.col("_now") - F.col("_old")), F.lit(0.0)).alias("_moved"))
    # One row for each day is left to order as a whole.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rooms = days.withColumn("rooms", F.coalesce(F.sum("_new").over(earlier), F.lit(0)))
    mean = rooms.withColumn("_mean", F.when(F.col("rooms") > 0, F.col("_moved") / F.col("rooms")).otherwise(0.0))
    return mean.select("day", "rooms", F.exp("_mean").alias("change"),
                       (100 * F.exp(F.sum("_mean").over(Window.orderBy("day")))).alias("price_index"))


def daily_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """How room prices moved over the season, as a chained daily index."""
    return price_index(prices_plan.storable_records(prices_plan.load_payloads(spark, folder), distinct=False))


# Waves that describe the distribution of a total.  More would only sharpen its steps.
_WAVES = 64
_HALVINGS = 40
# Stays whose waves one task adds up: each may need a sum for every wave.
_STAYS_A_TASK = 20_000


def _wave(price: Column, coefficient: Column, angle: Column) -> Column:
    """The characteristic function of one stay's revenue around its mean.

    The revenue takes ``coefficient`` equally likely values, ``price / 100`` apart;
    ``angle`` is half the frequency times that distance, and stays below pi.
    """
    return F.when((price == 0) | (F.abs(angle) < 1e-9), 1.0).otherwise(
        F.sin(coefficient * angle) / (coefficient * F.sin(angle)))


def revenue_range(stays: DataFrame, tail: float = 0.05) -> DataFrame:
    """Per hotel and stay month: stays, their expected revenue, and the range that it leaves
    with chance ``tail`` on either side, while the seasonal rates are undrawn.

    ``stays`` has ``hotel_id, stay_date, coefficient`` and a ``price``.  A stay's rate is
    uniform over the hundredths that its season allows.  The total of independent stays has
    the product of their characteristic functions, which adds up as logarithms in one pass
    over the distinct prices; its distribution is the Fourier series of that product.  No
    draws are made.  Sums are exact decimals, so the order of rows changes nothing.
    """
    key = ["hotel_id", "stay_month", "coefficient"]
    price, n, c = F.col("price"), F.col("n"), F.col("coefficient")
    levels = (stays.withColumn("stay_month", F.trunc("stay_date", "month").cast("date"))
              .groupBy(*key, "price").agg(F.count("*").alias("n"))
              .repartition(stays.count() // _STAYS_A_TASK + 1, *key))
    totals = levels.groupBy(*key).agg(
        F.sum("n").alias("stays"), F.sum(price * n).cast("double").alias("_sum"),
        F.sum(F.abs(price) * n).cast("double").alias("_reach"),
        F.sum(price * price * n).cast("double").alias("_squares"))
    # The total keeps within its reach around the mean, and within eight deviations but for a
    # chance of 1e-13; the narrower of both is the series' half period.
    half = F.least(F.col("_reach") * c / 200, 8 * F.sqrt(F.col("_squares") * (c * c - 1) / 120000))
    totals = totals.select(*key, "stays", (F.col("_sum") * (3 * c - 1) / 200).alias("expected"), half.alias("_half"))
    waves = (levels.join(totals.where(F.col("_half") > 0).select(*key, "_half"), key)
             .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(_WAVES))))
             .withColumn("_w", _wave(price, c, F.col("k") * F.pi() * price.cast("double") / (200 * F.col("_half"))))
             .groupBy(*key, "k").agg(
                 F.sum((F.ln(F.greatest(F.abs("_w"), F.lit(1e-300))) * n).cast("decimal(38,15)")).alias("_log"),
                 F.sum(F.when(F.col("_w") < 0, n).otherwise(0)).alias("_turns")))
    weight = F.exp(F.col("_log").cast("double")) * F.when(F.col("_turns") % 2 == 1, -1.0).otherwise(1.0)
    series = waves.groupBy(*key).agg(F.array_sort(F.collect_list(
        F.struct("k", (weight / (F.pi() * F.col("k"))).alias("w")))).alias("_series"))

    def chance_below(x: Column) -> Column:
        """Chance of a total below the mean by more than ``-x`` half periods."""
        return F.aggregate("_series", (x + 1) / 2, lambda total, s: total + s["w"] * F.sin(F.pi() * s["k"] * x))

    def halve(low: Column, step: Column) -> Column:
        middle = low + F.pow(F.lit(0.5), step)
        return F.when(chance_below(middle) < tail, middle).otherwise(low)

    point = F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), F.lit(-1.0), halve)
    spread = F.coalesce(-point * F.col("_half"), F.lit(0.0))
    return (totals.join(series, key, "left").withColumn("_spread", spread)
            .select("hotel_id", "stay_month", "stays", "expected", (F.col("expected") - F.col("_spread")).alias("low"),
                    (F.col("expected") + F.col("_spread")).alias("high")))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each hotel's expected revenue per stay month and its likely range, from priced stays."""
    stays = with_season(load_stays(spark, folder, "stay_id", "hotel_id", "room_type", "stay_date", "booked_at",
                                   where=F.col("stay_date").isNotNull()))
    priced = quote_stays(stays, prices_plan.load_payloads(spark, folder),
                         records_path=new_work_dir(spark, "valid-records"))
    # The forecast goes over the priced stays several times.
    kept = priced.where(F.col("price").isNotNull()).select("hotel_id", "stay_date", "coefficient", "price")
    return revenue_range(materialize(kept, new_work_dir(spark, "priced-stays")))


DAILY_PRICE_INDEX_SQL = prices_plan.FEED_RECORDS_SQL.rstrip() + """,
daily AS (
  SELECT hotel_id, room_type, CAST(received_at AS DATE) AS day, CAST(amount AS DOUBLE) AS price
  FROM valid WHERE amount > 0
  QUALIFY row_number() OVER (PARTITION BY hotel_id, room_type, CAST(received_at AS DATE)
                             ORDER BY received_at DESC, payload_id DESC, pos DESC) = 1
), days AS (
  SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM daily)
), held AS (
  SELECT d.day, p.hotel_id, p.room_type, max_by(p.price, p.day) AS now,
         max_by(p.price, p.day) FILTER (p.day <= d.before) AS old
  FROM days d JOIN daily p ON p.day <= d.day GROUP BY ALL
), steps AS (
  SELECT day, count(old) AS rooms, coalesce(exp(avg(ln(now / old))), 1) AS change FROM held GROUP BY day
)
SELECT day, rooms, change, 100 * exp(sum(ln(change)) OVER (ORDER BY day)) AS price_index FROM steps
"""
