"""Rows that somebody should look at: rooms stored twice, stays sold at an outdated price."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffline.functions import catalog as fc
from tariffline.functions import feed as ff
from tariffline.operators.series import asof_lookup
from tariffline.plans import catalogs, stays
from tariffline.plans.tables import price_table_merge
from tariffline.session import new_work_dir
from tariffline.sources.tables import materialize


def caseless(text: str) -> str:
    """Texts that differ only in case or in compatible forms of characters become equal."""
    for form in ("NFD", "NFKD"):
        text = unicodedata.normalize(form, text).casefold()
    return unicodedata.normalize("NFKD", text)


def room_name(room_type: Column | str) -> Column:
    """A room's name without regard to case, character forms and the amount of white space."""
    @F.pandas_udf("string")
    def folded(names: pd.Series) -> pd.Series:
        return names.map(caseless, na_action="ignore")

    return folded(F.trim(F.regexp_replace(room_type, r"\p{IsWhite_Space}++", " ")))


def several_spellings(prices: DataFrame) -> DataFrame:
    """The rows of rooms that ``prices`` holds under at least two spellings, with the latest one."""
    room = Window.partitionBy("hotel_id", "_name")
    newest = F.first("room_type").over(room.orderBy(F.desc("written_at"), "room_type"))
    return (prices.withColumn("_name", room_name("room_type"))
            .withColumn("_several", F.min("room_type").over(room) != F.max("room_type").over(room))
            .withColumn("latest_name", newest).where("_several")
            .select("hotel_id", "room_type", "price", "written_at", "latest_name"))


def duplicate_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms that the merged price table holds under several spellings."""
    return several_spellings(price_table_merge(spark, folder))


def catalogs_in_force(files: DataFrame) -> DataFrame:
    """``hotel_id, modified_at, file_id``: from each modification on, the hotel's catalog with
    the highest version so far (then the highest file_id), which need not be the one modified."""
    so_far = Window.partitionBy("hotel_id").orderBy("modified_at")
    version = F.struct(fc.catalog_path_version("path").alias("version"), "file_id")
    return (files.select(fc.catalog_path_hotel("path").alias("hotel_id"), "modified_at", version.alias("_file"))
            .where(F.col("hotel_id").isNotNull())
            .select("hotel_id", "modified_at", F.max("_file").over(so_far)["file_id"].alias("file_id")))


def misquotes(quoted: DataFrame, files: DataFrame) -> DataFrame:
    """Quoted stays whose feed price differs from the hotel's catalog in force at booking.

    A room that this catalog lacks is no misquote; earlier catalogs do not fill in.
    """
    dated = asof_lookup(quoted.select("stay_id", "hotel_id", "room_type", "booked_at", "price", "rate"),
                        catalogs_in_force(files), ["hotel_id"], "booked_at", ["modified_at"], ["file_id"])
    listed = (catalogs.catalog_rows(files.select("file_id", "content"))
              .where((F.col("hotel_id") != "") & (F.col("room_type") != ""))
              .withColumn("catalog_price", ff.price_amount("base_price")).where(F.col("catalog_price").isNotNull())
              .groupBy("file_id", "hotel_id", "room_type").agg(F.max_by("catalog_price", "row_no").alias("catalog_price")))
    return (dated.join(listed, ["file_id", "hotel_id", "room_type"]).where(F.col("catalog_price") != F.col("price"))
            .select("stay_id", "hotel_id", "room_type", F.col("price").alias("feed_price"), "catalog_price",
                    ((F.col("catalog_price") - F.col("price")).cast("double") * F.col("rate")).alias("shortfall")))


def misquoted_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Stays sold at an outdated price, and what that cost; negative where the guest paid too much."""
    quoted = (stays.stay_quotes_frame(spark, folder).where(F.col("rate").isNotNull() & F.col("price").isNotNull())
              .select("stay_id", "hotel_id", "room_type", "booked_at", "price", "rate"))
    # Looking up the catalogs goes over the quoted stays several times.
    quoted = materialize(quoted, new_work_dir(spark, "quoted-stays"))
    return misquotes(quoted, catalogs.load_files(spark, folder, "file_id", "path", "modified_at", "content"))


MISQUOTED_STAYS_SQL = stays.STAY_PRICES_SQL.rstrip() + """,
""" + catalogs.CATALOG_ROWS_SQL.strip()[len("WITH "):] + r""",
in_force AS (
  SELECT s.stay_id, s.hotel_id, s.room_type, s.price, s.rate, f.file_id
  FROM stay_prices s JOIN catalog_files f
    ON regexp_extract(f.path, '^catalogs/([^/]+)/v([0-9]+)\.csv$', 1) = s.hotel_id AND f.modified_at <= s.booked_at
  WHERE s.price IS NOT NULL AND s.rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.stay_id ORDER BY
    CAST(regexp_extract(f.path, '/v([0-9]+)\.csv$', 1) AS BIGINT) DESC, f.file_id DESC) = 1
), priced_rows AS (
  SELECT *, CAST(round(TRY_CAST(trim(base_price) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) AS amount
  FROM catalog_rows WHERE regexp_full_match(trim(base_price), '[+-]?[0-9]+(\.[0-9]+)?')
), listed AS (
  SELECT file_id, hotel_id, room_type, max_by(amount, row_no) AS catalog_price FROM priced_rows GROUP BY ALL
)
SELECT i.stay_id, i.hotel_id, i.room_type, i.price AS feed_price, l.catalog_price,
       CAST(l.catalog_price - i.price AS DOUBLE) * i.rate AS shortfall
FROM in_force i JOIN listed l USING (file_id, hotel_id, room_type) WHERE l.catalog_price <> i.price
"""
