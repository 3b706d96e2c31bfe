"""Seasons as a calendar of dated ranges, and seasonal rates with draws of their own.

A calendar has the columns ``entry_no, hotel_id, first_day, last_day, coefficient``.
Ranges may overlap; on each day the entry with the highest number holds.  An entry without
a hotel is for all hotels.
"""

from __future__ import annotations

import calendar as months
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.functions import rates as fr
from tariffline.operators.ranges import flatten_ranges, range_lookup
from tariffline.plans.stays import load_stays, with_rate

CALENDAR_SCHEMA = "entry_no INT, hotel_id STRING, first_day DATE, last_day DATE, coefficient INT"

DEFAULT_SEED = 1


def month_calendar(spark: SparkSession, first_year: int, last_year: int,
                   seasons: Sequence[tuple[Sequence[int], int]] = fr.SEASONS,
                   base: int = fr.BASE_COEFFICIENT) -> DataFrame:
    """The season rule by months, as entries for all hotels: 0 for the base, then one number a season."""
    entries = [(0, None, dt.date(first_year, 1, 1), dt.date(last_year, 12, 31), base)]
    entries += [(number, None, dt.date(year, month, 1), dt.date(year, month, months.monthrange(year, month)[1]), coefficient)
                for number, (listed, coefficient) in enumerate(seasons, 1)
                for year in range(first_year, last_year + 1) for month in listed]
    return spark.createDataFrame(entries, CALENDAR_SCHEMA)


def with_dated_rate(stays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``entry_no`` and ``coefficient`` of the entry that holds on the stay's date, and the ``rate``.

    All are NULL for a stay without a date or on a day that no entry covers; a stay without
    a draw only lacks its rate.
    """
    def flat(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
        return flatten_ranges(entries, keys, "first_day", "last_day", ["entry_no"], ["coefficient"])

    # A hotel's own entries and those for all hotels are flattened apart and meet in each
    # stay, so that the shared ones are not copied for every hotel.
    own = flat(calendar.where(F.col("hotel_id").isNotNull()), ["hotel_id"])
    shared = flat(calendar.where(F.col("hotel_id").isNull()), [])
    found = range_lookup(range_lookup(stays, own, ["hotel_id"], "stay_date", "_own"), shared, [], "stay_date", "_shared")
    entry = F.greatest("_own", "_shared")
    return (found.withColumns({"entry_no": entry["entry_no"], "coefficient": entry["coefficient"]})
            .withColumn("rate", fr.seasonal_rate("coefficient", "draw")).drop("_own", "_shared"))


def drawn_seasonal_rates(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each stay's seasonal rate from a draw of its own, made from ``seed`` and the stay's id.

    For stays whose draws were never stored.  Retries, other partitions and later runs with
    the same seed give every stay the same rate again.
    """
    stays = load_stays(spark, folder, "stay_id", "stay_date").withColumn("draw", fr.uniform_draw(seed, "stay_id"))
    return with_rate(stays).select("stay_id", "draw", "month", "coefficient", "rate")
