"""Dated seasons against a lookup day by day, and draws made from a key and a seed."""

import datetime as dt
import random
import struct

import xxhash
from pyspark.sql import functions as F

from tariffline.functions.rates import uniform_draw
from tariffline.plans import seasons, stays

from .conftest import data_dir

DAY = dt.timedelta(days=1)


def test_dated_seasons_equal_a_lookup_day_by_day(spark):
    # Made-up calendar: overlaps, one-day and long ranges, reversed and open ones, a hotel of its own.
    draw = random.Random(2)
    start = dt.date(2026, 1, 1)
    entries = []
    for number in range(60):
        first = start + draw.randrange(300) * DAY
        entries.append((number, draw.choice(["h1", "h2", None]), first, first + draw.choice([-3, 0, 1, 9, 40, 200]) * DAY, 100 + number))
    entries += [(98, "h1", None, start, 1), (99, None, start, None, 1)]
    nights = [(i, draw.choice(["h1", "h2", "h3", None]), start + draw.randrange(-5, 520) * DAY, 0.5) for i in range(600)]
    nights += [(600, "h1", None, 0.5), (601, "h1", start + 30 * DAY, None)]
    want = {}
    for stay, hotel, day, _ in nights:
        held = [(n, c) for n, h, a, b, c in entries if day and a and b and a <= day <= b and h in (None, hotel)]
        want[stay] = max(held, default=(None, None))
    rated = seasons.with_dated_rate(
        spark.createDataFrame(nights, "stay_id int, hotel_id string, stay_date date, draw double"),
        spark.createDataFrame(entries, seasons.CALENDAR_SCHEMA)).collect()
    assert {r["stay_id"]: (r["entry_no"], r["coefficient"]) for r in rated} == want and len(rated) == len(nights)
    assert all((r["rate"] is None) == (r["coefficient"] is None or r["draw"] is None) for r in rated)


def test_months_as_a_calendar_give_the_month_rule(spark):
    nights = stays.load_stays(spark, data_dir("odd"), "stay_id", "hotel_id", "stay_date", "draw")
    dated = seasons.with_dated_rate(nights, seasons.month_calendar(spark, 2026, 2027))
    plain = stays.with_rate(nights).select("stay_id", "coefficient", "rate")
    assert sorted(dated.select("stay_id", "coefficient", "rate").collect(), key=str) == sorted(plain.collect(), key=str)


def test_draws_depend_on_key_and_seed_alone(spark):
    ids = spark.range(20_000)
    rows = dict(ids.select("id", uniform_draw(7, "id")).collect())
    again = dict(ids.repartition(13).orderBy(F.rand()).select("id", uniform_draw(7, "id")).collect())
    other = dict(ids.select("id", uniform_draw(8, "id")).collect())
    assert rows == again
    seed = xxhash.xxh64_intdigest(struct.pack("<q", 7), 42)
    assert all(d == (xxhash.xxh64_intdigest(struct.pack("<q", i), seed) >> 11) / 2 ** 53 for i, d in rows.items())
    # Spread: the largest gap to a uniform distribution, at a level that chance passes once in 10,000.
    for draws in (sorted(rows.values()), sorted((rows[i] + other[i]) % 1 for i in rows)):
        assert 0 <= draws[0] and draws[-1] < 1
        assert max(abs(d - i / len(draws)) for i, d in enumerate(draws)) < 2.23 / len(draws) ** 0.5
