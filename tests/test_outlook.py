"""The revenue range against totals drawn at random, the price index and room spellings on small cases."""

import datetime as dt

import numpy as np
import pytest

from tariffline.plans import outlook, reviews

DAY = dt.date(2026, 7, 4)
STAYS = "hotel_id string, stay_date date, coefficient int, price decimal(12,2)"


def _stays(spark, prices, coefficient):
    return spark.createDataFrame([(h, DAY, coefficient, p) for h, ps in prices.items() for p in ps],
                                 "hotel_id string, stay_date date, coefficient int, p double") \
        .selectExpr("hotel_id", "stay_date", "coefficient", "CAST(p AS DECIMAL(12,2)) AS price")


@pytest.mark.parametrize("coefficient", [100, 150])
def test_revenue_range_holds_for_drawn_totals(spark, coefficient):
    draws = np.random.default_rng(4)
    # One stay, equal stays, one large among small ones, a mixture of signs, and very many.
    prices = {"one": [80.0], "two": [80.0, 80.0], "large": [5000.0] + [20.0] * 400, "half": [900.0] + [90.0] * 9,
              "signs": [70.0, -40.0, 0.0], "many": [float(p) for p in draws.integers(40, 400, 3000)]}
    rows = {r["hotel_id"]: r for r in outlook.revenue_range(_stays(spark, prices, coefficient)).collect()}
    for hotel, listed in prices.items():
        totals = np.zeros(40_000)
        for price in listed:
            totals += price * draws.integers(coefficient, 2 * coefficient, len(totals)) / 100
        row = rows[hotel]
        assert row["stays"] == len(listed)
        assert row["expected"] == pytest.approx(sum(listed) * (3 * coefficient - 1) / 200)
        assert np.mean(totals < row["low"]) < 0.07 and np.mean(totals <= row["low"]) > 0.03
        assert np.mean(totals < row["high"]) < 0.97 and np.mean(totals <= row["high"]) > 0.93


def test_revenue_range_does_not_depend_on_partitions(spark):
    stays = _stays(spark, {"a": [80.1, 90.2, 33.3] * 50, "free": [0.0]}, 120)
    rows = sorted(outlook.revenue_range(stays).collect())
    assert rows == sorted(outlook.revenue_range(stays.repartition(7)).collect())
    assert [r["low"] == r["high"] == 0 for r in rows] == [False, True]


def test_price_index_ignores_rooms_that_come_and_go(spark):
    # Made-up prices: day, room, amount.
    told = [(1, "a", 100), (1, "b", 50), (2, "a", 200), (2, "new", 7), (4, "b", 25), (4, "new", 7), (4, "a", 0)]
    records = spark.createDataFrame([("h", room, dt.datetime(2026, 3, day, 9), i, 0, amount)
                                     for i, (day, room, amount) in enumerate(told)],
                                    "hotel_id string, room_type string, received_at timestamp, payload_id long, pos int, amount int")
    rows = [tuple(r) for r in outlook.price_index(records).orderBy("day").collect()]
    assert [r[1] for r in rows] == [0, 2, 3]
    assert [r[2] for r in rows] == pytest.approx([1, 2 ** 0.5, 0.5 ** (1 / 3)])
    assert rows[-1][3] == pytest.approx(100 * 2 ** 0.5 * 0.5 ** (1 / 3))


def test_rooms_under_several_spellings(spark):
    # Made-up room names.
    names = ["twin", " TWIN ", "ｔｗｉｎ", "twin2", "été", "ete", "Straße  sea", "STRASSE\tSEA", "e\u0301te\u0301", "İ", "i̇"]
    rows = [("h", name, None, dt.datetime(2026, 3, 1 + i % 3)) for i, name in enumerate(names)] + [("g", "twin", None, None)]
    found = reviews.several_spellings(spark.createDataFrame(
        rows, "hotel_id string, room_type string, price decimal(12,2), written_at timestamp")).collect()
    assert {r["room_type"]: r["latest_name"] for r in found} == {
        "twin": "ｔｗｉｎ", " TWIN ": "ｔｗｉｎ", "ｔｗｉｎ": "ｔｗｉｎ", "été": "e\u0301te\u0301", "e\u0301te\u0301": "e\u0301te\u0301",
        "Straße  sea": "STRASSE\tSEA", "STRASSE\tSEA": "STRASSE\tSEA", "İ": "i̇", "i̇": "i̇"}


@pytest.mark.parametrize("query", [outlook.revenue_forecast, reviews.misquoted_stays])
def test_stays_are_priced_once(spark, scratch, query):
    """Made-up stay, feed and catalog; the result reads the stays priced before, not the feed's records."""
    at = dt.datetime(2026, 3, 2)
    tables = {
        "stay_nights": ([(1, "h", "twin", DAY, 0.5, at + dt.timedelta(days=2))],
                        "stay_id long, hotel_id string, room_type string, stay_date date, draw double, booked_at timestamp"),
        "feed_payloads": ([(1, "s", at, at, "h,twin,80;")],
                          "payload_id long, source_host string, received_at timestamp, sent_at timestamp, value string"),
        "catalog_files": ([(1, "catalogs/h/v01.csv", at, "hotel_id,room_type,base_price\nh,twin,90\n")],
                          "file_id long, path string, modified_at timestamp, content string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    result = query(spark, scratch)
    assert result.count() == 1
    assert not [f for f in result.inputFiles() if "valid-records" in f]
