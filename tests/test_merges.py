"""Merge and change-set rules on small made-up tables."""

import datetime as dt
from decimal import Decimal as D

from tariffline.plans import tables

T = dt.datetime(2026, 3, 2, 12, 0)
STORED = "hotel_id string, room_type string, price decimal(12,2), written_at timestamp"
LATEST = "hotel_id string, room_type string, price decimal(12,2), updated_at timestamp"


def test_newer_feed_records_win_and_stored_rows_stay(spark):
    # Made-up stored table and latest feed prices for the test.
    stored = spark.createDataFrame([
        ("h1", "twin", D("80.00"), T),
        ("h1", "suite", None, T),
        ("h1", " twin", D("70.00"), T),
        ("h2", "loft", D("99.00"), T + dt.timedelta(days=1)),
    ], STORED)
    latest = spark.createDataFrame([
        ("h1", "twin", D("85.00"), T + dt.timedelta(hours=1)),
        ("h1", "suite", D("200.00"), T + dt.timedelta(hours=1)),
        ("h2", "loft", D("50.00"), T + dt.timedelta(hours=1)),
        ("h3", "attic", D("40.00"), T),
    ], LATEST)
    merged = tables.merge_prices(stored, latest)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [
        ("h1", " twin", D("70.00"), T),
        ("h1", "suite", D("200.00"), T + dt.timedelta(hours=1)),
        ("h1", "twin", D("85.00"), T + dt.timedelta(hours=1)),
        ("h2", "loft", D("99.00"), T + dt.timedelta(days=1)),
        ("h3", "attic", D("40.00"), T),
    ]
    changes = sorted(tuple(r) for r in tables.price_changes_between(stored, merged).collect())
    assert changes == [
        ("h1", "suite", None, D("200.00"), "update"),
        ("h1", "twin", D("80.00"), D("85.00"), "update"),
        ("h3", "attic", None, D("40.00"), "insert"),
    ]
    # Merging the merged table again with the same prices changes nothing.
    again = tables.merge_prices(merged, latest)
    assert sorted(tuple(r) for r in again.collect()) == got


def test_rate_merge_keeps_months_without_messages(spark):
    stored = spark.createDataFrame([(1, 1.1), (6, 0.0), (13, 1.5)], "month int, rate double")
    current = spark.createDataFrame([(6, 2.1), (7, 2.2)], "month int, rate double")
    merged = tables.merge_rates(stored, current)
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 1.1), (6, 2.1), (7, 2.2), (13, 1.5)]
    changes = sorted(tuple(r) for r in tables.rate_changes_between(stored, merged).collect())
    assert changes == [(6, 0.0, 2.1, "update"), (7, None, 2.2, "insert")]
