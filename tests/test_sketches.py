"""Approximate jobs stay within their stated error of the exact answers."""

import pytest

from tariffline.plans import prices, rates

from .compare import duck
from .conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_keys_within_five_percent(spark, folder):
    got = prices.distinct_room_keys_approx(spark, folder).first()
    exact = duck(folder).sql(prices.DISTINCT_ROOM_KEYS_EXACT_SQL).fetchall()[0]
    assert abs(got.room_keys - exact[0]) <= 0.05 * exact[0]
    assert abs(got.hotels - exact[1]) <= 0.05 * exact[1]


def _rank_ok(values, q, target):
    values = sorted(values)
    n = len(values)
    low = sum(v < q for v in values)
    high = sum(v <= q for v in values)
    return q in values and low - 0.01 * n <= target * n <= high + 0.01 * n


def test_room_type_quantiles_within_rank_error(spark, folder):
    con = duck(folder)
    amounts = {}
    for room, amount in con.sql(prices.FEED_RECORDS_SQL + "SELECT room_type, amount FROM valid").fetchall():
        amounts.setdefault(room, []).append(amount)
    rows = prices.room_type_price_quantiles_approx(spark, folder).collect()
    assert len(rows) == len(amounts)
    for r in rows:
        assert r.records == len(amounts[r.room_type])
        assert _rank_ok(amounts[r.room_type], r.p50, 0.5)
        assert _rank_ok(amounts[r.room_type], r.p90, 0.9)


def test_month_quartiles_within_rank_error(spark, folder):
    con = duck(folder)
    by_month = {}
    for month, rate in con.sql(rates.TOPIC_MESSAGES_SQL + "SELECT month, rate FROM stored").fetchall():
        by_month.setdefault(month, []).append(rate)
    rows = rates.rate_quantiles_by_month_approx(spark, folder).collect()
    assert len(rows) == len(by_month)
    for r in rows:
        assert r.messages == len(by_month[r.month])
        for q, t in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert _rank_ok(by_month[r.month], q, t)
