"""Feed jobs on small made-up payloads that hit their edge cases."""

import datetime as dt
from decimal import Decimal

from tariffline.plans import prices

T = dt.datetime(2026, 3, 2, 12, 0)
SCHEMA = "payload_id bigint, source_host string, received_at timestamp, sent_at timestamp, value string"


def _payloads(spark, rows):
    # Made-up payloads for the test.
    return spark.createDataFrame(rows, SCHEMA)


def test_late_payloads_need_strictly_more_than_the_delay(spark):
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    df = _payloads(spark, [
        (1, "s", T, T - hour, "x;"),              # exactly one hour: not late
        (2, "s", T, T - hour - tick, "x;"),       # just over: late
        (3, "s", T, T + hour, "x;"),              # stamped after arrival
        (4, "s", T, None, "x;"),                  # unstamped
        (2, "s", T, T - hour - tick, "x;"),       # a copy of payload 2
    ])
    got = [(r.payload_id, r.delay_seconds) for r in prices.delayed_payloads(df).collect()]
    assert got == [(2, 3600.000001)]


def test_conflicts_need_two_different_amounts(spark):
    df = _payloads(spark, [
        (1, "s", T, None, "h1,twin,80;h1,twin,80.00;h1,suite,5;h1,suite,6;h1,suite,free;"),
        (2, "s", T, None, "h1,twin,80;h1,TWIN,90;"),
    ])
    got = [tuple(r) for r in prices.payload_conflicts(df).collect()]
    assert got == [(1, "h1", "suite", 2, Decimal("6.00"))]


def test_busiest_hotels_break_ties_by_code_point(spark):
    df = _payloads(spark, [
        (1, "s", T, None, "b,x,1;B,x,1;a,x,1;"),
        (2, "s", T, None, "a,y,1;ü,x,1;ü,y,2;"),
        (2, "s", T, None, "a,y,1;ü,x,1;ü,y,2;"),
    ])
    got = [tuple(r) for r in prices.top_senders(df, top=3).collect()]
    assert got == [(1, "a", 2, 2), (2, "ü", 2, 1), (3, "B", 1, 1)]


def test_resends_group_by_text_without_the_final_newline(spark):
    df = _payloads(spark, [
        (1, "s1", T, None, "h1,twin,80;"),
        (2, "s2", T + dt.timedelta(hours=1), None, "h1,twin,80;\n"),
        (3, "s1", T - dt.timedelta(hours=1), None, "h1,twin,80;;"),
        (4, "s1", T, None, None),
        (5, "s1", T, None, None),
    ])
    got = [tuple(r) for r in prices.resent_payloads(df).collect()]
    assert got == [(1, 2, 2, T, T + dt.timedelta(hours=1))]


def test_profile_counts_records_of_odd_payloads(spark):
    df = _payloads(spark, [
        (1, "s", T, None, None), (2, "s", T, None, ""), (3, "s", T, None, ";"),
        (4, "s", T, None, ";h1,t,5;;h2,t,x;\n"), (4, "s", T, None, ";h1,t,5;;h2,t,x;\n"),
    ])
    got = sorted((r.payload_id, r.records, r.valid, r.rejected, r.hotels)
                 for r in prices.payload_profile(df).collect())
    assert got == [(1, 0, 0, 0, 0), (2, 1, 0, 1, 0), (3, 0, 0, 0, 0), (4, 4, 1, 3, 1)]


def test_days_count_changes_but_not_first_prices(spark):
    rows = [(i, "s", T + dt.timedelta(hours=6 * i), None, f"h1,twin,{price};h2,twin,5;")
            for i, price in enumerate([80, 85, 80, 80, 80, 90])]
    got = [tuple(r) for r in prices.changes_by_day(prices.price_changes(_payloads(spark, rows))).collect()]
    # Noon, 18:00, then midnight and three more of the next day, whose last record changes the price.
    assert sorted(got) == [("h1", "twin", dt.date(2026, 3, 2), 1), ("h1", "twin", dt.date(2026, 3, 3), 2)]


def test_sources_count_payloads_once(spark):
    df = _payloads(spark, [
        (1, "s", T, None, "a,x,1;b,x,1;b,y,2;b,z,free;"), (1, "s", T, None, "a,x,1;b,x,1;b,y,2;b,z,free;"),
        (2, "s", T + dt.timedelta(hours=1), None, None), (3, "t", T, None, ""),
    ])
    got = sorted(tuple(r) for r in prices.source_summary(df).collect())
    assert got == [("s", 2, 1, 4, 3, 1, 2, T, T + dt.timedelta(hours=1)), ("t", 1, 0, 1, 0, 1, 0, T, T)]
