"""Rate jobs on small made-up messages that hit their edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from tariffline.plans import rates

T = dt.datetime(2026, 3, 2, 12, 0)
STORED = "partition int, offset bigint, timestamp timestamp, month int, rate double"


def test_copies_at_new_offsets_with_earlier_timestamps_change_nothing(spark):
    # Made-up stored messages for the test.
    rows = [(0, 1, T, 6, 1.5), (0, 2, T + dt.timedelta(minutes=1), 6, 2.5), (1, 7, T, 1, 1.1)]
    copies = [(0, 3, T - dt.timedelta(hours=1), 6, 1.5), (2, 9, T - dt.timedelta(hours=2), 1, 1.9)]
    base = spark.createDataFrame(rows, STORED)
    with_copies = spark.createDataFrame(rows + copies, STORED)
    want = [(1, 1.1), (6, 2.5)]
    assert sorted(tuple(r) for r in rates.current_rates(base).collect()) == want
    assert sorted(tuple(r) for r in rates.current_rates(with_copies).collect()) == want


def test_rule_ranges_are_inclusive(spark):
    rows = [(0, 1, T, 1, 2.0), (0, 2, T, 1, 2.01), (0, 3, T, 5, 1.2), (0, 4, T, 5, 1.19),
            (0, 5, T, 8, 3.0), (0, 6, T, 8, -1.0), (0, 7, T, 13, 1.5), (0, 8, T, 0, 1.5)]
    got = sorted((r.offset, r.reason) for r in rates.rule_violations(spark.createDataFrame(rows, STORED)).collect())
    assert got == [(2, "off_range"), (4, "off_range"), (6, "off_range"), (7, "bad_month"), (8, "bad_month")]


def test_lateness_is_against_earlier_offsets_of_the_partition(spark):
    minute = dt.timedelta(minutes=1)
    rows = [(0, 5, T - 30 * minute), (0, 6, T), (0, 7, T - 10 * minute), (0, 8, T - 11 * minute),
            (0, 8, T - 11 * minute), (1, 1, T - 60 * minute), (1, 2, T - 70 * minute)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp")
    got = sorted((r.partition, r.offset, r.lag_seconds) for r in rates.lagging_messages(df).collect())
    assert got == [(0, 8, 660.0)]


def test_rejects_name_the_missing_field(spark):
    rows = [(0, 1, b'{"month":6}'), (0, 2, b'{"rate":1.5}'), (0, 3, b'{"month":6,"rate":1.5}'),
            (0, 4, None), (0, 4, None)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    got = sorted((r.offset, r.reason) for r in rates.message_rejects(df).collect())
    assert got == [(1, "no_rate"), (2, "no_month"), (4, "no_month")]


def test_offset_gaps_cross_blocks_and_ignore_copies(spark):
    offsets = [("a", 0, o) for o in (3, 4, 4, 7, 8, 19, 20)] + [("a", 1, 5), ("A", 0, 1), ("A", 0, 3)]
    gaps = rates.offset_gaps(spark.createDataFrame(offsets, "topic string, partition int, offset long"), block=4)
    assert sorted(tuple(r) for r in gaps.collect()) == [
        ("A", 0, 2, 2, 1), ("a", 0, 5, 6, 2), ("a", 0, 9, 18, 10)]


def test_a_message_is_parsed_once(spark):
    rows = spark.createDataFrame([(0, 1, T, b'{"month":6,"rate":1.5}')],
                                 "partition int, offset bigint, timestamp timestamp, value binary").repartition(2)
    stored = rates.decode_messages(rows).where(F.col("month").isNotNull() & F.col("rate").isNotNull())
    plan = rates.month_summary(stored)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
