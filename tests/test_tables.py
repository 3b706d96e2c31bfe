"""Table jobs: merges are idempotent and lose no stored key; files and streams round-trip."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tariffline.plans import prices, tables
from tariffline.plans.tables import price_table, run_price_merge, run_rate_merge
from tariffline.sources.tables import read_table

from .conftest import data_dir

FOLDER = data_dir("odd")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_price_merge_is_idempotent_and_keeps_stored_keys(spark, scratch):
    target = os.path.join(scratch, "price")
    first = _rows(run_price_merge(spark, FOLDER, target).read(spark))
    second = _rows(run_price_merge(spark, FOLDER, target).read(spark))
    assert first == second
    stored = {(r.hotel_id, r.room_type) for r in read_table(spark, FOLDER, "stored_prices").collect()}
    assert stored <= {(r[0], r[1]) for r in first}
    rejects = tables.merge_rejects(target, spark)
    assert _rows(rejects) == _rows(prices.price_record_rejects(spark, FOLDER))


def test_rate_merge_is_idempotent_and_keeps_stored_months(spark, scratch):
    target = os.path.join(scratch, "rate")
    first = _rows(run_rate_merge(spark, FOLDER, target).read(spark))
    assert first == _rows(run_rate_merge(spark, FOLDER, target).read(spark))
    stored = {r.month for r in read_table(spark, FOLDER, "stored_rates").collect()}
    assert stored <= {r[0] for r in first}


def test_history_reload_replaces_days(spark, scratch):
    target = os.path.join(scratch, "history")
    payloads = prices.load_payloads(spark, FOLDER)
    tables.load_price_history(payloads, target)
    once = spark.read.parquet(target)
    once = spark.createDataFrame(once.collect(), once.schema)
    tables.load_price_history(payloads, target)
    again = spark.read.parquet(target)
    assert again.exceptAll(once).count() == once.exceptAll(again).count() == 0
    assert _rows(tables.read_history_rejects(spark, target)) == _rows(prices.price_record_rejects(spark, FOLDER))
    assert again.where("kind = 'history' AND reason IS NOT NULL").count() == 0


def test_reloaded_day_holds_only_its_new_rows(spark, scratch):
    # Made-up payloads: the first day comes again without a valid record, the second not at all.
    schema, day = "payload_id bigint, received_at timestamp, value string", dt.datetime(2026, 3, 2, 9)
    first = [(1, day, "h1,twin,80;h1,suite,free;"), (1, day, "h1,twin,80;h1,suite,free;"),
             (2, day + dt.timedelta(days=1), "h1,twin,90;")]
    tables.load_price_history(spark.createDataFrame(first, schema), scratch + "/history")
    assert [r["pos"] for r in tables.read_history_rejects(spark, scratch + "/history").collect()] == [1]
    for text, rejects in (("h1,twin,none;", ["h1,twin,none"]), (None, [])):
        tables.load_price_history(spark.createDataFrame([(3, day, text)], schema), scratch + "/history")
        assert [r["payload_id"] for r in tables.read_price_history(spark, scratch + "/history").collect()] == [2]
        assert [r["record"] for r in tables.read_history_rejects(spark, scratch + "/history").collect()] == rejects


def test_retried_batch_replaces_its_own_rejects(spark, scratch):
    # Made-up payloads on two days, with one reject each.
    from tariffline.operators.records import payload_price_records
    rows = [(i, dt.datetime(2026, 3, 2 + 8 * i), "h1,twin,80;h1,suite,free;") for i in range(2)]
    payloads = spark.createDataFrame(rows, "payload_id bigint, received_at timestamp, value string")
    table = price_table(os.path.join(scratch, "prices"))
    tables.write_price_batches(table, [(i, payload_price_records(p))
                                       for i, p in tables.overlapping_batches(payloads, "received_at")])
    assert sorted(r["payload_id"] for r in table.read_rejects(spark).collect()) == [0, 1]


def test_keyed_updates_walkthrough(spark, scratch):
    # Made-up batches: three payloads and five rate messages over three batches.
    t0 = dt.datetime(2026, 3, 2)
    payload_rows = [(0, [(1, t0, "h1,twin,80;h1,suite,200;")]),
                    (1, [(2, t0 + dt.timedelta(hours=1), "h1,twin,95;h1,twin,90;h2,twin,70;")]),
                    (2, [(3, t0 + dt.timedelta(hours=2), "h1,suite,free;")])]
    prices_table = price_table(os.path.join(scratch, "prices"))
    from tariffline.operators.records import payload_price_records
    batches = [payload_price_records(spark.createDataFrame(
        rows, "payload_id bigint, received_at timestamp, value string")).withColumn("pos", F.col("pos").cast("int"))
        for _, rows in payload_rows]
    tables.write_price_batches(prices_table, enumerate(batches))
    want = [("h1", "suite", "200.00"), ("h1", "twin", "90.00"), ("h2", "twin", "70.00")]

    def current():
        return _rows(prices_table.read(spark).select("hotel_id", "room_type", F.col("price").cast("string")))

    assert current() == want
    assert prices_table.read_rejects(spark).count() == 1
    tables.write_price_batches(prices_table, enumerate(batches[:2]))  # replaying batches 0 and 1
    assert current() == want

    rate_rows = [[(0, 0, t0, 6, 1.5), (0, 1, t0, 1, 1.1)],
                 [(0, 2, t0, 6, 2.9), (0, 3, t0, 6, 2.1)],
                 [(0, 4, t0, 1, None)]]
    rates_table = tables.rate_table(os.path.join(scratch, "rates"))
    schema = "partition int, offset bigint, timestamp timestamp, month int, rate double"
    tables.write_rate_batches(rates_table, enumerate(spark.createDataFrame(r, schema) for r in rate_rows))
    assert _rows(rates_table.read(spark).select("month", "rate")) == [(1, 1.1), (6, 2.1)]
    assert rates_table.read_rejects(spark).count() == 1
