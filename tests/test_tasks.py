"""Steps that sort the records of a task get a bounded number of them."""

import datetime as dt
import re

from tariffline.plans import prices, tables
from tariffline.plans.reviews import duplicate_rooms
from tariffline.sources.tables import deal_out

AT = dt.datetime(2026, 3, 2)
FEED = "payload_id long, source_host string, received_at timestamp, sent_at timestamp, value string"


def _feed(spark, n=40):
    """Made-up payloads: each prices one of four rooms, the later the higher."""
    rows = [(i, "s", AT + dt.timedelta(hours=i), AT, f"h,room {i % 4},{i};") for i in range(n)]
    return spark.createDataFrame(rows, FEED).coalesce(1)


def test_rows_are_dealt_out_by_their_number(spark):
    rows = spark.range(100).coalesce(1)
    assert deal_out(rows, 10, "id").rdd.getNumPartitions() == 11
    assert deal_out(rows, 1000, "id").rdd.getNumPartitions() == 1


def test_current_prices_deal_payloads_out(spark, monkeypatch, capsys):
    monkeypatch.setattr(prices, "PAYLOADS_A_TASK", 7)
    current = prices.current_prices(_feed(spark))
    current.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert {r["room_type"]: int(r["price"]) for r in current.collect()} == {f"room {i}": 36 + i for i in range(4)}


def _stored(spark, folder):
    _feed(spark).write.parquet(f"{folder}/feed_payloads.parquet")
    spark.sql("SELECT 'h' AS hotel_id, ' ROOM 1' AS room_type, CAST(5 AS DECIMAL(12,2)) AS price, TIMESTAMP '2026-01-01' AS written_at") \
        .write.parquet(f"{folder}/stored_prices.parquet")


def test_merge_deals_records_out(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "RECORDS_A_TASK", 7)
    _stored(spark, scratch)
    merged = {r["room_type"]: int(r["price"]) for r in tables.price_table_merge(spark, scratch).collect()}
    assert merged == {" ROOM 1": 5, **{f"room {i}": 36 + i for i in range(4)}}


def test_spellings_are_found_in_a_table_merged_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "RECORDS_A_TASK", 7)
    _stored(spark, scratch)
    found = duplicate_rooms(spark, scratch).collect()
    assert {(r["room_type"], r["latest_name"]) for r in found} == {(" ROOM 1", "room 1"), ("room 1", "room 1")}


def test_history_is_loaded_by_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "PAYLOADS_A_TASK", 7)
    tables.load_price_history(_feed(spark), f"{scratch}/history")
    history = tables.read_price_history(spark, f"{scratch}/history")
    assert history.count() == 40
    assert len({re.search(r"part-(\d+)", f)[1] for f in history.inputFiles()}) > 3
