"""Messages of bounded length: nothing is cut, lost or longer than allowed."""

from collections import defaultdict

import pytest

from tariffline.plans import messages, prices

from .conftest import data_dir


def test_a_message_ends_where_the_next_record_would_not_fit():
    records = [("a", b"12345"), ("a", b"67890"), ("a", b"1"), ("b", b"12"), ("b", b"345678901"), ("c", b"1")]
    assert list(messages.filled(records, 10)) == [
        ("a", 0, b"1234567890"), ("a", 1, b"1"), ("b", 0, b"12"), ("b", 1, b"345678901"), ("c", 0, b"1")]
    assert list(messages.filled([], 10)) == []


@pytest.mark.parametrize("limit", [60, 1000, 10_000_000])
def test_messages_joined_give_the_payload(spark, scratch, limit):
    current = prices.current_room_prices(spark, data_dir("sf0.001"))
    sent, too_long = messages.publish_prices(current, scratch, limit, path=f"{scratch}/topic")
    parts = defaultdict(dict)
    for row in sent.collect():
        parts[row["hotel_id"]][row["part"]] = bytes(row["value"])
    left_out = {bytes(r["record"]) for r in too_long.collect()}
    want = {}
    for row in prices.encode_price_feed(current).collect():
        records = [r + b";" for r in row["value"].encode().split(b";")[:-1]]
        kept = [r for r in records if len(r) <= limit]
        assert left_out >= set(records) - set(kept)
        if kept:
            want[row["hotel_id"]] = [m for _, _, m in messages.filled((("", r) for r in kept), limit)]
            assert b"".join(want[row["hotel_id"]]) == b"".join(kept)
    assert {hotel: [found[i] for i in range(len(found))] for hotel, found in parts.items()} == want
    assert all(len(m) <= limit for found in want.values() for m in found)
    assert bool(left_out) == (limit == 60) and (limit < 10_000_000 or {len(m) for m in want.values()} == {1})
    topic = spark.read.parquet(f"{scratch}/topic").collect()
    assert sorted(bytes(r["value"]) for r in topic) == sorted(m for found in want.values() for m in found)
    assert all(r["key"] is None and r["topic"] == messages.PRICE_TOPIC for r in topic)
