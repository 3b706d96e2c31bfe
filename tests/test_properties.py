"""Property tests: codecs round-trip and keyed reductions ignore copies, order and partitioning."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tariffline.functions import rates as fr
from tariffline.operators.keyed import latest_by_key
from tariffline.operators.records import payload_price_records

months = st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)
doubles = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(months, doubles), min_size=1, max_size=40))
def test_rate_message_round_trip(spark, pairs):
    df = spark.createDataFrame(pairs, "month int, rate double")
    parsed = df.select(F.struct("month", "rate").alias("sent"),
                       fr.parse_rate_message(fr.encode_rate_message("month", "rate")).alias("p"))
    for row in parsed.select("sent", *fr.rate_fields("p")).collect():
        assert (row.month, row.rate) == tuple(row.sent)


keys = st.sampled_from(["a", "b", "B", " b", "ü"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(keys, st.integers(0, 50), st.integers(0, 3), st.integers(-100, 100)),
                min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1], r[2])),
       st.integers(0, 2 ** 16))
def test_latest_by_key_ignores_copies_order_and_partitions(spark, rows, seed):
    want = {}
    for k, t, p, v in rows:
        if k not in want or (t, p) > want[k][0]:
            want[k] = ((t, p), v)
    shuffled = rows + rows[: len(rows) // 2]
    random.Random(seed).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "k string, t int, p int, v int").repartition(3)
    got = {r.k: r.v for r in latest_by_key(df, ["k"], ["t", "p"], ["v"]).collect()}
    assert got == {k: v for k, (_, v) in want.items()}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="hx", min_size=1, max_size=2), st.text(alphabet="tw", max_size=2),
                          st.text(alphabet="0123456789.", max_size=5)), min_size=1, max_size=12))
def test_encoded_records_parse_back(spark, rows):
    payload = "".join(f"{h},{r},{p};" for h, r, p in rows)
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 2), payload)], "payload_id bigint, received_at timestamp, value string")
    got = [(r.hotel_id, r.room_type, r.price) for r in
           payload_price_records(df).orderBy("pos").collect()]
    assert got == [(h, r, p) for h, r, p in rows]
