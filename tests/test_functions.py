"""Column expressions on hand-made edge cases of the feed, the catalogs and the rate messages."""

import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tariffline.functions import feed as ff
from tariffline.functions import rates as fr


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


SPLIT_CASES = [
    ("x;y;", ["x", "y"]), ("x", ["x"]), ("x;;y;;", ["x", "", "y"]), (";x", ["", "x"]),
    (";", []), ("", [""]), (None, []), ("a;b\n", ["a", "b"]), ("a;\n\n", ["a", "\n"]),
    ("h1,twin,80;h1,suite,200;", ["h1,twin,80", "h1,suite,200"]),
]


def test_split_records_follows_the_feed_rule(spark):
    df = _one_column(spark, [v for v, _ in SPLIT_CASES])
    got = [r[0] for r in df.select(ff.split_records("v")).collect()]
    assert got == [want for _, want in SPLIT_CASES]


def test_split_takes_linear_time_on_runs_of_separators(spark):
    payload = "x" + ";" * 1_000_000 + "y" + ";" * 1_000_000 + "\n"
    started = time.monotonic()
    counts = _one_column(spark, [payload]).select(F.size(ff.split_records("v"))).first()
    assert counts[0] == 1_000_001
    assert time.monotonic() - started < 10


@pytest.mark.parametrize("text,want", [
    (" \t70\r\n", 70), ("\u202870", None), ("70\u2028", None), ("70\u0085", None), ("\u008570", None), ("70\n\n", 70)])
def test_both_ends_of_a_price_have_the_same_white_space(spark, text, want):
    assert _one_column(spark, [text]).select(ff.price_amount("v")).first()[0] == want


PARSE_CASES = [
    ("h1,suite+,120", ("h1", "suite+", "120"), Decimal("120.00"), None),
    ("h1,twin,80,extra", ("h1", "twin", "80"), Decimal("80.00"), None),
    ("h1, twin, 70 ", ("h1", " twin", " 70 "), Decimal("70.00"), None),
    ("h1,twin,1.005", ("h1", "twin", "1.005"), Decimal("1.01"), None),
    ("h1,t,80.125", ("h1", "t", "80.125"), Decimal("80.13"), None),
    ("h1,t,-40", ("h1", "t", "-40"), Decimal("-40.00"), None),
    ("h1,t,+3", ("h1", "t", "+3"), Decimal("3.00"), None),
    ("h1,t,0012.5", ("h1", "t", "0012.5"), Decimal("12.50"), None),
    ("h1,t,9999999999.994", ("h1", "t", "9999999999.994"), Decimal("9999999999.99"), None),
    ("h1,t,9999999999.995", ("h1", "t", "9999999999.995"), None, "bad_price"),
    ("h1,t,123456789012", ("h1", "t", "123456789012"), None, "bad_price"),
    ("h1,twin,free", ("h1", "twin", "free"), None, "bad_price"),
    ("h1,t,", ("h1", "t", ""), None, "bad_price"),
    ("h1,t,.5", ("h1", "t", ".5"), None, "bad_price"),
    ("h1,t,5.", ("h1", "t", "5."), None, "bad_price"),
    ("h1,twin", ("h1", "twin", None), None, "missing_price"),
    ("h1,,5", ("h1", "", "5"), Decimal("5.00"), "missing_room"),
    ("", ("", None, None), None, "empty_hotel"),
    (",t,5", ("", "t", "5"), Decimal("5.00"), "empty_hotel"),
]


@pytest.mark.parametrize("record,fields,amount,reason", PARSE_CASES)
def test_record_parse_amount_and_reason(spark, record, fields, amount, reason):
    h, r, p = ff.record_fields("v")
    row = _one_column(spark, [record]).select(
        h, r, p, ff.price_amount(p), ff.reject_reason(h, r, p)).first()
    assert tuple(row[:3]) == fields
    assert row[3] == amount
    assert row[4] == reason


def test_feed_record_writes_null_as_empty(spark):
    df = spark.createDataFrame([("h1", "twin", "80"), ("h1", None, "5")], "a string, b string, c string")
    assert [r[0] for r in df.select(ff.feed_record("a", "b", "c")).collect()] == ["h1,twin,80;", "h1,,5;"]


def test_price_text_has_two_decimals(spark):
    df = spark.createDataFrame([(Decimal("80"),), (Decimal("-40"),), (Decimal("1.5"),)], "p decimal(12,2)")
    assert [r[0] for r in df.select(ff.price_text("p")).collect()] == ["80.00", "-40.00", "1.50"]


CSV_CASES = [
    ("h1,suite+,10", ("h1", "suite+", "10", 3)),
    ("h1,,5", ("h1", None, "5", 3)),
    ("h1,short", ("h1", "short", None, 2)),
    ("h1,long,3,4", ("h1", "long", "3", 4)),
    ('h1,"sea, view",7', ("h1", "sea, view", "7", 3)),
    ('h1,"a ""q"" b",8', ("h1", 'a "q" b', "8", 3)),
    (",,", (None, None, None, 3)),
]


DECODE_CASES = [
    ('{"month":6,"rate":1.87}', (6, 1.87)), ('{"month":6,"rate":2,"x":1}', (6, 2.0)),
    ('{"month":13,"rate":-1}', (13, -1.0)), ('{"month":6}', (6, None)),
    ('{"month":6,"rate":"1.2"}', (6, None)), ('{"month":6,"rate":"NaN"}', (6, None)),
    ('{"rate":1.2}', (None, 1.2)), ('{"month":"6","rate":1.2}', (None, 1.2)),
    ('{"month":6.0,"rate":1.2}', (None, 1.2)), ('{"Month":6,"rate":1.2}', (None, 1.2)),
    ('{"month":3000000000,"rate":1}', (None, 1.0)), ('{"month":6,"rate":', (None, None)),
    ('[{"month":6,"rate":1.2}]', (None, None)), ("", (None, None)), (None, (None, None)),
    ("null", (None, None)), ("not json", (None, None)), (' { "rate" : 1.5 , "month" : 7 } ', (7, 1.5)),
]


@pytest.mark.parametrize("message,want", DECODE_CASES)
def test_decode_rate_message(spark, message, want):
    df = spark.createDataFrame([(None if message is None else message.encode(),)], "v binary")
    row = df.select(fr.parse_rate_message("v").alias("p")).select(*fr.rate_fields("p")).first()
    assert tuple(row) == want


def test_season_and_rate_rule(spark):
    rows = [(m, u) for m in range(1, 13) for u in (0.0, 0.25, 0.5, 1023 / 1024)]
    df = spark.createDataFrame(rows, "m int, u double")
    got = df.select("m", "u", fr.season_coefficient("m").alias("c")) \
        .select("m", "u", "c", fr.seasonal_rate("c", "u").alias("r")).collect()
    ranges = {100: (1.00, 1.25, 1.50, 1.99), 120: (1.20, 1.50, 1.80, 2.39), 150: (1.50, 1.87, 2.25, 2.99)}
    for row in got:
        c = 150 if row.m in (6, 7, 8) else 120 if row.m in (5, 9, 12) else 100
        assert row.c == c
        assert row.r == ranges[c][(0.0, 0.25, 0.5, 1023 / 1024).index(row.u)]


def test_seasonal_rate_uses_double_arithmetic(spark):
    largest_below_one = 1 - 2 ** -53
    df = spark.createDataFrame([(100, 0.13), (150, largest_below_one), (100, None), (None, 0.5)],
                               "c int, u double")
    assert [r[0] for r in df.select(fr.seasonal_rate("c", "u")).collect()] == [1.12, 3.0, None, None]


def test_encode_rate_message_is_compact_and_shortest(spark):
    df = spark.createDataFrame([(6, 1.87), (1, 2.0), (12, 1.2)], "m int, r double")
    got = [bytes(r[0]) for r in df.select(fr.encode_rate_message("m", "r")).collect()]
    assert got == [b'{"month":6,"rate":1.87}', b'{"month":1,"rate":2.0}', b'{"month":12,"rate":1.2}']
