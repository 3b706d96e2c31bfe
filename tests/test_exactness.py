"""Boundary cases of streams, folds, message decoding and sessions, on made-up rows."""

import datetime as dt

from tariffline.functions import rates as fr
from tariffline.sinks.keyed_table import KeyedTable
from tariffline.sources.streams import FEED_SCHEMA, read_price_feed


def test_stream_leaves_tables_with_longer_names_alone(spark, scratch):
    row = [(1, "host", dt.datetime(2026, 3, 2), None, "h,r,1;")]
    for name in ("feed.parquet", "feed.parquet.old"):
        spark.createDataFrame(row, FEED_SCHEMA).write.parquet(f"{scratch}/{name}")
    stream = read_price_feed(spark, "table", f"{scratch}/feed.parquet")
    query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/state")
             .trigger(availableNow=True).start(f"{scratch}/out"))
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 1


def test_fold_without_rows_hides_no_later_batch(spark, scratch):
    table = KeyedTable(f"{scratch}/prices", ("k",), ("at",), ("v",))
    rows = spark.createDataFrame([("a", 1, 10)], "k string, at int, v int")
    table.write_batch(rows.limit(0), 0)
    table.fold(spark, 0)
    table.write_batch(rows, 1)
    assert [r["v"] for r in table.read(spark).collect()] == [10]
    table.fold(spark, 1)
    assert table.read(spark).count() == 1


def test_only_one_json_object_is_a_message(spark):
    cases = {'{"month":6,"rate":1.2}': (6, 1.2), ' {"rate":1.2} ': (None, 1.2), "{'month':6,'rate':1.2}": (None, None),
             '{"month":6,"rate":1.2} x': (None, None), '{"month":6,"rate":1.2}}': (None, None),
             '{"month":6},{"month":7}': (None, None), '[{"month":6}]': (None, None), "": (None, None)}
    rows = spark.createDataFrame([(k,) for k in cases], "text string")
    found = rows.select("text", fr.parse_rate_message("text").alias("m")).select("text", *fr.rate_fields("m")).collect()
    assert {r["text"]: (r["month"], r["rate"]) for r in found} == cases
