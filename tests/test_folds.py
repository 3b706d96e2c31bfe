"""Folds touch only buckets with new rows, and never change what a table holds."""

import os
import random
from tariffline.sinks.keyed_table import KeyedTable

SCHEMA = "k string, t int, v int"


def test_a_fold_reads_and_writes_only_touched_buckets(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ("k",), ("t",), ("v",))
    table.write_batch(spark.createDataFrame([(f"k{i}", 0, i) for i in range(500)], SCHEMA), 0)
    table.fold(spark, 0)
    assert len(table.folds.newest(spark).runs) == 64
    for batch in range(1, 4):
        table.write_batch(spark.createDataFrame([("k1", batch, batch), ("k2", batch, -batch)], SCHEMA), batch)
        table.fold(spark, batch)
        written = [d for d in os.listdir(f"{scratch}/t_folds/v={batch}") if d.startswith("bucket=")]
        assert len(written) == 2
    # The third run of changes takes in the earlier ones of its two buckets; 62 buckets stay as they were.
    runs = table.folds.newest(spark).runs
    assert sorted(r.version for r in runs) == [0] * 62 + [3, 3]
    rows = {r["k"]: r["v"] for r in table.read(spark).collect()}
    assert rows == {f"k{i}": i for i in range(500)} | {"k1": 3, "k2": -3}


def test_folded_table_equals_plain_replay(spark, scratch):
    draw = random.Random(5)
    table, want = KeyedTable(f"{scratch}/t", ("k",), ("t",), ("v",)), {}
    for batch in range(9):
        # Late rows, repeated keys, a NULL key, and an empty batch.
        rows = [] if batch == 4 else [(draw.choice(["a", "b", "c", None, "é"]), draw.randrange(10**6), i) for i in range(4)]
        table.write_batch(spark.createDataFrame(rows, SCHEMA), batch)
        for k, t, v in rows:
            want[k] = max(want.get(k, (-1, 0)), (t, v))
        if batch % 2 == 0:
            table.fold(spark, batch)
        assert {r["k"]: (r["t"], r["v"]) for r in table.read(spark).collect()} == want
