"""The bucketed series operators against brute-force versions, across bucket boundaries."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tariffline.operators.series import _in_buckets, asof_lookup, value_changes

BASE = dt.datetime(2026, 3, 1)
# Times over four days in six-hour steps, so rows fall into several day buckets
# and many share a time.
times = st.integers(0, 15).map(lambda i: BASE + dt.timedelta(hours=6 * i))
keys = st.sampled_from(["a", "b", None])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), times, st.integers(0, 3)),
                min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1])))
def test_value_changes_matches_brute_force(spark, rows):
    data = [(k, t, 0, v) for k, t, v in rows]
    want = set()
    for key in {k for k, *_ in data}:
        series = sorted((t, s, v) for k, t, s, v in data if k == key)
        prev = None
        for i, (t, s, v) in enumerate(series):
            if i == 0 or v != prev:
                want.add((key, t, prev if i else None, v))
            prev = v
    df = spark.createDataFrame(data, "k string, t timestamp, s int, v int")
    got = {(r.k, r.t, r.old_v, r.v) for r in value_changes(df, ["k"], ["t", "s"], "v").collect()}
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(keys, times), min_size=1, max_size=25),
       st.lists(st.tuples(st.sampled_from(["a", "b"]), times, st.integers(0, 2), st.integers(0, 99)),
                min_size=0, max_size=30, unique_by=lambda r: (r[0], r[1], r[2])))
def test_asof_lookup_matches_brute_force(spark, left, right):
    lefts = [(i, k, t) for i, (k, t) in enumerate(left)]
    want = {}
    for i, k, t in lefts:
        candidates = [(rt, rs, v) for rk, rt, rs, v in right if k is not None and rk == k and rt <= t]
        want[i] = max(candidates)[2] if candidates else None
    ldf = spark.createDataFrame(lefts, "id int, k string, t timestamp")
    rdf = spark.createDataFrame(right, "k string, rt timestamp, rs int, v int")
    got = {r.id: r.v for r in asof_lookup(ldf, rdf, ["k"], "t", ["rt", "rs"], ["v"]).collect()}
    assert got == want


def test_only_rows_of_the_buckets_looked_into_are_kept(spark):
    rows = spark.range(3000).selectExpr("concat('r', id % 1000) AS k", "id AS v")
    kept = _in_buckets(rows, rows.where("k IN ('r1', 'r20', 'r300')").select("k"), ["k"]).collect()
    assert {r["v"] for r in kept} >= {i + 1000 * j for i in (1, 20, 300) for j in range(3)} and len(kept) < 30
