"""Payloads put together from pieces of live connections, on made-up recordings."""

import datetime as dt
import os

import pytest
from tariffline.sources.streams import CHUNK_SCHEMA
from tariffline.streaming.connections import (broken_connections, connection_price_ingest,
                                              )

START = dt.datetime(2026, 3, 2, 8)


def recording():
    """Rows (connection, seq, time, closed, bytes) in order of arrival."""
    rows = []

    def sent(connection, start, pieces, closed=True, pause=None):
        at = START + dt.timedelta(minutes=start)
        for seq, data in enumerate(pieces):
            if pause and seq == pause[0]:
                at += dt.timedelta(minutes=pause[1])
            rows.append((connection, seq, at, False, data))
            at += dt.timedelta(seconds=1)
        if closed:
            rows.append((connection, len(pieces), at + dt.timedelta(seconds=10), True, b""))

    room = "h1,søvn,80;".encode()
    sent(1, 0, [room[:5], room[5:], b"h1,twin,7", b"0;"])           # a piece ends inside a character
    sent(2, 1, [b"h2,twin,50;", b"h2,su"], closed=False)             # breaks off
    sent(3, 2, [b"h3,twin,60;", b"h3,suite,90;"], pause=(1, 45))     # falls silent, then goes on
    sent(4, 3, [b"h4,twin,10;", b"h4,twin,20;"], pause=(1, 29))      # a pause that is allowed
    sent(5, 4, [])                                                   # closes without data
    sent(6, 200, [b"h1,twin,75;"])                                   # the catalog again, later
    sent(7, 201, [b"h7,twin,30;"], closed=False)                     # still open at the end
    return sorted(rows, key=lambda r: (r[2], r[0], r[1]))


def test_broken_connections_are_found_with_any_state_store(plain_session, scratch):
    plain_session.createDataFrame(recording(), CHUNK_SCHEMA).coalesce(1).write.parquet(f"{scratch}/sender_chunks.parquet")
    assert {r["connection_id"] for r in broken_connections(plain_session, scratch).collect()} == {2, 3}


def test_connections_are_priced_with_any_state_store(plain_session, scratch):
    plain_session.createDataFrame(recording(), CHUNK_SCHEMA).coalesce(1).write.parquet(f"{scratch}/sender_chunks.parquet")
    prices = connection_price_ingest(plain_session, scratch).collect()
    assert {(r["hotel_id"], r["room_type"]): float(r["price"]) for r in prices} == {
        ("h1", "søvn"): 80, ("h1", "twin"): 75, ("h4", "twin"): 20}
