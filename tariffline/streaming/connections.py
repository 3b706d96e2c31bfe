"""Price payloads from live connections, whose bytes arrive in pieces.

A sender transmits its whole catalog over one connection and closes it: only then is
the payload complete.  The bytes of open connections are kept in the checkpointed state,
so a payload is the same however its pieces fall into micro-batches, and also when a
piece ends inside a character.  A connection that breaks off, or stays silent for too
long, is reported and never priced; its bytes leave the state.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tariffline.operators.records import payload_price_records
from tariffline.plans import prices as _prices
from tariffline.plans.tables import price_table
from tariffline.session import new_work_dir
from tariffline.sinks.keyed_table import KeyedTable
from tariffline.sources.streams import read_sender_chunks
from tariffline.sources.tables import table_path
from tariffline.streaming.jobs import (PROCESSING_TRIGGER, ROOM_KEY, TO_END, rocksdb_state, run_to_end, start_query,
                                        store_prices)

# A connection without a piece for longer than this is broken.
DEFAULT_SILENCE = "30 minutes"
# How far pieces of different connections may be out of order.
DEFAULT_DELAY = "1 minute"

_RESULT = "connection_id long, opened_at long, last_at long, pieces int, n_bytes long, value string"
_Ended = Row("connection_id", "opened_at", "last_at", "pieces", "n_bytes", "value")


class _OpenConnections(StatefulProcessor):
    """Holds one connection's bytes until it closes or breaks; times are microseconds."""

    def __init__(self, silence: int):
        self._silence = silence

    def init(self, handle) -> None:
        self._handle = handle
        self._progress = handle.getValueState("progress", "opened_at long, last_at long, pieces int, n_bytes long")
        self._data = handle.getListState("data", "data binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        progress = tuple(self._progress.get()) if self._progress.exists() else None
        if progress:
            self._handle.deleteTimer(self._timeout(progress[1]))
        fresh: list[bytes] = []
        for at, seq, closed, data in sorted((r["at"], r["seq"], r["closed"], bytes(r["data"])) for r in rows):
            if progress is None and seq:
                continue  # the rest of a connection that was reported as broken
            opened_at, last_at, pieces, n_bytes = progress or (at, at, 0, 0)
            if seq != pieces or at - last_at > self._silence:
                yield _Ended(key[0], *progress, None)
                self._forget()
                progress, fresh = None, []
                continue
            fresh.append(data)
            progress = opened_at, at, pieces + 1, n_bytes + len(data)
            if closed:
                kept = [bytes(d[0]) for d in self._data.get()] if pieces >= len(fresh) else []
                yield _Ended(key[0], *progress, b"".join(kept + fresh).decode("utf-8", "replace"))
                self._forget()
                progress, fresh = None, []
        if progress:
            self._progress.update(progress)
            self._data.appendValue((b"".join(fresh),))
            self._handle.registerTimer(self._timeout(progress[1]))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self._progress.exists():
            yield _Ended(key[0], *self._progress.get(), None)
            self._forget()

    def close(self) -> None:
        pass

    def _forget(self) -> None:
        self._progress.clear()
        self._data.clear()

    def _timeout(self, last_at: int) -> int:
        return (last_at + self._silence) // 1000


def connection_payloads(chunks: DataFrame, silence: str = DEFAULT_SILENCE, delay: str = DEFAULT_DELAY) -> DataFrame:
    """One row for each connection in a stream of ``chunks`` that has closed or broken.

    ``value`` is the whole payload, NULL for a broken connection; ``opened_at``,
    ``last_at``, ``pieces`` and ``n_bytes`` describe what came, up to the break.  The
    pieces of one connection are taken in order; ``delay`` is how late the pieces of
    different connections may come.  Pieces without their connection's start are left out.
    """
    limit = chunks.sparkSession.sql(f"SELECT CAST(INTERVAL {silence} AS INTERVAL SECOND) AS s").first()["s"]
    keyed = (chunks.withWatermark("received_at", delay)
             .withColumn("at", F.unix_micros("received_at")).groupBy("connection_id"))
    found = keyed.transformWithState(_OpenConnections(int(limit.total_seconds() * 1_000_000)), _RESULT, "append", "eventTime")
    return found.withColumns({c: F.timestamp_micros(c) for c in ("opened_at", "last_at")})


def broken_table(path: str) -> KeyedTable:
    """Connections that ended without a close."""
    return KeyedTable(path, ("connection_id",), ("opened_at",), ("last_at", "pieces", "n_bytes"))


def ingest_connections(chunks: DataFrame, prices: KeyedTable, broken: KeyedTable, checkpoint: str,
                       trigger: dict = PROCESSING_TRIGGER, silence: str = DEFAULT_SILENCE) -> StreamingQuery:
    """Upsert the valid records of complete connections into ``prices``, quarantine the
    others, and report connections that broke in ``broken``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            complete = batch.where(F.col("value").isNotNull()).select(
                F.col("connection_id").alias("payload_id"), F.col("last_at").alias("received_at"), "value")
            store_prices(prices, payload_price_records(complete), batch_id)
            broken.write_batch(batch.where(F.col("value").isNull()).drop("value"), batch_id)
        finally:
            batch.unpersist()

    with rocksdb_state(chunks.sparkSession):
        return start_query(connection_payloads(chunks, silence), checkpoint, trigger, name="connection_ingest", batch_fn=write)


def _ingested(spark: SparkSession, folder: str) -> tuple[KeyedTable, KeyedTable]:
    work = new_work_dir(spark, "connections")
    prices, broken = price_table(os.path.join(work, "prices")), broken_table(os.path.join(work, "broken"))
    chunks = read_sender_chunks(spark, table_path(folder, "sender_chunks"))
    run_to_end(ingest_connections(chunks, prices, broken, os.path.join(work, "checkpoint"), TO_END))
    return prices, broken


def connection_price_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest price per hotel and room from recorded connections, complete ones only."""
    prices, _ = _ingested(spark, folder)
    return prices.read(spark).select(*ROOM_KEY, "price", F.col("received_at").alias("updated_at"))


def broken_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Connections that broke off or fell silent, with what had come by then."""
    _, broken = _ingested(spark, folder)
    return broken.read(spark).select("connection_id", "opened_at", "last_at", "pieces", "n_bytes")


# Pieces with the number of silences before them, in their connection.
_PIECES_SQL = """
WITH spaced AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER w > INTERVAL 30 MINUTE, false) AS silent
  FROM sender_chunks WINDOW w AS (PARTITION BY connection_id ORDER BY seq)
), pieces AS (
  SELECT *, sum(CAST(silent AS INTEGER)) OVER (PARTITION BY connection_id ORDER BY seq) AS silences FROM spaced
)"""

CONNECTION_PRICE_INGEST_SQL = _prices.CURRENT_ROOM_PRICES_SQL.replace("WITH payloads AS", _PIECES_SQL + """, feed_payloads AS (
  SELECT connection_id AS payload_id, NULL AS source_host, max(received_at) AS received_at, NULL AS sent_at,
         decode(unhex(string_agg(hex(data), '' ORDER BY seq))) AS value
  FROM pieces
  WHERE connection_id IN (SELECT connection_id FROM pieces GROUP BY 1 HAVING bool_or(closed) AND max(silences) = 0)
  GROUP BY connection_id
), payloads AS""", 1)

BROKEN_CONNECTIONS_SQL = _PIECES_SQL + """, ended AS (
  SELECT connection_id, bool_or(closed) AS closed, max(silences) AS silences, max(received_at) AS last_at
  FROM pieces GROUP BY connection_id
)
SELECT connection_id, min(received_at) AS opened_at, max(received_at) AS last_at, count(*) AS pieces,
       sum(octet_length(data)) AS n_bytes
FROM pieces JOIN ended e USING (connection_id)
WHERE pieces.silences = 0 AND (e.silences > 0 OR NOT e.closed AND e.last_at + INTERVAL 31 MINUTE
                               < (SELECT max(received_at) FROM sender_chunks))
GROUP BY connection_id
"""
