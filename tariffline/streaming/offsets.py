"""Forward each message of a topic once, remembering offsets as ranges.

A broker hands out messages again after a restart.  What was seen of a stretch of a
partition is a few ranges of offsets, however many messages they hold: the state grows
with the gaps between them, not with the topic.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

# Offsets of a partition that are remembered together; stretches are handled in parallel.
STRETCH = 1 << 20

Ranges = list[tuple[int, int]]


def holds(ranges: Sequence[tuple[int, int]], offset: int) -> bool:
    """Whether ascending ``ranges`` (first, last) hold an offset."""
    at = bisect_right(ranges, (offset, float("inf"))) - 1
    return at >= 0 and offset <= ranges[at][1]


def with_offsets(ranges: Iterable[tuple[int, int]], offsets: Iterable[int]) -> Ranges:
    """``ranges`` and single ``offsets`` as ascending ranges; neighbours are joined."""
    joined: Ranges = []
    for first, last in sorted([*ranges, *((o, o) for o in offsets)]):
        if joined and first <= joined[-1][1] + 1:
            joined[-1] = joined[-1][0], max(joined[-1][1], last)
        else:
            joined.append((first, last))
    return joined


class _FirstSeen(StatefulProcessor):
    """Lets a stretch's rows pass whose offset was not seen before."""

    def __init__(self, columns: list[str]):
        self._columns = columns

    def init(self, handle) -> None:
        self._ranges = handle.getListState("seen", "first long, last long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        seen = [tuple(r) for r in self._ranges.get()] if self._ranges.exists() else []
        made, fresh = Row(*self._columns), set()
        for row in rows:
            offset = row["offset"]
            if offset not in fresh and not holds(seen, offset):
                fresh.add(offset)
                yield made(*(row[c] for c in self._columns))
        if fresh:
            self._ranges.put(with_offsets(seen, fresh))

    def close(self) -> None:
        pass


def first_deliveries(topic: DataFrame) -> DataFrame:
    """The rows of a stream with ``topic, partition, offset``, each of these once, across
    micro-batches and restarts; of copies, any one."""
    times = [name for name, kind in topic.dtypes if kind == "timestamp"]
    plain = topic.withColumns({c: F.unix_micros(c) for c in times})
    schema = ", ".join(f"`{name}` {kind}" for name, kind in plain.dtypes)
    keyed = (plain.withColumn("_stretch", F.floor(F.col("offset") / STRETCH))
             .groupBy("topic", "partition", "_stretch"))
    found = keyed.transformWithState(_FirstSeen(plain.columns), schema, "append", "none")
    return found.withColumns({c: F.timestamp_micros(c) for c in times})
