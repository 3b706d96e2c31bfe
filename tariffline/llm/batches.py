"""Helpers shared by the text operators: bounded buffers, held-out rows, kept results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffline.session import checkpoint_root

# Bytes that one vectorised step works on; arrays of several times this size
# are its whole memory need, however long a text is.
BUFFER_BYTES = 1 << 20


def groups(sizes: Sequence[int], limit: int = BUFFER_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges [first, last) of consecutive items whose sizes add up to at most
    ``limit``; an item over the limit is alone in its range."""
    first = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


class Remembered(dict):
    """Results of ``find`` by key.  Each time ``limit`` of them are held, those that were
    not asked for since the last time are forgotten, so frequent keys stay."""

    def __init__(self, find: Callable, limit: int):
        super().__init__()
        self._find, self._limit, self._earlier = find, limit, {}

    def __missing__(self, key):
        if len(self) >= self._limit:
            self._earlier = dict(self)
            self.clear()
        found = self._earlier.pop(key, None)
        self[key] = found = self._find(key) if found is None else found
        return found


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the cluster's shared checkpoint folder.

    Later steps reread it, also after an executor is lost; Spark removes the
    files when the result is no longer referenced and
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
