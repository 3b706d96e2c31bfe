"""Keyed reductions: one row per key, latest by an explicit order.

A keyed table that receives upserts keeps, per key, the row of the last write.
Here the write order is explicit (``order_by`` columns), so the result does not
depend on how rows were batched, repeated or partitioned.  ``max_by`` plans as
a partial aggregate, so each task reduces its rows to one per key before the
shuffle and a hot key never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with the ``values`` (and ``order_by``) of its greatest ``order_by``."""
    carried = list(dict.fromkeys([*values, *order_by]))
    latest = F.max_by(F.struct(*carried), F.struct(*order_by)).alias("_latest")
    return (df.groupBy(*keys).agg(latest)
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in carried]))


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop copies: rows that agree on ``keys`` are copies of one another, keep one."""
    return df.dropDuplicates(list(keys))
