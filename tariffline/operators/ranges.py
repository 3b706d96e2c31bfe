"""Overlapping ranges of dates: flatten them once, then look dates up.

Both steps work in bins of one calendar month.  A key's ranges are cut at the months'
ends, so a bin has at most 31 pieces however many ranges overlap in it, a lookup meets at
most 31 pieces for each row, and a key with many rows is spread over its months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BIN = "_month"


def flatten_ranges(ranges: DataFrame, keys: Sequence[str], first: str, last: str,
                   order_by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Pieces that do not overlap, each with the ``values`` of the latest range that covers it.

    ``first`` and ``last`` are the columns of a range's first and last day.  Ranges that
    lack a day or end before they start cover nothing; of ranges equal in ``order_by``, the
    greater values win.  Returns ``keys``, the piece's month and days, and ``winner``, a
    struct of ``order_by`` and ``values``.
    """
    month_of = [F.trunc(c, "month") for c in (first, last)]
    cut = (ranges.where(F.col(first) <= F.col(last))
           .withColumn(_BIN, F.explode(F.sequence(*month_of, F.expr("INTERVAL 1 MONTH"))))
           .select(*keys, _BIN, F.greatest(first, _BIN).alias("_from"),
                   F.least(last, F.last_day(_BIN)).alias("_to"),
                   F.struct(*order_by, *values).alias("winner")))
    # The sweep: every day on which a range starts or has just ended begins a piece.
    starts = cut.select(*keys, _BIN, F.explode(F.array("_from", F.date_add("_to", 1))).alias("_first")).distinct()
    following = F.lead("_first").over(Window.partitionBy(*keys, _BIN).orderBy("_first"))
    pieces = starts.withColumn("_last", F.date_sub(following, 1)).where(F.col("_last").isNotNull())
    return (pieces.join(cut, [*keys, _BIN]).where(F.col("_first").between(F.col("_from"), F.col("_to")))
            .groupBy(*keys, _BIN, "_first", "_last").agg(F.max("winner").alias("winner")))


def range_lookup(rows: DataFrame, pieces: DataFrame, keys: Sequence[str], day: str, into: str) -> DataFrame:
    """``rows`` with ``into``: the ``winner`` of the piece that ``day`` falls in, or NULL."""
    r, p = rows.alias("r"), pieces.alias("p")
    same = F.trunc(F.col(f"r.{day}"), "month") == F.col(f"p.{_BIN}")
    for key in keys:
        same &= F.col(f"r.{key}") == F.col(f"p.{key}")
    within = F.col(f"r.{day}").between(F.col("p._first"), F.col("p._last"))
    return r.join(p, same & within, "left").select("r.*", F.col("p.winner").alias(into))
