"""Ordered operations over per-key series that stay parallel under hot keys.

A plain window ``PARTITION BY key ORDER BY time`` sends every row of a key to
one task; a single hot key can then hold a third of the data.  Both operators
here cut each key's series into time buckets (``bucket`` is a
``date_trunc`` unit, a day by default), work inside ``(key, bucket)``
partitions, and carry the last value across bucket boundaries with a small
per-bucket summary.  The summary has at most one row per key and bucket and is
built with partial aggregation, so no step ever holds a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"

# Size of the bitmap that tells which buckets are looked into: 32 MB, however many there are.
_MARKS = 1 << 28


def _bucketed(df: DataFrame, time_col: str, bucket: str) -> DataFrame:
    return df.withColumn(_BUCKET, F.date_trunc(bucket, F.col(time_col)))


def value_changes(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  value: str, bucket: str = "day") -> DataFrame:
    """Rows where ``value`` differs from the previous row of the same key.

    Rows of each key are taken in ``order_by`` order (its first column is the
    time that buckets the series).  The first row of a key always counts.
    Adds ``old_<value>``: the previous row's value, NULL for the first.  Exact
    copies of a row (same key, order and value) never count twice.
    """
    keys, order_by = list(keys), list(order_by)
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(*order_by)
    ranked = (_bucketed(df, order_by[0], bucket)
              .withColumn("_old", F.lag(value).over(in_bucket))
              .withColumn("_row", F.row_number().over(in_bucket))
              .withColumn("_is_last", F.lead(F.lit(1)).over(in_bucket).isNull()))

    # Inside a bucket the previous row is at hand.  The first row of a bucket looks
    # back over the first and last rows of the key's buckets, at most two for each;
    # changes between them keep to the partition of their own bucket.
    first = F.col("_row") == 1
    changed = ~F.col("_old").eqNullSafe(F.col(value))
    edge = first | F.col("_is_last")
    across = Window.partitionBy(*keys, F.when(~edge, F.col(_BUCKET))).orderBy(_BUCKET, "_row")
    return (ranked.where(edge | changed)
            .withColumn("_before", F.lag(value).over(across))
            .withColumn("_is_start", F.lag(F.lit(1)).over(across).isNull() & first)
            .withColumn("_old", F.when(first, F.col("_before")).otherwise(F.col("_old")))
            .where(F.col("_is_start") | changed)
            .withColumnRenamed("_old", f"old_{value}")
            .drop(_BUCKET, "_row", "_is_last", "_before", "_is_start"))


def behind_high_mark(df: DataFrame, order_by: Sequence[str], event_time: str, delay: str,
                     high_before: Column | None = None, bucket: str = "minute") -> DataFrame:
    """Rows whose ``event_time`` is more than ``delay`` before the highest one of the rows before them.

    Rows are taken in ``order_by`` order, whose first column is the time that buckets
    them; those without it are never behind.  ``high_before`` is the highest event time
    of earlier data.  Only one summary row for each bucket is ever ordered as a whole.
    """
    rows = _bucketed(df.where(F.col(order_by[0]).isNotNull()), order_by[0], bucket)
    so_far = Window.partitionBy(_BUCKET).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = (rows.groupBy(_BUCKET).agg(F.max(event_time).alias("_high"))
             .select(_BUCKET, F.max("_high").over(earlier).alias("_carry")))
    start = F.lit(None).cast("timestamp") if high_before is None else high_before
    return (rows.withColumn("_so_far", F.max(event_time).over(so_far)).join(carry, _BUCKET)
            .where(F.col(event_time) < F.greatest("_so_far", "_carry", start) - F.expr(f"INTERVAL {delay}"))
            .select(*df.columns))


def _in_buckets(rows: DataFrame, buckets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` without most of those that agree with no row of ``buckets`` in ``columns``.

    Each bucket sets one bit of a bitmap, chosen by its hash.  Every row with a bucket
    passes; a few others do, where hashes meet.  ``rows`` are not shuffled.
    """
    mark = F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in columns]), F.lit(_MARKS))
    page, bit = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    marked = buckets.groupBy(page.alias("_page")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumns({"_page": page, "_bit": bit}).join(F.broadcast(marked), "_page")
            .where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).select(*rows.columns))


def asof_lookup(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                right_order: Sequence[str], values: Sequence[str],
                bucket: str = "day") -> DataFrame:
    """For each ``left`` row, the ``values`` of the latest ``right`` row of the same key
    whose time (first ``right_order`` column) is at or before ``left_time``.

    ``left`` keeps all its rows; the looked-up values are NULL where no right
    row qualifies.  Key columns compare exactly; a NULL key matches nothing.
    Left rows pass through unchanged, so they need no unique id.
    """
    keys, right_order, values = list(keys), list(right_order), list(values)
    right_time = right_order[0]
    no_null_key = F.lit(True)
    for k in keys:
        no_null_key = no_null_key & F.col(k).isNotNull()
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    value_struct = F.struct(*[F.col(v) for v in values])
    value_type = right.select(value_struct.alias("v")).schema["v"].dataType
    left_type = left.select(left_struct.alias("l")).schema["l"].dataType
    tie_struct = F.struct(*[F.col(c) for c in right_order[1:]]) if len(right_order) > 1 \
        else F.struct(F.lit(0).alias("_none"))
    tie_type = right.select(tie_struct.alias("t")).schema["t"].dataType

    right_rows = _bucketed(right.where(no_null_key), right_time, bucket)
    keyed_left = _bucketed(left.where(no_null_key), left_time, bucket)

    # Within a (key, bucket): right rows sort before left rows at equal time, so
    # a right row at exactly the left time counts; ties among right rows go by
    # the rest of right_order.  Right rows of other buckets only count in the summaries below.
    looked_into = keyed_left.select(*keys, _BUCKET).distinct()
    right_tagged = _in_buckets(right_rows, looked_into, [*keys, _BUCKET]).select(
        *keys, _BUCKET, F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
        tie_struct.alias("_tie"), value_struct.alias("_val"), F.lit(None).cast(left_type).alias("_left"))
    left_tagged = keyed_left.select(
        *keys, _BUCKET, F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast(tie_type).alias("_tie"), F.lit(None).cast(value_type).alias("_val"),
        left_struct.alias("_left"))
    in_bucket = (Window.partitionBy(*keys, _BUCKET).orderBy("_t", "_side", "_tie")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (right_tagged.unionByName(left_tagged)
               .withColumn("_found", F.last("_val", ignorenulls=True).over(in_bucket))
               .where(F.col("_side") == 1))

    # Latest right row of the key in any earlier bucket: per-bucket summaries
    # and the left buckets in one small series per key; a left bucket sorts
    # before the summary of its own bucket so that only earlier buckets count.
    last_in_bucket = (right_rows.groupBy(*keys, _BUCKET)
                      .agg(F.max_by(value_struct, F.struct(*[F.col(c) for c in right_order])).alias("_last"))
                      .withColumn("_kind", F.lit(0)))
    left_buckets = (looked_into
                    .withColumn("_last", F.lit(None).cast(value_type)).withColumn("_kind", F.lit(1)))
    per_key = (Window.partitionBy(*keys).orderBy(_BUCKET, F.col("_kind").desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (last_in_bucket.unionByName(left_buckets)
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(per_key))
             .where(F.col("_kind") == 1)
             .select(*keys, _BUCKET, "_carry"))

    found = F.coalesce(F.col("_found"), F.col("_carry"))
    keyed = (matched.join(carry, [*keys, _BUCKET], "left")
             .select(F.col("_left.*"), *[found.getField(v).alias(v) for v in values]))
    unkeyed = left.where(~no_null_key).select(
        *left.columns, *[F.lit(None).cast(value_type[v].dataType).alias(v) for v in values])
    return keyed.unionByName(unkeyed)
