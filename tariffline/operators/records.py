"""From price-feed payloads to parsed, validated price records.

All steps are narrow (no shuffle): a payload row becomes its records with
``posexplode``, and parsing and validation are JVM column expressions, so the
whole chain runs in the scan's stage without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline.functions import feed as ff

# Columns that order price records: arrival time, then payload, then position.
RECORD_ORDER = ("received_at", "payload_id", "pos")


def split_payloads(payloads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per record: the payload's columns (``value`` dropped) plus ``pos`` and ``record``.

    With ``keep_empty`` a payload without records still gives one row with
    NULL ``pos`` and ``record``, which per-payload counts need.
    """
    others = [c for c in payloads.columns if c != "value"]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return payloads.select(*others, explode(ff.split_records("value")).alias("pos", "record"))


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``hotel_id``, ``room_type`` and ``price`` strings, by position, untrimmed.

    The record is split once, inside a one-row generator, and the three
    fields are read from that array.
    """
    others = list(records.columns)
    parts = records.select(*others, F.inline(F.array(F.struct(ff.record_parts("record").alias("_parts")))))
    hotel_id, room_type, price = ff.fields_of(F.col("_parts"))
    return parts.select(*others, hotel_id.alias("hotel_id"), room_type.alias("room_type"),
                        price.alias("price"))


def classify_records(parsed: DataFrame) -> DataFrame:
    """Add ``amount`` (DECIMAL(12,2), NULL unless storable) and ``reason`` (NULL when valid).

    The amount is produced by a one-row ``inline`` generator: later filters on
    it or on the reason then read a computed column instead of having the
    parsing expression copied into them by the optimizer.
    """
    others = list(parsed.columns)
    amounts = parsed.select(*others, F.inline(F.array(F.struct(
        ff.price_amount("price").alias("amount")))))
    return amounts.withColumn("reason", ff.reject_reason("hotel_id", "room_type", "price", "amount"))


def payload_price_records(payloads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Split, parse and classify in one narrow step."""
    return classify_records(parse_records(split_payloads(payloads, keep_empty)))


def valid_rows(payloads: DataFrame) -> DataFrame:
    """The payload's columns (``value`` dropped), its number of ``records``, and ``rows``:
    the storable ones as ``hotel_id, room_type, pos, amount``, sorted.

    A payload stays one row, so that copies of it can be dropped after the parsing,
    when only counts or few records are left to shuffle.
    """
    others = [c for c in payloads.columns if c != "value"]
    parts = F.transform(ff.split_records("value"), ff.record_parts)
    split = payloads.select(*others, F.inline(F.array(F.struct(parts.alias("_parts")))))

    def row(fields, pos):
        hotel_id, room_type, price = ff.fields_of(fields)
        return F.struct(hotel_id.alias("hotel_id"), room_type.alias("room_type"), pos.alias("pos"),
                        ff.price_amount(price).alias("amount"))

    def storable(r):
        return (r["hotel_id"] != "") & (r["room_type"] != "") & r["amount"].isNotNull()

    rows = F.sort_array(F.filter(F.transform("_parts", row), storable))
    return split.select(*others, F.inline(F.array(F.struct(F.size("_parts").alias("records"), rows.alias("rows")))))


def hotel_counts(payloads: DataFrame) -> DataFrame:
    """The payload's columns (``value`` dropped), its number of ``records`` and of ``valid``
    ones, and ``hotels``: each hotel with its number of valid records."""
    others = [c for c in payloads.columns if c != "value"]
    rows = F.col("rows")
    starts = F.array_compact(F.transform(rows, lambda r, i: F.when(
        ~F.get(rows, i - 1)["hotel_id"].eqNullSafe(r["hotel_id"]), i)))
    marked = valid_rows(payloads).select(*others, "records", F.inline(F.array(F.struct(
        F.size(rows).alias("valid"), F.transform(rows, lambda r: r["hotel_id"]).alias("_hotels"),
        starts.alias("_starts")))))
    return marked.select(*others, "records", "valid", F.transform("_starts", lambda at, i: F.struct(
        F.get("_hotels", at).alias("hotel_id"),
        (F.coalesce(F.get("_starts", i + 1), F.col("valid")) - at).alias("valid"))).alias("hotels"))


def valid_records(payloads: DataFrame) -> DataFrame:
    """Only the storable records, with their amount."""
    return (payload_price_records(payloads).where(F.col("reason").isNull())
            .drop("reason"))


def rejected_records(payloads: DataFrame) -> DataFrame:
    """Only the records that cannot be stored, with the first reason that applies."""
    return payload_price_records(payloads).where(F.col("reason").isNotNull())
