"""Column expressions for the ``hotel_id,room_type,price;`` price feed.

The feed has no quoting or escaping: ``;`` ends a record and ``,`` separates
fields.  Splitting follows the JVM ``String.split`` rule the feed was designed
around: trailing empty records vanish, leading and inner ones stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_newline(value: Column | str) -> Column:
    """Remove one final ``\\n``; NULL stays NULL."""
    v = _col(value)
    return F.when(v.endswith("\n"), F.substring(v, F.lit(1), F.length(v) - 1)).otherwise(v)


def split_records(value: Column | str) -> Column:
    """Array of the ``;``-terminated records of a payload.

    One final newline is ignored.  NULL gives no records, ``''`` one empty
    record, a payload of only ``;`` none; otherwise trailing ``;`` are dropped
    and the rest split at every ``;``, keeping empty records at the start and
    inside.  Every step is linear in the payload's length, also on long runs of ``;``.
    """
    v = _col(value)
    trimmed = F.rtrim(strip_final_newline(v), F.lit(";"))
    empty = F.array().cast("array<string>")
    return (F.when(v.isNull(), empty)
            .when((v == "") | (v == "\n"), F.array(F.lit("")))
            .when(trimmed == "", empty)
            .otherwise(F.split(trimmed, ";", -1)))


def record_fields(record: Column | str) -> tuple[Column, Column, Column]:
    """``(hotel_id, room_type, price)``: the first three ``,``-separated fields, NULL when missing."""
    return fields_of(F.split(_col(record), ",", -1))


def record_parts(record: Column | str) -> Column:
    """All ``,``-separated fields of a record."""
    return F.split(_col(record), ",", -1)


def fields_of(parts: Column) -> tuple[Column, Column, Column]:
    """``(hotel_id, room_type, price)`` from the split fields of a record."""
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)


# A plain decimal number with white space (blank, tab, line feed, vertical tab, form feed,
# carriage return) at both ends: an optional sign, digits, and optionally a point with
# decimals, of which the group takes the first three.
_PRICE_TEXT = r"\A\s*+([+-]?[0-9]++(?:\.[0-9]{1,3}+)?+)[0-9]*+\s*+\z"


def price_amount(price: Column | str) -> Column:
    """The DECIMAL(12,2) amount of a price text, or NULL when it is not a storable price.

    The text, trimmed of white space at both ends, must be a plain decimal
    number (optional sign, digits, optionally a point and digits); it is
    rounded half away from zero to two decimals and must stay below 10^10 in
    magnitude.  Half-away rounding to two places only looks at the third
    decimal, so the number is cut to three decimals before an exact decimal
    cast: long inputs never lose precision.
    """
    exact = F.regexp_extract(_col(price), _PRICE_TEXT, 1).try_cast("decimal(15,3)")
    return F.round(exact, 2).try_cast("decimal(12,2)")


def reject_reason(hotel_id: Column | str, room_type: Column | str, price: Column | str,
                  amount: Column | str | None = None) -> Column:
    """First reason a parsed record cannot be stored, or NULL when it is valid.

    ``amount`` is the already computed ``price_amount(price)``, when at hand.
    """
    h, r, p = _col(hotel_id), _col(room_type), _col(price)
    a = price_amount(p) if amount is None else _col(amount)
    return (F.when(h.isNull() | (h == ""), F.lit("empty_hotel"))
            .when(r.isNull() | (r == ""), F.lit("missing_room"))
            .when(p.isNull(), F.lit("missing_price"))
            .when(a.isNull(), F.lit("bad_price")))


def has_separator(field: Column | str) -> Column:
    """True when a field holds a feed separator and cannot be written unescaped."""
    c = _col(field)
    return c.contains(",") | c.contains(";")


def feed_record(*fields: Column | str) -> Column:
    """One feed record: the fields joined by ``,`` (NULL written empty), followed by ``;``."""
    parts = [F.coalesce(_col(f).cast("string"), F.lit("")) for f in fields]
    return F.concat(F.concat_ws(",", *parts), F.lit(";"))


def price_text(amount: Column | str) -> Column:
    """A DECIMAL(12,2) amount written with exactly two decimals (``80.00``, ``-40.00``)."""
    return _col(amount).cast("decimal(12,2)").cast("string")
