"""Column expressions for seasons, seasonal rates and JSON rate messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The season rule: coefficient per calendar month, later entries winning
# where lists overlap.  Months 5, 9 and 12 get 120; months 6, 7 and 8 get 150;
# every other month gets the base coefficient 100.
BASE_COEFFICIENT = 100
SEASONS: tuple[tuple[tuple[int, ...], int], ...] = (
    ((5, 9, 12), 120),
    ((6, 7, 8), 150),
)

# Fixed schema of a rate message.
RATE_MESSAGE_SCHEMA = "month INT, rate DOUBLE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_coefficient(month: Column | str,
                       seasons: Sequence[tuple[Sequence[int], int]] = SEASONS,
                       base: int = BASE_COEFFICIENT) -> Column:
    """Coefficient of a calendar month; NULL for a NULL month."""
    m = _col(month)
    expr = None
    # Later season lists win, so they are tested first.
    for months, coefficient in reversed(list(seasons)):
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(coefficient)) if expr is None else expr.when(cond, F.lit(coefficient))
    expr = F.when(m.isNotNull(), F.lit(base)) if expr is None else expr.when(m.isNotNull(), F.lit(base))
    return expr.cast("int")


def seasonal_rate(coefficient: Column | str, draw: Column | str) -> Column:
    """``floor((1 + draw) * coefficient) / 100``, every step in IEEE doubles."""
    scaled = (F.lit(1.0) + _col(draw).cast("double")) * _col(coefficient).cast("double")
    return F.floor(scaled).cast("double") / F.lit(100.0)


def uniform_draw(seed: int, *keys: Column | str) -> Column:
    """A uniform number in [0, 1) that depends on ``seed`` and the row's ``keys`` alone.

    The same row gets the same draw in every retry, partition and run; other seeds give
    independent draws.  The top 53 bits of a 64-bit hash fill the double's fraction.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), *keys), 11)
    return bits.cast("double") * F.lit(2.0 ** -53)


def parse_rate_message(value: Column | str) -> Column:
    """Array of the rate objects in a message (bytes or text), NULL where it is not JSON.

    The text is read as the elements of an array, so that text after the first
    object is not ignored.
    """
    text = _col(value).cast("string")
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"ARRAY<STRUCT<{RATE_MESSAGE_SCHEMA}>>",
                       {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})


def rate_fields(parsed: Column | str) -> tuple[Column, Column]:
    """``(month, rate)`` of a message parsed by ``parse_rate_message``.

    A field is NULL when missing, null or of another JSON type; a message that is not
    exactly one JSON object gives NULL for both.  Non-numeric rate tokens such as
    ``"NaN"`` are not JSON numbers and give NULL.
    """
    found = _col(parsed)
    only = F.when(F.size(found) == 1, F.get(found, 0))
    rate = only.getField("rate")
    return only.getField("month").alias("month"), F.when(~F.isnan(rate), rate).alias("rate")


def encode_rate_message(month: Column | str, rate: Column | str) -> Column:
    """UTF-8 bytes of ``{"month":M,"rate":R}``, compact, shortest round-tripping double."""
    return F.to_json(F.struct(_col(month).cast("int").alias("month"),
                              _col(rate).cast("double").alias("rate"))).cast("binary")
