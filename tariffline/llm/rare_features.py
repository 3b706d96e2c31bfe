"""Document fingerprints from improbable features.

Every window of a text's bytes is ranked by how unusual its entropy is.  Windows
that are the most unusual in many neighbourhoods are the text's features; they go
into a chain of Bloom filters, each holding a fixed number.  Two texts are alike
as far as their filters share more bits than chance would give them.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffline.llm.batches import groups

WINDOW = 32          # bytes of a feature
NEIGHBOURHOOD = 32   # windows that compete; a power of two
WINS = 8             # neighbourhoods that a feature must win
FILTER_BITS = 2048
FILTER_FEATURES = 160
FEATURE_BITS = 5
TYPICAL_ENTROPY = 3.5  # bits a byte, of 32-byte windows of prose

# c * log2(c), scaled to integers, so that equal texts get equal sums wherever they lie.
_SCALE = 1 << 16
_SPREAD = np.array([round(c * np.log2(max(c, 1)) * _SCALE) for c in range(WINDOW + 1)])
_GROWTH = np.diff(_SPREAD, prepend=0)
_TYPICAL = round((np.log2(WINDOW) - TYPICAL_ENTROPY) * WINDOW * _SCALE)
_PADDING = bytes(WINDOW + NEIGHBOURHOOD)
_NEVER = np.int64(1) << 62


def _spreads(data: np.ndarray) -> np.ndarray:
    """For each window: the sum of c * log2(c) over its byte counts c; a window's
    entropy falls as this grows."""
    after, before = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[:-lag] == data[lag:]).view(np.uint8)
        after[:-lag] += same
        before[lag:] += same
    steps = _GROWTH[before[WINDOW:] + 1] - _GROWTH[after[:-WINDOW] + 1]
    first = _SPREAD[np.bincount(data[:WINDOW], minlength=256)].sum()
    return first + np.concatenate([[0], np.cumsum(steps)])


def _features(data: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Starts of the selected windows; ``real`` marks where a text's windows start."""
    rarity = np.abs(_spreads(data) - _TYPICAL)
    place = np.arange(len(rarity), dtype=np.int64)
    cost = ((_NEVER >> 32) - rarity << 32) | place
    cost[~real[:len(cost)]] = _NEVER | place[~real[:len(cost)]]
    width = 1
    while width < NEIGHBOURHOOD:
        cost = np.minimum(cost[:-width], cost[width:])
        width *= 2
    winners = (cost & 0xFFFFFFFF)[real[:len(cost)]]
    wins = np.bincount(winners, minlength=len(data))
    return np.flatnonzero(wins >= WINS)


def fingerprints(texts: Sequence[str | None]) -> list[str]:
    """One fingerprint for each text, the same for equal texts; empty for NULL
    and empty texts.  A text too short for a feature is one feature as a whole."""
    found: list[str] = []
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    for first, last in groups([len(x) for x in data]):
        found += _fingerprints(data[first:last])
    return found


def _fingerprints(data: Sequence[bytes]) -> list[str]:
    joined = np.frombuffer(_PADDING.join(data) + _PADDING, np.uint8)
    sizes = np.array([len(x) for x in data])
    starts = np.concatenate([[0], np.cumsum(sizes + len(_PADDING))[:-1]])
    real = np.zeros(len(joined), bool)
    for at, size in zip(starts, sizes):
        real[at:at + min(size, max(size - WINDOW + 1, 1))] = True
    chosen = _features(joined, real)
    owner = np.searchsorted(starts, chosen, "right") - 1
    lacking = np.flatnonzero((np.bincount(owner, minlength=len(data)) == 0) & (sizes > 0))
    chosen = np.concatenate([chosen, starts[lacking]])
    owner = np.concatenate([owner, lacking])
    order = np.argsort(owner, kind="stable")
    chosen, owner = chosen[order], owner[order]

    words = np.ascontiguousarray(joined[chosen[:, None] + np.arange(WINDOW)]).view(np.uint64)
    mixed = np.zeros(len(words), np.uint64)
    for word in words.T:
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    counts = np.bincount(owner, minlength=len(data))
    chains = -(-counts // FILTER_FEATURES)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    row = np.repeat(np.cumsum(chains) - chains, counts) + within // FILTER_FEATURES
    bits = np.zeros((int(chains.sum()), FILTER_BITS), bool)
    for i in range(FEATURE_BITS):
        bits[row, ((mixed >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    filters = np.packbits(bits, axis=1)
    ends = np.cumsum(chains)
    return [base64.b64encode(filters[e - n:e].tobytes()).decode() for n, e in zip(chains, ends)]


def likeness(one: str | None, other: str | None) -> float:
    """How alike two fingerprinted texts are: 1 for equal fingerprints, 0 for
    no more common bits than chance gives; NULL counts as an empty text's."""
    one, other = one or "", other or ""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    short, long = (np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64)
                   for x in sorted((one, other), key=lambda x: (len(x), x)))
    ones, others = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (short, long))
    common = np.array([np.bitwise_count(long & row).sum(axis=1, dtype=np.int64) for row in short])
    chance = ones[:, None] * others / FILTER_BITS
    most = np.minimum(ones[:, None], others)
    share = np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1)
    return float((share.max(axis=1) * ones).sum() / ones.sum())


def fingerprint(**texts: Column) -> Column:
    """The fingerprints of several text columns as a struct with the same names.
    A text that occurs again in a batch of rows is fingerprinted once."""
    names = list(texts)

    @F.pandas_udf(", ".join(f"{name} string" for name in names))
    def made(*columns: pd.Series) -> pd.DataFrame:
        rows = [[t or "" for t in column] for column in columns]
        known = list(dict.fromkeys(t for row in rows for t in row))
        found = dict(zip(known, fingerprints(known)))
        return pd.DataFrame({name: pd.Series([found[t] for t in row], dtype=object)
                             for name, row in zip(names, rows)})

    return made(*texts.values())


def alike(one: Column, other: Column) -> Column:
    """The likeness, from 0 to 1, of two fingerprint columns."""

    @F.pandas_udf("double")
    def compared(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([likeness(a, b) for a, b in zip(ones, others)], dtype=float)

    return compared(one, other)
