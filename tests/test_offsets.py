"""Messages are forwarded once, with state that grows with gaps, on made-up topics."""

import datetime as dt
import random

import pytest

from tariffline.plans.rates import RATE_TOPIC
from tariffline.streaming.offsets import holds, with_offsets


def test_ranges_hold_what_was_added():
    rng = random.Random(1)
    ranges, seen = [], set()
    for _ in range(60):
        new = {rng.randrange(200) for _ in range(rng.randrange(12))}
        ranges, seen = with_offsets(ranges, new), seen | new
        assert [o for o in range(200) if holds(ranges, o)] == sorted(seen)
        assert all(a[1] + 1 < b[0] for a, b in zip(ranges, ranges[1:]))
