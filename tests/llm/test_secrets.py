"""Spans from the automata against plain expressions, on made-up texts full of near misses."""

import random
import re

from tariffline.llm.automaton import LongestMatch, StartScan
from tariffline.llm.secret_scan import BASE_KINDS, secrets_in

# Kind, expression, group whose length counts, least length.
PLAIN = (("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
         ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32))
# The pieces, credentials among them, are made up for the test.
PIECES = ["token", "Secret", "password", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abc", "abcdefgh1", "AKIA", "Z9" * 7,
          "0f" * 8, "0f" * 20, "é", "ß日", "\n", "ghp_", "x" * 36, "xoxb-", "-----BEGIN PRIVATE KEY-----", "-", ".", "_", "\ud800"]


def test_base_kinds_equal_plain_expressions():
    draw = random.Random(3)
    found = 0
    for _ in range(20_000):
        text = "".join(draw.choices(PIECES, k=draw.randrange(14)))
        want = [(*m.span(), kind) for kind, finds, group, least in PLAIN
                for m in re.finditer(finds, text, re.ASCII) if len(m[group]) >= least]
        want.sort(key=lambda s: (s[0], BASE_KINDS.index(s[2])))
        assert [s for s in secrets_in(text) if s[2] in BASE_KINDS] == want, text
        found += len(want)
    assert found > 5_000


def test_starts_and_longest_ends():
    patterns = ["ab+", "b", "(ab|a)(c|bcd)?"]
    text = b"xabbcd ab"
    starts = {place for place in range(len(text)) for p in patterns if re.compile(p.encode()).match(text, place)}
    assert {place for place, _ in StartScan(patterns).starts_in(text)} == starts
    longest = LongestMatch(patterns)
    assert [longest.end(text, 1, i)[0] for i in range(3)] == [4, 1, 6]
    assert longest.end(b"abcd", 0, 2) == (4, 4) and longest.end(b"", 0, 0) == (0, 0)
    assert StartScan(patterns).starts_in(b"") == []
