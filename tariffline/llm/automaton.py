"""Deterministic automata for many byte patterns.

Patterns are written in a small part of the usual regular expression syntax:
literals, escapes (also ``\\xHH``), classes, groups, ``|``, ``?``, ``*``, ``+``,
``{n}`` and ``{n,}``.  All of them are compiled together by subset construction, and the
result is minimised.

``StartScan`` reads a text once, backwards, and tells where matches of any pattern start.
``LongestMatch`` then reads on from such a start to the end of the longest match there.
Together they give leftmost, longest matches without trying each place or pattern.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from operator import length_hint


class _Positions:
    """A nondeterministic automaton: byte steps and empty steps between states."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.step: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.empty.append([])
        self.step.append([])
        return len(self.empty) - 1

    def backwards(self) -> _Positions:
        """The same states with every step turned round."""
        turned = _Positions()
        for _ in self.empty:
            turned.state()
        for s, (empty, steps) in enumerate(zip(self.empty, self.step)):
            for t in empty:
                turned.empty[t].append(s)
            for chars, t in steps:
                turned.step[t].append((chars, s))
        return turned


class _Pattern:
    """Adds one pattern to the positions, piece by piece from left to right."""

    def __init__(self, pattern: str, into: _Positions):
        self.text, self.at, self.nfa = pattern, 0, into

    def add(self, start: int) -> int:
        """The pattern's last state, reached from ``start``."""
        end = self.choice(start)
        if self.at != len(self.text):
            raise ValueError(f"unexpected {self.text[self.at]!r} at {self.at} in {self.text!r}")
        return end

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def choice(self, start: int) -> int:
        end = self.nfa.state()
        self.nfa.empty[self.sequence(start)].append(end)
        while self.peek() == "|":
            self.at += 1
            self.nfa.empty[self.sequence(start)].append(end)
        return end

    def sequence(self, start: int) -> int:
        while self.peek() not in ("", "|", ")"):
            start = self.repeated(start)
        return start

    def repeated(self, start: int) -> int:
        """One item with its repetition; the item is read again for each copy."""
        item = self.at
        entry = self.nfa.state()
        self.nfa.empty[start].append(entry)
        end = self.item(entry)
        after = self.at
        least, endless, optional = self.count()
        resume = self.at
        if optional:
            self.nfa.empty[entry].append(end)
        for _ in range(least - 1):
            self.at, entry = item, self.nfa.state()
            self.nfa.empty[end].append(entry)
            end = self.item(entry)
            assert self.at == after
        if endless:
            self.nfa.empty[end].append(entry)
        self.at = resume
        return end

    def count(self) -> tuple[int, bool, bool]:
        """Copies at least, whether more may follow, whether none will do."""
        sign = self.peek()
        if sign in ("?", "*", "+") and sign:
            self.at += 1
            return 1, sign != "?", sign != "+"
        if sign != "{":
            return 1, False, False
        end = self.text.index("}", self.at)
        least, comma, most = self.text[self.at + 1:end].partition(",")
        self.at = end + 1
        if most or int(least) < 1:
            raise ValueError(f"only {{n}} and {{n,}} from 1 on are known, in {self.text!r}")
        return int(least), bool(comma), False

    def item(self, start: int) -> int:
        if self.peek() == "(":
            self.at += 3 if self.text.startswith("(?:", self.at) else 1
            end = self.choice(start)
            if self.peek() != ")":
                raise ValueError(f"open group in {self.text!r}")
            self.at += 1
            return end
        chars = self.members() if self.peek() == "[" else frozenset([self.byte()])
        end = self.nfa.state()
        self.nfa.step[start].append((chars, end))
        return end

    def members(self) -> frozenset[int]:
        self.at += 1
        found: set[int] = set()
        while self.peek() != "]":
            first = last = self.byte()
            if self.peek() == "-" and self.text[self.at + 1:self.at + 2] != "]":
                self.at += 1
                last = self.byte()
            found.update(range(first, last + 1))
        self.at += 1
        return frozenset(found)

    def byte(self) -> int:
        sign = self.peek()
        self.at += 1
        if sign == "\\":
            sign = self.peek()
            self.at += 1
            if sign == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
        return sign.encode("latin-1")[0]


class StartScan:
    """Finds where matches of several patterns start."""

    def __init__(self, patterns: Sequence[str]):
        nfa, starts, ends = _Positions(), {}, []
        for i, pattern in enumerate(patterns):
            start = nfa.state()
            starts[start] = 1 << i
            ends.append(_Pattern(pattern, nfa).add(start))
        turned = nfa.backwards()
        first = turned.state()
        turned.empty[first] += ends
        table, found = _minimised(*_determinised(turned, first, starts, anywhere=True))
        self.states = len(table)
        self._rows = _linked(table, found)

    def starts_in(self, data: bytes) -> list[tuple[int, int]]:
        """``(place, bits)`` in order: bit i is set if a match of pattern i starts there."""
        starts, row, at = [], self._rows, reversed(data)
        while True:
            c = 0
            try:
                for c in at:
                    row = row[c]
            except TypeError:  # the last step reached a start, and c came after it
                starts.append((length_hint(at) + 1, row.found))
                row = row.row[c]
                continue
            if isinstance(row, _Match):
                starts.append((0, row.found))
            return starts[::-1]


class LongestMatch:
    """Finds how far matches of several patterns reach from a given start."""

    def __init__(self, patterns: Sequence[str]):
        nfa = _Positions()
        start = nfa.state()
        ends = {_Pattern(p, nfa).add(start): 1 << i for i, p in enumerate(patterns)}
        self._table, self._found = _minimised(*_determinised(nfa, start, ends, anywhere=False))
        self.states = len(self._table)
        self._stuck = {s for s, row in enumerate(self._table) if not self._found[s] and set(row) == {s}}

    def end(self, data: bytes, start: int, pattern: int) -> tuple[int, int]:
        """``(end, bits)`` of the longest match of ``pattern`` from ``start``, ``start`` itself
        if there is none; the bits tell which patterns match up to that end."""
        state, end, bits = 0, start, 0
        for at in range(start, len(data)):
            state = self._table[state][data[at]]
            if self._found[state] >> pattern & 1:
                end, bits = at + 1, self._found[state]
            elif state in self._stuck:
                break
        return end, bits


class _Match:
    """Stands in a row for a state in which patterns end."""

    __slots__ = ("found", "row")

    def __init__(self, found: int, row: list):
        self.found, self.row = found, row


def _determinised(nfa: _Positions, start: int, ends: dict[int, int],
                  anywhere: bool) -> tuple[list[list[int]], list[int]]:
    """Subset construction; with ``anywhere`` a pattern may begin at every byte."""

    def closed(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in nfa.empty[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(s for s in seen if nfa.step[s] or s in ends)

    again = {start} if anywhere else set()
    first, idle = closed({start}), closed(again)
    queue = list(dict.fromkeys([first, idle]))
    number, table, found = {subset: i for i, subset in enumerate(queue)}, [], []
    for subset in queue:
        found.append(sum({ends[s] for s in subset if s in ends}))
        targets: dict[int, set[int]] = defaultdict(set)
        for s in subset:
            for chars, to in nfa.step[s]:
                for c in chars:
                    targets[c].add(to)
        row, known = [number[idle]] * 256, {}
        for c, to in targets.items():
            key = frozenset(to)
            if key not in known:
                known[key] = closed(to | again)
                if known[key] not in number:
                    number[known[key]] = len(queue)
                    queue.append(known[key])
            row[c] = number[known[key]]
        table.append(row)
    return table, found


def _minimised(table: list[list[int]], found: list[int]) -> tuple[list[list[int]], list[int]]:
    """Merge states that no text can tell apart, by refining a partition."""
    # Bytes that every state treats alike are compared once.
    columns = list(dict.fromkeys(zip(*table)))
    block = list(found)
    count = 0
    while True:
        names: dict[tuple, int] = {}
        block = [names.setdefault((block[s], *(block[column[s]] for column in columns)), len(names))
                 for s in range(len(table))]
        if len(names) == count:
            break
        count = len(names)
    member = {b: s for s, b in reversed(list(enumerate(block)))}
    return [[block[t] for t in table[member[b]]] for b in range(count)], [
        found[member[b]] for b in range(count)]


def _linked(table: list[list[int]], found: list[int]) -> list:
    """Rows that hold the next row itself, so a byte costs one list access."""
    rows: list[list] = [[] for _ in table]
    entry = [_Match(f, row) if f else row for f, row in zip(found, rows)]
    for row, targets in zip(rows, table):
        row.extend(entry[t] for t in targets)
    return rows[0]
