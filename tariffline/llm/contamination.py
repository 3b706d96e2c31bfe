"""Find benchmark items in documents, also where they were edited.

A random walk reads a text step by step; the byte it reads decides whether it moves on
or reads the same place again.  Two texts with few edits between them so become strings
that agree in most steps, without any alignment.  Walks begin at every byte of a text and
of an item; those that agree in all of some sampled steps, their number chosen for the
item's size, make a candidate.  There a short and then a longer segment of the item is
compared with the text, many at once; where both are near, the edit distance of the whole
item decides.  Matches begin and end at the borders of words, where the script has them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm.batches import groups

LEAST_SIMILARITY = 0.8  # 1 - edits / length of the item
# Places of an item with the most edits, made at random, from which a walk still reads no
# edit, on average; it has none with a probability of about exp(-WALKS_LEFT).
WALKS_LEFT = 2
WALK_SIZES = (1, 2, 3, 5, 8, 11)  # bytes
LONGEST_WALK = WALK_SIZES[-1]
WALKS = 2               # from each place, with moves and sampled steps of their own
SAMPLED = 0.8           # share of the steps that must agree
SEGMENTS = (32, 64)     # bytes of an item that are compared at once, one bit each
# A segment may have this many times its share of the edits, as they are not spread evenly.
UNEVEN = 1.6
PLACE = 8               # starts of a segment that are compared together
SYMBOLS = 32            # that segments tell apart; others only seem more alike
# Items that one task compares at once; more are compared in several passes.
ITEMS_AT_ONCE = 20_000

_BYTES_AT_ONCE = 1 << 16
_HITS_AT_ONCE = 1 << 19
_MARGIN = 4             # bytes around a match that tell whether it begins or ends inside a word
_COMPARED_AT_ONCE = 1 << 15
_TABLE_BITS = 20
_GAP = bytes(2 * max(SEGMENTS))
_random = np.random.default_rng(5)
# Whether each byte moves a walk on, a bit for each step; and the steps that are sampled.
_MOVES = _random.integers(0, 1 << 32, (WALKS, 256), np.uint32)
_TAKEN = _random.random((WALKS, 2 * LONGEST_WALK)) < SAMPLED
_TAKEN[:, :5] = True  # the shortest walks have no steps to spare


def normalised(text: str | None) -> bytes:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def most_edits(size: int, similarity: float) -> int:
    """How many edits an item of this size may have."""
    return int((1 - similarity) * size + 1e-9)


def walk_size(size: int, similarity: float) -> int:
    """How many bytes the walks of an item read, on average.

    Edits cut an item into pieces, of which one is at least as long as their mean: some
    walks of that length never meet an edit.  Longer ones agree with fewer other texts
    and are taken where an item is long enough to keep ``WALKS_LEFT`` of them.
    """
    most = most_edits(size, similarity)
    walk = min(-(-(size - most) // (most + 1)), LONGEST_WALK)
    while walk < LONGEST_WALK and size * (1 - similarity) * similarity ** (walk + 1) >= WALKS_LEFT:
        walk += 1
    return max(size for size in WALK_SIZES if size <= max(walk, 1))


def walk_keys(data: np.ndarray, sizes: Sequence[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each walk and each of the ascending ``sizes``: a key of the sampled steps from every start.

    Steps are counted from the last: what a walk reads from a place is this byte and what
    a walk with a step less reads from the same place or the next.  So long walks are made
    of shorter ones, for all starts at once.
    """
    codes = data.astype(np.uint32) + np.uint32(1)
    keys, part, one = np.zeros(len(data) + 1, np.uint32), np.empty(len(data), np.uint32), np.uint32(1)
    here, after = keys[:-1], keys[1:]
    for number, (moves, taken) in enumerate(zip(_MOVES, _TAKEN)):
        keys[:] = number
        bits = moves[data]
        for step in range(2 * sizes[-1] - 1):
            # here = after where the byte moves the walk on
            np.subtract(after, here, out=part)
            part *= bits & one
            here += part
            bits >>= one
            if taken[step]:
                here *= np.uint32(0x01000193)
                here += codes
            if step % 2 == 0 and step // 2 + 1 in sizes:
                yield step // 2 + 1, here * np.uint32(0x9E3779B1)


def walk_reach(data: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each walk: how many bytes it reads from every start."""
    for moves in _MOVES:
        reach = np.ones(len(data) + 1, np.int64)
        for step in range(1, 2 * size - 1):
            reach[:-1] = np.where(moves[data] >> np.uint32(step) & np.uint32(1), reach[1:] + 1, reach[:-1])
        yield reach[:-1]


def _edits(item: bytes, text: bytes, from_start: bool = False) -> Iterator[int]:
    """After each byte of ``text``: the fewest edits between ``item`` and a part that ends
    there, or the part from the start of ``text``.

    A column of the edit table is kept as bits that say where it grows and where it
    falls, so a byte of text costs a few operations on whole integers.
    """
    size = len(item)
    full, last = (1 << size) - 1, 1 << (size - 1)
    places: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    grows, falls, score = full, 0, size
    for c in text:
        equal = places.get(c, 0)
        through = (((equal & grows) + grows) ^ grows) | equal | falls
        up, down = falls | ~(through | grows) & full, grows & through
        score += bool(up & last) - bool(down & last)
        up, down = (up << 1 | from_start) & full, down << 1 & full
        grows, falls = down | ~(through | up) & full, up & through
        yield score


def edit_distance_within(item: bytes, text: bytes) -> int:
    """The fewest edits that turn ``item`` into some part of ``text``."""
    return min(_edits(item, text), default=len(item)) if text else len(item)


def edits_between_borders(item: bytes, text: bytes) -> int:
    """The same for parts of ``text`` that neither begin nor end inside a word.

    Letters of scripts that are written without spaces are no part of words.
    """
    inside, word = [], False
    for c in text:
        if c < 0x80:
            word = chr(c).isalnum()
        elif c >= 0xC0:  # the first byte of a character; those from U+0800 on have three or more
            word = c < 0xE0
        inside.append(word)
    border = [True, *(not (one and other) for one, other in zip(inside, inside[1:])), True]
    best = len(item)
    # The nearest ends first: a part has at least the edits that its end has without borders.
    for edits, end in sorted((n, i) for i, n in enumerate(_edits(item, text), 1) if border[i]):
        if edits >= best:
            break
        before = text[max(end - len(item) - best, 0):end][::-1]
        best = min([best, *(n for i, n in enumerate(_edits(item[::-1], before, True), 1) if border[end - i])])
    return best


class _Segments:
    """Overlapping pieces of items, of at most ``length`` bytes."""

    def __init__(self, items: Sequence[bytes], similarity: float, length: int):
        self.length, self.stride = length, length // 2
        rows, symbols, first = [], [], [0]
        for number, text in enumerate(items):
            data, last = np.frombuffer(text, np.uint8), max(len(text) - length, 0)
            most = most_edits(len(text), similarity)
            if last:
                most = min(most, int(UNEVEN * (1 - similarity) * length))
            for start in range(0, last + self.stride, self.stride):
                start = min(start, last)
                rows.append((number, start, min(len(text), length), most))
                symbols.append(_symbol_places(data[start:start + length], length))
            first.append(len(rows))
        self.numbers, self.starts, self.sizes, self.most = np.array(rows, np.int64).reshape(-1, 4).T.copy()
        self.symbols = np.array(symbols, f"u{length // 8}").reshape(-1)
        self.first = np.array(first)

    def nearest(self, numbers: np.ndarray, middles: np.ndarray) -> np.ndarray:
        """The segments of items that lie best around places in them."""
        wanted = np.maximum((middles - self.length // 2 + self.stride // 2) // self.stride, 0)
        return np.minimum(self.first[numbers] + wanted, self.first[numbers + 1] - 1)

    def near(self, symbols: np.ndarray, owners: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether segments are in a text, given as symbols, with few edits near their places.

        The columns of ``edit_distance_within``, for many segments at once; each
        ends at the highest bit of its number.
        """
        near = np.zeros(len(owners), bool)
        kind = self.symbols.dtype.type
        one, high = kind(1), kind(self.length - 1)
        for low in range(0, len(owners), _COMPARED_AT_ONCE):
            chosen = slice(low, low + _COMPARED_AT_ONCE)
            sizes, most = self.sizes[owners[chosen]], self.most[owners[chosen]]
            row, at = owners[chosen] * SYMBOLS, np.maximum(places[chosen] - most, 0)
            grows = ~kind(0) << (self.length - sizes).astype(kind)
            falls, score = np.zeros_like(grows), sizes.astype(kind)
            best = score.copy()
            for step in range(int((sizes + 2 * most).max()) + PLACE):
                equal = self.symbols[row + symbols[step:][at]]
                through = (((equal & grows) + grows) ^ grows) | equal | falls
                up, down = falls | ~(through | grows), grows & through
                score += up >> high
                score -= down >> high
                up <<= one
                down <<= one
                grows, falls = down | ~(through | up), up & through
                np.minimum(best, score, out=best)
            near[chosen] = best <= most
        return near


def _symbol_places(segment: np.ndarray, length: int) -> list[int]:
    """For each symbol, the bits of its places in a segment; bits before it fit any."""
    before = length - len(segment)
    places = [(1 << before) - 1] * SYMBOLS
    for i, symbol in enumerate((segment % SYMBOLS).tolist()):
        places[symbol] |= 1 << before + i
    return places


class ItemFinder:
    """Finds given items in texts."""

    def __init__(self, items: Sequence[tuple[int, str | None]], similarity: float = LEAST_SIMILARITY):
        self.similarity = similarity
        self.items = [(i, t) for i, t in ((i, normalised(t)) for i, t in items) if t]
        self.short, self.long = (_Segments([t for _, t in self.items], similarity, n) for n in SEGMENTS)
        walks = defaultdict(list)
        for number, (_, text) in enumerate(self.items):
            size = walk_size(len(text), similarity)
            data = np.frombuffer(text, np.uint8)
            for (_, keys), reach in zip(walk_keys(data, [size]), walk_reach(data, size)):
                at = np.flatnonzero(np.arange(len(text)) + reach <= len(text))
                owners = self.short.nearest(np.full(len(at), number), at + size // 2)
                walks[size].append((keys[at], owners, at - self.short.starts[owners]))
        self.walks = {}
        for size, parts in sorted(walks.items()):
            keys, owners, offsets = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(keys, kind="stable")
            distinct, first = np.unique(keys[order], return_index=True)
            known = np.zeros(1 << _TABLE_BITS, bool)
            known[distinct >> np.uint32(32 - _TABLE_BITS)] = True
            self.walks[size] = (known, distinct, np.append(first, len(keys)), owners[order].astype(np.int32),
                                offsets[order].astype(np.int32))

    def find(self, texts: Sequence[str | None]) -> list[list[tuple[int, int]]]:
        """(item_id, edits) of the items in each text, by item_id."""
        data = [normalised(t) for t in texts]
        found: list[list[tuple[int, int]]] = []
        for first, last in groups([len(x) for x in data]):
            found += self._find(data[first:last])
        return found

    def _find(self, data: Sequence[bytes]) -> list[list[tuple[int, int]]]:
        joined = np.frombuffer(b"".join(_GAP + x for x in data) + _GAP + _GAP, np.uint8)
        ends = np.cumsum([len(_GAP) + len(x) for x in data])
        near: dict[tuple[int, int], set[int]] = defaultdict(set)
        for numbers, starts, places in self._near_segments(joined % SYMBOLS, self._hits(joined)):
            texts = np.searchsorted(ends, places, "right")
            begins = places - starts - np.array([ends[t] - len(data[t]) for t in texts.tolist()], np.int64)
            for text, number, begin in zip(texts.tolist(), numbers.tolist(), begins.tolist()):
                near[text, number].add(begin)
        edits: dict[tuple[int, int], int] = {}
        for (text, number), begins in near.items():
            item_id, item = self.items[number]
            most = most_edits(len(item), self.similarity)
            for low, high in _ranges(sorted(begins), most + PLACE):
                best = edits.get((text, item_id), most + 1)
                if best == 0:
                    break
                part = data[text][max(low - most - _MARGIN, 0):high + PLACE + len(item) + most + _MARGIN]
                if edit_distance_within(item, part) < best and (distance := edits_between_borders(item, part)) < best:
                    edits[text, item_id] = distance
        found: list[list[tuple[int, int]]] = [[] for _ in data]
        for (text, item_id), distance in sorted(edits.items()):
            found[text].append((item_id, distance))
        return found

    def _hits(self, joined: np.ndarray) -> Iterator[np.ndarray]:
        """Short segments from which a walk agrees with the text's, and where they would
        start, as one number: the segment and, in the last 36 bits, the place."""
        for begin in range(0, len(joined), _BYTES_AT_ONCE):
            part = joined[begin:begin + _BYTES_AT_ONCE + 2 * LONGEST_WALK]
            for size, hashes in walk_keys(part, list(self.walks)):
                hashes = hashes[:_BYTES_AT_ONCE]
                known, keys, first, owners, offsets = self.walks[size]
                at = np.flatnonzero(known[hashes >> np.uint32(32 - _TABLE_BITS)])
                key = np.minimum(np.searchsorted(keys, hashes[at]), len(keys) - 1)
                same = keys[key] == hashes[at]
                at, key = at[same], key[same]
                ends = np.cumsum(first[key + 1] - first[key])
                low = 0
                while low < len(at):
                    done = ends[low - 1] if low else 0
                    high = max(int(np.searchsorted(ends, done + _HITS_AT_ONCE, "right")), low + 1)
                    chosen = slice(low, high)
                    n = first[key[chosen] + 1] - first[key[chosen]]
                    hit = np.arange(n.sum()) + np.repeat(first[key[chosen]] - (ends[chosen] - done) + n, n)
                    place = (np.repeat(at[chosen], n) + begin - offsets[hit]) // PLACE
                    yield owners[hit] * np.int64(1 << 36) + place
                    low = high

    def _near_segments(self, symbols: np.ndarray, hits: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        """Items, places in them and places in the text near which they meet with few edits."""
        waiting: list[np.ndarray] = []
        for more in chain(hits, [None]):
            if more is not None:
                waiting.append(more)
            if waiting and (more is None or sum(map(len, waiting)) >= _HITS_AT_ONCE):
                pairs = np.sort(np.concatenate(waiting))
                pairs = pairs[np.diff(pairs, prepend=-1) > 0]
                waiting = []
                owners, places = pairs >> 36, (pairs & (1 << 36) - 1) * PLACE
                near = self.short.near(symbols, owners, places)
                numbers, starts = self.short.numbers[owners[near]], self.short.starts[owners[near]]
                wider = self.long.nearest(numbers, starts + self.short.length // 2)
                places = places[near] + self.long.starts[wider] - starts
                near = self.long.near(symbols, wider, places)
                yield numbers[near], self.long.starts[wider[near]], places[near]


def _ranges(values: Sequence[int], gap: int) -> Iterator[tuple[int, int]]:
    """First and last of the ascending values that follow each other within ``gap``."""
    first = 0
    for i in range(1, len(values) + 1):
        if i == len(values) or values[i] - values[i - 1] > gap:
            yield values[first], values[i - 1]
            first = i


def items_in(benchmark: DataFrame, text: Column, similarity: float = LEAST_SIMILARITY) -> Column:
    """The items of ``benchmark`` (item_id, text) that a text holds, each with its
    edits: ``array<struct<item_id, edits>>``.

    Case and white space do not count.  NULL and empty texts hold nothing and are
    nothing to hold; rows without an item_id are ignored.  Items are dealt out to
    the tasks in passes of at most ``ITEMS_AT_ONCE``.
    """
    known = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    passes = -(-max(known.count(), 1) // ITEMS_AT_ONCE)
    shares = [known.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i) for i in range(passes)]
    return F.concat(*(_found_by(benchmark.sparkSession, ItemFinder(
        [(r["item_id"], r["text"]) for r in share.orderBy("item_id", "text").collect()], similarity), text)
        for share in shares))


def _found_by(spark: SparkSession, finder: ItemFinder, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(finder)

    @F.pandas_udf("array<struct<item_id: long, edits: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "edits": e} for i, e in row]
                          for row in shared.value.find(list(texts))], dtype=object)

    return find(text)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document, with the edits between them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return (documents.select("doc_id", items_in(benchmark, F.col("text")).alias("items"))
            .select("doc_id", F.inline("items")))
