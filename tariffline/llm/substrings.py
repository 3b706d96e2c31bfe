"""Remove long byte strings that occur earlier in the corpus.

Prefix-free parsing: in every string of ``LENGTH`` bytes the place with the least
rolling hash is its trigger, and neighbouring strings with the same trigger form a
phrase.  Equal strings have equal triggers wherever they occur, so

* phrases that are equal as a whole repeat the first of them in corpus order;
* only phrases that share a trigger but differ can still have strings in common,
  and only their suffixes are compared one by one.

Texts therefore cost a few records for each hundred bytes instead of one for every
byte.  Each task first settles what repeats within its own rows and sends each
trigger once, so a passage that very many documents share is never gathered.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm.batches import BUFFER_BYTES, groups, kept

LENGTH = 100
_TRIGGER = 37                       # bytes hashed for a trigger
_CHOICES = LENGTH - _TRIGGER + 1    # places for it in a string
# Text whose records meet in one task.
BUCKET_BYTES = 1 << 28
# Documents whose own repeats a task settles at once.
DOCUMENTS_AT_ONCE = 1500

_RECORD = np.dtype([("trigger", "<u8"), ("phrase", "<u8"), ("doc_id", "<i8"), ("at", "<i8"), ("count", "<u2")])
# A phrase of this value stands for several phrases with one trigger.
_SEVERAL = np.uint64(0)
_REMOVE, _COMPARE = 0, 1


def _doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of strings twice as long."""
    left = hashes[:-size]
    return (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[size:]


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the trigger-sized and of the ``LENGTH``-sized string at each place."""
    found, size = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9), 1
    while size < 32:
        found, size = _doubled(found, size), size * 2
    triggers = _doubled(found, _TRIGGER - size)
    triggers ^= triggers >> np.uint64(29)
    triggers *= np.uint64(0x94D049BB133111EB)
    triggers ^= triggers >> np.uint64(32)
    return triggers, _doubled(_doubled(found, size), LENGTH - 64)


class _Block:
    """Texts end to end, with the places where a string of ``LENGTH`` bytes starts."""

    def __init__(self, parts: list[tuple[int, int, bytes]]):
        self.doc_ids = np.array([p[0] for p in parts], np.int64)
        self.offsets = np.array([p[1] for p in parts], np.int64)
        sizes = np.array([len(p[2]) for p in parts], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.triggers, self.strings = _hashes(np.frombuffer(b"".join(p[2] for p in parts), np.uint8))
        self.last = self.starts + sizes - LENGTH + 1

    def phrases(self) -> np.ndarray:
        """A record for each phrase."""
        place = np.arange(len(self.triggers), dtype=np.uint64)
        least = (self.triggers & ~np.uint64((1 << 22) - 1)) | place
        width = 1
        while width < _CHOICES:
            step = min(width, _CHOICES - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        chosen = (least & np.uint64((1 << 22) - 1)).astype(np.int64)
        begins = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        begins = np.union1d(begins, self.starts[self.starts < len(chosen)])
        owner = np.searchsorted(self.starts, begins, "right") - 1
        ends = np.minimum(np.append(begins[1:], len(chosen)), self.last[owner])
        real = ends > begins
        begins, ends, owner = begins[real], ends[real], owner[real]
        found = np.zeros(len(begins), _RECORD)
        # Least hashes are small; this spreads them evenly over the buckets.  48 bits do:
        # phrases whose triggers agree by chance are only compared without need.
        found["trigger"] = self.triggers[chosen[begins]] * np.uint64(0x9E3779B97F4A7C15) & ~np.uint64(0xFFFF)
        both = (self.strings[begins] ^ (self.strings[begins] >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        found["phrase"] = (both + self.strings[ends - 1] * np.uint64(3) + (ends - begins).astype(np.uint64)) | np.uint64(1)
        found["doc_id"], found["at"] = self.doc_ids[owner], begins - self.starts[owner] + self.offsets[owner]
        found["count"] = ends - begins
        return found

    def suffixes(self, spans: list[np.ndarray]) -> np.ndarray:
        """A record for each string that starts in the given spans of each text."""
        owner = np.repeat(np.arange(len(spans)), [len(s) for s in spans])
        rows = np.concatenate(spans) if len(spans) else np.zeros((0, 2), np.int64)
        low = np.maximum(rows[:, 0] - self.offsets[owner], 0) + self.starts[owner]
        high = np.minimum(rows.sum(axis=1) - self.offsets[owner] + self.starts[owner], self.last[owner])
        sizes = np.maximum(high - low, 0)
        places = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        owner = np.repeat(owner, sizes)
        found = np.zeros(len(places), _RECORD)
        found["trigger"], found["phrase"], found["count"] = self.strings[places], 1, 1
        found["doc_id"], found["at"] = self.doc_ids[owner], places - self.starts[owner] + self.offsets[owner]
        return found


def _blocks(doc_ids: Iterable[int], texts: Iterable[str | None]) -> Iterator[tuple[list[int], _Block]]:
    """Rows and their texts in blocks; long texts in parts that overlap, so that
    every string lies in exactly one part."""
    parts = [(row, doc_id, at, data[at:at + BUFFER_BYTES + LENGTH - 1])
             for row, (doc_id, data) in enumerate(zip(doc_ids, map(_as_bytes, texts)))
             for at in range(0, max(len(data) - LENGTH + 1, 0), BUFFER_BYTES)]
    for first, last in groups([len(p[3]) for p in parts]):
        yield [p[0] for p in parts[first:last]], _Block([p[1:] for p in parts[first:last]])


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
            yield batch.slice(at, DOCUMENTS_AT_ONCE)


def _as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _settle(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What records tell about each other.

    Returns the records, sorted by trigger, phrase and corpus order; which of them
    repeat an earlier one as a whole; and which must be compared string by string,
    as their trigger also has other phrases.
    """
    records = records[np.lexsort((records["at"], records["doc_id"], records["phrase"], records["trigger"]))]
    trigger, phrase = records["trigger"], records["phrase"]
    new_trigger = np.concatenate([[True], trigger[1:] != trigger[:-1]])[:len(records)]
    new_phrase = new_trigger | np.concatenate([[True], phrase[1:] != phrase[:-1]])[:len(records)]
    first = np.flatnonzero(new_phrase)[np.cumsum(new_phrase) - 1]
    several = phrase == _SEVERAL
    repeats = ~several & ((records["doc_id"] != records["doc_id"][first]) | (records["at"] != records["at"][first]))
    at = np.cumsum(new_trigger) - 1
    phrases = np.bincount(at, new_phrase & ~several) + 2 * np.bincount(at, several)
    return records, repeats, ~repeats & ~several & (phrases[at] > 1)


def _answers(records: np.ndarray, action: int) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": records["doc_id"], "at": records["at"],
                         "count": records["count"].astype(np.int32), "action": np.int32(action)})


def _to_bytes(records: np.ndarray) -> bytes:
    """Records column by column, and each column by the rank of its bytes: high bytes
    are mostly equal or zero, so the shuffle's compression takes them away."""
    least = int(records["doc_id"].min())
    columns = [np.ascontiguousarray(records[name] - (least if name == "doc_id" else 0)) for name in _RECORD.names]
    return np.array([len(records), least], "<i8").tobytes() + b"".join(
        column.view(np.uint8).reshape(len(column), -1).T.tobytes() for column in columns)


def _from_bytes(data: bytes) -> np.ndarray:
    size, least = np.frombuffer(data, "<i8", 2).tolist()
    found, at = np.zeros(size, _RECORD), 16
    for name in _RECORD.names:
        kind = _RECORD[name]
        ranks = np.frombuffer(data, np.uint8, size * kind.itemsize, at).reshape(kind.itemsize, size)
        found[name] = np.ascontiguousarray(ranks.T).view(kind)[:, 0]
        at += size * kind.itemsize
    found["doc_id"] += least
    return found


_MESSAGES = "bucket int, settled boolean, records binary"
_MESSAGE_SCHEMA = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("records", pa.binary())])


def _messages(found: list[np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Settle a task's own records; one record for each trigger goes to its bucket."""
    records, repeats, compare = _settle(np.concatenate(found) if found else np.zeros(0, _RECORD))
    if not len(records):
        return
    rest = records[~repeats].copy()
    rest["phrase"][compare[~repeats]] = _SEVERAL
    sent = rest[np.concatenate([[True], rest["trigger"][1:] != rest["trigger"][:-1]])]
    own = [(a, r) for a, r in ((_REMOVE, records[repeats]), (_COMPARE, records[compare])) if len(r)]
    for action, settled in own:
        settled = settled.copy()
        settled["trigger"], settled["phrase"] = action, 0
        yield from _dealt(settled, np.arange(len(settled)) * buckets // len(settled), True)
    yield from _dealt(sent, (sent["trigger"] >> np.uint64(32)).astype(np.int64) * buckets >> 32, False)


def _dealt(records: np.ndarray, bucket: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    rows = [{"bucket": int(bucket[a]), "settled": settled, "records": _to_bytes(records[a:b])}
            for a, b in zip(edges, np.append(edges[1:], len(records)))]
    yield pa.RecordBatch.from_pylist(rows, _MESSAGE_SCHEMA)


def _resolved(messages: DataFrame) -> DataFrame:
    """(doc_id, at, count, action): strings to remove, and phrases to compare."""

    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        settled = [_from_bytes(r) for r in rows["records"][rows["settled"]]]
        sent = [_from_bytes(r) for r in rows["records"][~rows["settled"]]]
        done = [_answers(r, int(r["trigger"][0])) for r in settled]
        if sent:
            records, repeats, compare = _settle(np.concatenate(sent))
            done += [_answers(records[repeats], _REMOVE), _answers(records[compare], _COMPARE)]
        return pd.concat(done)

    return messages.groupBy("bucket").applyInPandas(resolve, "doc_id long, at long, count int, action int")


def _by_document(answers: DataFrame) -> DataFrame:
    return answers.groupBy("doc_id").agg(F.collect_list(F.struct("at", "count")).alias("spans"))


def _spans(column: pa.Array) -> list[np.ndarray]:
    """(start, number of strings) rows of each list; none for NULL."""
    values = column.flatten()
    flat = np.stack([values.field("at").to_numpy(zero_copy_only=False),
                     values.field("count").to_numpy(zero_copy_only=False).astype(np.int64)], axis=1)
    ends = np.cumsum([n or 0 for n in column.value_lengths().to_pylist()]).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


def repeated_strings(documents: DataFrame) -> DataFrame:
    """(doc_id, at, count): starts of the strings of ``LENGTH`` bytes that also start
    earlier, in runs.  Earlier is a smaller doc_id, or the same document further left.
    """
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(size // BUCKET_BYTES + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = batch.to_pydict()
            yield from _messages([block.phrases() for _, block in _blocks(rows["doc_id"], rows["text"])], buckets)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows, spans = batch.select(["doc_id", "text"]).to_pydict(), _spans(batch.column("spans"))
            yield from _messages([block.suffixes([spans[row] for row in owners])
                                  for owners, block in _blocks(rows["doc_id"], rows["text"])], buckets)

    first = kept(_resolved(texts.mapInArrow(parse, _MESSAGES)))
    shared = texts.join(_by_document(first.where(F.col("action") == _COMPARE)), "doc_id")
    second = _resolved(shared.select("doc_id", "text", "spans").mapInArrow(compare, _MESSAGES))
    return first.where(F.col("action") == _REMOVE).unionByName(second).select("doc_id", "at", "count")


def without_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the bytes of strings that occur earlier.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and ``kept``,
    the remaining bytes.  Strings are judged on the texts as they came; overlapping
    ones all count.  NULL texts are empty; rows without a doc_id are left out; rows
    that share a doc_id count as one document.
    """
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                           _spans(batch.column("spans"))):
                data = _as_bytes(text.as_py())
                low, high = _merged(spans)
                edges = [0, *np.stack([low, high], axis=1).ravel().tolist(), len(data)]
                rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": int((high - low).sum()),
                             "n_spans": len(low),
                             "kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (texts.join(_by_document(repeated_strings(documents)), "doc_id", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def _merged(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that the strings cover."""
    if not len(spans):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans.sum(axis=1) + LENGTH - 1)
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return spans[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(spans)) - 1]


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
