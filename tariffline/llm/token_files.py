"""Tokenised documents in shards of raw token ids, with keyed access.

A shard is one row of a Parquet table, so that Spark writes and commits it on any
store.  It holds the ids of consecutive documents end to end, as little-endian
integers of two or four bytes, the documents' keys, and an index: a minimal perfect
hash that gives each key a slot, and in the slot a fingerprint of the key and where
its ids begin and end.  Shards follow each other in ascending key order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm.perfect_hash import PerfectHash, mixed
from tariffline.session import new_work_dir

END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARD_TOKENS = 1 << 21

_SLOT = np.dtype([("fingerprint", "<u4"), ("length", "<u4"), ("start", "<u8")])
_SHARDS = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("first_key", pa.int64()), ("last_key", pa.int64()),
    ("n_tokens", pa.int64()), ("before", pa.int64()), ("width", pa.int32()), ("keys", pa.binary()),
    ("hash_rows", pa.binary()), ("hash_words", pa.binary()), ("slots", pa.binary()), ("ids", pa.binary())])
_SHARDS_DDL = ("part int, shard int, first_key long, last_key long, n_tokens long, before long, width int, "
               "keys binary, hash_rows binary, hash_words binary, slots binary, ids binary")


# How the byte-level rule splits a text into words.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Such vocabularies write each byte as a visible character: Latin-1's own, and for
# the others those from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTES = {**{chr(b): b for b in _VISIBLE},
          **{chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}}


class TextEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer file.

    The file's merges are carried out by a faster library that ranks pairs by the ids of
    what they merge to.  Files with other rules are refused.  A text that holds an added
    token's string, which may span words, is encoded by the file's own library.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self._tokenizer.to_str())
        model, split = rules["model"], rules["pre_tokenizer"] or {}
        merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        if (rules["normalizer"] or model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split["use_regex"]
                or split["add_prefix_space"] or merged != sorted(set(merged))):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        ranks = {bytes(map(_BYTES.__getitem__, word)): i for word, i in model["vocab"].items() if word not in self._added}
        self._merge = Encoding("merges", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> bytes:
        """The ids of a text, as bytes of ``type``."""
        if any(a in text for a in self._added):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()
        return np.array(self._merge(text), self.type).tobytes()


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file; a worker keeps it for its next tasks."""
    return TextEncoder(path)


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end: int = END_OF_DOCUMENT) -> None:
    """Encode ``documents`` (doc_id, text) and write them to ``path``.

    Each document is its text's ids and then ``end``; NULL texts are empty.  Rows
    without a doc_id have no key and are left out.  Of rows with the same doc_id
    all are written, the index leads to the first.  ``tokenizer`` is a tokenizer
    file or has been added to the session with ``addFile``.
    """
    ordered = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        closing = np.array([end], encoder.type).tobytes()
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        for keys, ids in _shards(batches, encoder, closing):
            row = {"part": part, "shard": shard, "before": before, **_packed(keys, ids, encoder.type)}
            yield pa.RecordBatch.from_pylist([row], _SHARDS)
            shard, before = shard + 1, before + row["n_tokens"]

    ordered.mapInArrow(pack, _SHARDS_DDL).write.parquet(f"{path}/shards")
    shards = documents.sparkSession.read.parquet(f"{path}/shards")
    sizes = sorted(shards.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    documents.sparkSession.createDataFrame(
        [(p, start) for (p, _), start in zip(sizes, starts)], "part int, part_start long"
    ).coalesce(1).write.parquet(f"{path}/parts")


def _shards(batches: Iterable[pa.RecordBatch], encoder: TextEncoder,
            closing: bytes) -> Iterator[tuple[list[int], list[bytes]]]:
    """Keys and ids of consecutive documents, about ``SHARD_TOKENS`` ids at a time."""
    keys: list[int] = []
    ids: list[bytes] = []
    size = 0
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows = batch.slice(at, 256).to_pydict()
            for key, found in zip(rows["doc_id"], map(encoder.encode, rows["text"])):
                if size and size + len(found) > SHARD_TOKENS * encoder.type.itemsize:
                    yield keys, ids
                    keys, ids, size = [], [], 0
                keys.append(key)
                ids.append(found + closing)
                size += len(ids[-1])
    if keys:
        yield keys, ids


def _packed(keys: list[int], ids: list[bytes], kind: np.dtype) -> dict:
    """A shard's columns."""
    lengths = np.array([len(x) for x in ids]) // kind.itemsize
    starts = np.cumsum(lengths) - lengths
    distinct, first = np.unique(np.array(keys, np.int64), return_index=True)
    index = PerfectHash.of(distinct.view(np.uint64))
    slots = np.zeros(len(distinct), _SLOT)
    at = index.numbers(distinct.view(np.uint64))
    slots["fingerprint"][at] = _key_fingerprint(distinct)
    slots["start"][at], slots["length"][at] = starts[first], lengths[first]
    return {"first_key": keys[0], "last_key": keys[-1], "n_tokens": int(lengths.sum()), "width": kind.itemsize,
            "keys": np.array(keys, "<i8").tobytes(), "hash_rows": index.rows.astype("<i8").tobytes(),
            "hash_words": index.words.astype("<u8").tobytes(), "slots": slots.tobytes(), "ids": b"".join(ids)}


def _key_fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys.view(np.uint64), 1 << 20) >> np.uint64(32)).astype(np.uint32)


def read_tokens(spark: SparkSession, path: str, keys: Sequence[int] | None = None) -> DataFrame:
    """(doc_id, start, ids) of the written documents, or of those among ``keys``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    32-bit integers.  Each document is found through its shard's index.  With
    ``keys``, only the shards whose key range can hold one are read; keys that
    were not written have no row.
    """
    wanted = None if keys is None else np.unique(np.array(list(keys), np.int64))
    shards = spark.read.parquet(f"{path}/shards")
    if wanted is not None:
        held = F.lit(False)
        for key in wanted.tolist():
            held = held | F.lit(key).between(F.col("first_key"), F.col("last_key"))
        shards = shards.where(held)
    placed = shards.join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                own = np.unique(np.frombuffer(row["keys"], "<i8"))
                asked = own if wanted is None else wanted
                ids = np.frombuffer(row["ids"], f"<u{row['width']}")
                known, slots = _found(row, asked)
                base = row["part_start"] + row["before"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(known), pa.array(slots["start"].astype(np.int64) + base),
                    pa.array([ids[s:s + n].astype("<u4").tobytes()
                              for s, n in zip(slots["start"].tolist(), slots["length"].tolist())], pa.binary())],
                    schema=schema)

    return (placed.select("keys", "hash_rows", "hash_words", "slots", "ids", "width", "before", "part_start")
            .mapInArrow(unpack, "doc_id long, start long, ids binary"))


def _found(row: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``keys`` that a shard's index knows, and their slots."""
    index = PerfectHash(np.frombuffer(row["hash_rows"], "<i8"), np.frombuffer(row["hash_words"], "<u8"))
    slots = np.frombuffer(row["slots"], _SLOT)
    at = index.numbers(keys.view(np.uint64))
    known = (at >= 0) & (slots["fingerprint"][at] == _key_fingerprint(keys))
    return keys[known], slots[at[known]]


def tokenized(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` to a new folder and read back, for each: doc_id, start,
    n_tokens, ids_crc32 (of its ids as little-endian 32-bit integers)."""
    spark = documents.sparkSession
    path = new_work_dir(spark, "tokens")
    write_tokens(documents, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_tokens(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) DIV 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token position, count and checksum of every document, read back from files."""
    return tokenized(spark.read.parquet(f"{folder}/documents.parquet"))
