"""Encode texts with a SentencePiece BPE model by backtracking, and decode them.

BPE builds tokens by merging, best pair first.  Instead of merging a whole text, the
encoder walks through it: it takes the longest piece that begins at its place, and
keeps it only where the piece before it and the piece itself also come out as these
two when their joined text is merged.  Where no piece fits, it takes the last one back
and remembers the place as failed.  A text has exactly one sequence in which all
neighbours fit, and that is the one that merging gives.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm.batches import Remembered

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# What a worker remembers: encoded words of ordinary length, and judged pairs of pieces.
CACHED_WORDS, WORD_CHARS, CACHED_PAIRS = 400_000, 40, 500_000
# Texts that are encoded or decoded before their results leave the task.
ROWS = 256

# Numbers of the model file: its kinds of pieces, and the model type of BPE.
NORMAL, UNKNOWN, CONTROL, BYTE, BPE = 1, 2, 3, 6, 2


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a message in protocol buffer form."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield number, message[at:at + size]
        at += size


def read_pieces(model: bytes) -> list[tuple[str, float, int]]:
    """Text, score and kind of every piece of a BPE model, by id.

    Models of another type, without byte pieces, or with pieces that the user
    defined or that are not in use, are refused: they follow further rules.
    """
    pieces = []
    kind_of_model = None
    for number, value in _fields(model):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            pieces.append((piece[1].decode("utf-8"), score, piece.get(3, NORMAL)))
        elif number == 2:
            kind_of_model = dict(_fields(value)).get(3)
    kinds = {kind for _, _, kind in pieces}
    if kind_of_model != BPE or BYTE not in kinds or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError("only BPE models with byte pieces and without user-defined or unused ones can be encoded")
    return pieces


class PieceEncoder:
    """Encodes and decodes texts with one model file, as the sentencepiece library does."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_file=path)
        pieces = read_pieces(self._library.serialized_model_proto())
        self._scores = {text: score for text, score, kind in pieces if kind == NORMAL}
        single = {int(text[1:-1], 16): i for i, (text, _, kind) in enumerate(pieces) if kind == BYTE}
        self._codes = Remembered(lambda char: array("i", [single[b] for b in char.encode("utf-8")]).tobytes(), 1 << 20)
        self._codes.update((text, array("i", [i]).tobytes()) for i, (text, _, kind) in enumerate(pieces) if kind == NORMAL)
        self._found = ahocorasick.Automaton()
        for text in self._scores:
            if len(text) > 1:
                self._found.add_word(text, text)
        self._found.make_automaton()
        # The next shorter piece that begins a piece; at last its first character.
        self._shorter = {text: next((text[:n] for n in range(len(text) - 1, 1, -1) if text[:n] in self._scores), text[0])
                         for text in self._scores if len(text) > 1}
        # Where no piece continues over the start of a word, words do not affect each other.
        apart = not any(SPACE in text.lstrip(SPACE) for text in self._scores)
        self._words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+").findall
        self._fit = Remembered(lambda pair: self.merged("".join(pair)) == [p for p in pair if p], CACHED_PAIRS)
        self._known_word = Remembered(self._word, CACHED_WORDS).__getitem__

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit integers of this machine."""
        words = self._words(self._library.normalize(text))
        short = max(map(len, words), default=0) <= WORD_CHARS
        return b"".join(map(self._known_word if short else self._any_word, words))

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that are not UTF-8 become U+FFFD."""
        return self._library.decode(ids)

    def merged(self, text: str) -> list[str]:
        """``text`` merged from single characters: the best pair first, of equal ones the leftmost."""
        parts, score, none = list(text), self._scores.get, float("-inf")
        joined = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > none:
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], none)
        return parts

    def _any_word(self, word: str) -> bytes:
        return self._known_word(word) if len(word) <= WORD_CHARS else self._word(word)

    def _word(self, word: str) -> bytes:
        return b"".join(map(self._codes.__getitem__, self.split(word)))

    def split(self, word: str) -> list[str]:
        """The pieces of a word; a character that no piece holds stands alone."""
        longest = list(word)
        for end, piece in self._found.iter(word):  # by end, so longer ones come later
            longest[end + 1 - len(piece)] = piece
        fit, next_shorter, size = self._fit, self._shorter.get, len(word)
        failed = bytearray(size // 8 + 1)
        pieces: list[str] = []
        at, before, piece = 0, "", longest[0]
        while True:
            end = at + len(piece)
            if fit[before, piece] and not failed[end >> 3] >> (end & 7) & 1:
                pieces.append(piece)
                if end == size:
                    return pieces
                at, before, piece = end, piece, longest[end]
                continue
            while not (shorter := next_shorter(piece)):
                failed[at >> 3] |= 1 << (at & 7)
                piece = pieces.pop()
                at -= len(piece)
                before = pieces[-1] if pieces else ""
            piece = shorter


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file; a worker keeps it, and what it remembers, for its next tasks."""
    return PieceEncoder(path)


def encode_texts(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` of every row of ``documents`` (doc_id, text), without begin or end ids.

    NULL and empty texts have no ids; repeated rows are encoded each; other columns are
    left out.  ``model`` is a model file on every executor, or one added with ``addFile``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                found = [encoder.encode(text or "") for text in rows["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], ids], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(documents.dtypes)['doc_id']}, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that its ids stand for; NULL ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                ids = rows["ids"].flatten().to_numpy(zero_copy_only=False).tolist()
                ends = np.cumsum([0, *(size or 0 for size in rows["ids"].value_lengths().to_pylist())]).tolist()
                texts = pa.array([encoder.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, f"doc_id {dict(encoded.dtypes)['doc_id']}, ids array<int>, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's ids, and a digest of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
