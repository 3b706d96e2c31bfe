"""Format conversations for training, with the spans that the loss covers.

Turns lie between control strings.  Where a text itself holds a control string of
this or another common chat format, a backslash after its first character keeps it
from being read as one; reading the format back removes it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tariffline.llm.chat_template import Template

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Control strings of this format, then those of other common chat formats.
CONTROLS = (TURN, SAYS, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

TEMPLATE = (
    "{% for message in messages %}" + TURN + "{{ message.role | guard }}" + SAYS
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text | guard }}{% endgeneration %}"
    + "{% else %}{{ message.text | guard }}{% endif %}" + END + "\n{% endfor %}")

# A longer conversation is returned in several rows, so that none grows without bound.
PART_CHARS = 4_000_000

_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
_CONTROL = re.compile(rf"([<\[])(\\*)(?={_REST})")
_GUARDED = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
_ONE_TURN = re.compile(
    f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}\n", re.DOTALL)

_PARTS = "part int, formatted string, loss array<struct<start: int, end: int>>"


def guard(text: str) -> str:
    """``text`` without control strings; ``unguard`` gives it back."""
    return _CONTROL.sub(r"\1\\\2", text)


def unguard(text: str) -> str:
    return _GUARDED.sub(r"\1\2", text)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, part, formatted, loss: the text in parts, in order, and the
    spans of each part that lie in generation blocks (code points, end exclusive).
    Nearly every conversation is one part.  Turns follow ``turn``; rows with the
    same turn follow role and text, repeated rows are repeated turns.  NULL roles
    and texts are empty.  Turns are read and rendered one by one, so a very long
    conversation never lies in memory as a whole.
    """
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template, {"guard": guard})
        rows = (row for batch in batches for row in batch.to_pylist())
        done: list[dict] = []
        size = 0
        for conv_id, messages in groupby(rows, key=lambda row: row["conv_id"]):
            messages = ({"role": m["role"] or "", "text": m["text"] or ""} for m in messages)
            for row in _parts(compiled.render({"messages": messages})):
                done.append({"conv_id": conv_id, **row})
                size += len(row["formatted"])
                if size >= PART_CHARS:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    id_type = dict(turns.dtypes)["conv_id"]
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("conv_id", pa.int64() if id_type == "bigint" else pa.string()), ("part", pa.int32()),
                        ("formatted", pa.string()), ("loss", pa.list_(span))])
    return ordered.mapInArrow(render, f"conv_id {id_type}, {_PARTS}")


def _parts(pieces: Iterator[tuple[str, bool]]) -> Iterator[dict]:
    """Rows of a conversation's output; no piece is cut."""
    text: list[str] = []
    loss: list[dict] = []
    part = at = 0
    for piece, marked in pieces:
        if at and at + len(piece) > PART_CHARS:
            yield {"part": part, "formatted": "".join(text), "loss": loss}
            text, loss, at, part = [], [], 0, part + 1
        if marked:
            loss.append({"start": at, "end": at + len(piece)})
        text.append(piece)
        at += len(piece)
    yield {"part": part, "formatted": "".join(text), "loss": loss}


def turns_in(parts: Iterator[str]) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation, given part by part."""
    rest = ""
    for part in parts:
        rest += part
        at = 0
        while found := _ONE_TURN.match(rest, at):
            yield unguard(found[1]), unguard(found[2])
            at = found.end()
        rest = rest[at:]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text.

    Per conversation: its number of turns, a digest of all roles and texts, length
    and digest of the text that the loss covers, and the formatted length.
    ``formatted`` comes straight from ``format_conversations``: the parts of a
    conversation follow each other in one partition.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        done = []
        for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"]):
            done.append({"conv_id": conv_id, **_digest(parts)})
            if len(done) == 5000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    id_type = dict(formatted.dtypes)["conv_id"]
    schema = pa.schema([("conv_id", pa.int64() if id_type == "bigint" else pa.string()),
                        ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.mapInArrow(digest, f"conv_id {id_type}, n_turns long, turns_sha256 string, "
                                        "loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(parts: Iterator[dict]) -> dict:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    chars = {"loss": 0, "formatted": 0}

    def texts() -> Iterator[str]:
        for part in parts:
            chars["formatted"] += len(part["formatted"])
            for span in part["loss"]:
                text = unguard(part["formatted"][span["start"]:span["end"]])
                chars["loss"] += len(text)
                loss.update(text.encode("utf-8", "replace"))
            yield part["formatted"]

    count = 0
    for role, text in turns_in(texts()):
        turns.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
        count += 1
    return {"n_turns": count, "turns_sha256": turns.hexdigest(), "loss_chars": chars["loss"],
            "loss_sha256": loss.hexdigest(), "formatted_chars": chars["formatted"]}
