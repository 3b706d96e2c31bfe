"""Find credentials in texts.

The openings of all rules are one automaton, which reads each text once and reports where
a secret may start.  From there a second one, of all rules in full, reads to the secret's end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm.automaton import LongestMatch, StartScan


@dataclass(frozen=True)
class SecretRule:
    """``finds`` matches a secret's whole extent, leftmost, longest and not overlapping.

    A match counts only if ``keeps`` matches the same extent; others still take up their
    place.  ``opens`` matches at the start of everything that ``keeps`` does, and of all
    that ``finds`` could overlap it with.
    """

    kind: str
    opens: str
    finds: str
    keeps: str


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = _either_case("(password|passwd|secret|token|api_?key)")
_ASSIGNED = rf"""{_NAMES}["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

# A private key up to its END line, or without one to the end of its base64 lines.
# Line ends may be written as escapes.
_BEGIN, _END = (rf"-----{word} [A-Z ]*PRIVATE KEY-----" for word in ("BEGIN", "END"))
_SPACE = r"[\x20\x09-\x0d]"
_LINE_END = rf"(?:{_SPACE}|\\[rn])+"
_KEY = (rf"""{_BEGIN}(?:(?:-?-?-?-?[A-Za-z0-9+/=:,\x20\x09-\x0d\\"'])*{_END}"""
        rf"|(?:{_SPACE}*(?:Proc-Type|DEK-Info): [\x00-\x09\x0b-\xff]*)*(?:{_LINE_END}[A-Za-z0-9+/]{{16,}}=?=?)*"
        rf"(?:{_LINE_END}[A-Za-z0-9+/]+==?)?)")

# Kinds in the order in which spans with the same start are listed.
RULES = (
    SecretRule("assign", _ASSIGNED, _ASSIGNED + "+", _ASSIGNED + "{8,}"),
    SecretRule("access", r"AKIA[A-Z0-9]", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32}", r"[0-9a-f]+", r"[0-9a-f]{32,}"),
    SecretRule("pem", _BEGIN, _KEY, _KEY),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]", r"gh[pousr]_[A-Za-z0-9]+", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]", r"xox[abprs]-[A-Za-z0-9-]+", r"xox[abprs]-[A-Za-z0-9-]{15,}"),
)
BASE_KINDS = ("assign", "access", "hex")


@cache
def _automata(rules: tuple[SecretRule, ...]) -> tuple[StartScan, LongestMatch]:
    return StartScan([r.opens for r in rules]), LongestMatch([r.finds for r in rules] + [r.keeps for r in rules])


def secrets_in(text: str | None, rules: tuple[SecretRule, ...] = RULES) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret by start, in code points; the end is exclusive."""
    scan, longest = _automata(rules)
    data = (text or "").encode("utf-8", "replace")
    spans, free = [], [0] * len(rules)
    for start, opened in scan.starts_in(data):
        for i in range(len(rules)):
            if opened >> i & 1 and start >= free[i]:
                free[i], matched = longest.end(data, start, i)
                if matched >> len(rules) + i & 1:
                    spans.append((start, free[i], rules[i].kind))
    if len(data) == len(text or ""):
        return spans
    # Places in the bytes become places in the text, from one secret to the next.
    places, at, chars = {}, 0, 0
    for place in sorted({p for start, end, _ in spans for p in (start, end)}):
        chars += len(data[at:place].decode("utf-8"))
        places[place], at = chars, place
    return [(places[start], places[end], kind) for start, end, kind in spans]


def find_secrets(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """The secrets of a text as ``array<struct<start, end, kind>>``; empty for NULL."""
    chosen = tuple(rules)

    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in secrets_in(t, chosen)]
                          for t in texts], dtype=object)

    return find(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kinds(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each base kind, a digest of their
    spans, and all spans found."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    base = _of_kinds("found", *BASE_KINDS)
    count = {f"n_{kind}": F.size(_of_kinds("found", kind)).cast("long") for kind in BASE_KINDS}
    return (documents.select("doc_id", find_secrets(F.col("text")).alias("found"))
            .select("doc_id", *(c.alias(name) for name, c in count.items()),
                    F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")))
