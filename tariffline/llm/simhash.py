"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``r`` bits must, for any split of the bits
into parts with thresholds t1, t2, ... where the sum of all (t + 1) is r + 1, differ in
at most t bits of some part.  Correlated bits go into the same part, the thresholds
are those with the least estimated work, and only fingerprints that meet in a part
are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm.batches import kept
from tariffline.llm.components import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 3
BITS = 64

# Work of sending one row to its part, in comparisons of two fingerprints.
_ROW_COST = 20
_hash = partial(xxhash.xxh64_intdigest, seed=42)
_BLOCK = 255  # rows that a byte can count


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the text's shingle hashes set it.

    Words are split at ASCII white space after lower-casing A to Z; repeated
    shingles count each time.  Fewer words than a shingle are one shingle; no
    words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    rows = ([b" ".join(words)] if len(words) < shingle
            else map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    hashes = np.fromiter(map(_hash, rows), np.uint64)
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _BLOCK * 1024):
        part = hashes[at:at + _BLOCK * 1024]
        full = np.zeros(-(-len(part) // _BLOCK) * _BLOCK, np.uint64)
        full[:len(part)] = part
        bits = np.unpackbits(full.view(np.uint8), bitorder="little").reshape(-1, _BLOCK, BITS)
        set_bits += np.add.reduce(bits, axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return made(text)


def _bit_counts(fingerprints: DataFrame) -> np.ndarray:
    """For each pair of bits, how many fingerprints set both."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch["fp"].to_numpy(np.int64))
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)
            both += bits.T.astype(np.float32) @ bits.astype(np.float32)
        one, other = np.nonzero(both)
        yield pd.DataFrame({"one": one, "other": other, "n": both[one, other].astype(np.int64)})

    rows = (fingerprints.select("fp").mapInPandas(count, "one int, other int, n long")
            .groupBy("one", "other").agg(F.sum("n").alias("n")).toPandas())
    both = np.zeros((BITS, BITS))
    both[rows["one"], rows["other"]] = rows["n"]
    return both


def bit_groups(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Split the bits into parts of about equal size, correlated bits together."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, groups = list(range(BITS)), []
    for k in range(parts, 0, -1):
        group = [max(left, key=lambda b: related[b, left].sum())]
        left.remove(group[0])
        while len(group) < (len(left) + len(group)) / k:
            group.append(max(left, key=lambda b: related[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _costs(share: np.ndarray, total: int, most: int) -> list[float]:
    """Estimated work of a part with thresholds -1 (left out), 0, 1, ..., ``most``."""
    apart = 2 * share * (1 - share)
    near = np.zeros(most + 1)
    near[0] = 1
    for p in apart:  # chance that so many bits of the part differ
        near[1:] = near[1:] * (1 - p) + near[:-1] * p
        near[0] *= 1 - p
    sent = np.cumsum([comb(len(share), t) for t in range(most + 1)]) + 1
    return [0.0, *(total * sent * _ROW_COST + total * total / 2 * np.cumsum(near))]


def thresholds(groups: Sequence[Sequence[int]], share: np.ndarray, total: int,
               most: int = MOST_BITS) -> tuple[float, list[int]]:
    """The cheapest thresholds whose (t + 1) sum to ``most + 1``, and their cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        cost = _costs(share[list(group)], total, most)
        new: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for units in range(most + 2 - used):
                option = (spent + cost[units], [*chosen, units - 1])
                if used + units not in new or option < new[used + units]:
                    new[used + units] = option
        best = new
    return best[most + 1]


def near_links(fingerprints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """(a, b) for all pairs of rows whose fingerprints differ in at most ``most``
    bits.  ``fingerprints`` has distinct ``fp``, each with an ``id``."""
    both = _bit_counts(fingerprints)
    total = fingerprints.count()
    share = np.diag(both) / max(total, 1)
    options = [bit_groups(both, total, parts) for parts in range(2, most + 2)] if most else [[list(range(BITS))]]
    (_, limits), groups = min((thresholds(g, share, total, most), g) for g in options)

    index, probes = [], []
    for part, (group, limit) in enumerate(zip(groups, limits)):
        if limit < 0:
            continue
        mask = _signed(group)
        flips = [_signed(bits) for n in range(limit + 1) for bits in combinations(group, n)]
        index.append(F.struct(F.lit(part).alias("part"), F.col("fp").bitwiseAND(F.lit(mask)).alias("key")))
        probes += [F.struct(F.lit(part).alias("part"), F.col("fp").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(flip)).alias("key"))
                   for flip in flips]
    left = fingerprints.select(F.col("id").alias("a"), F.col("fp").alias("fp_a"), F.explode(F.array(*probes)).alias("at"))
    right = fingerprints.select(F.col("id").alias("b"), F.col("fp").alias("fp_b"), F.explode(F.array(*index)).alias("at"))
    near = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= most
    return (left.select("a", "fp_a", "at.part", "at.key").alias("l")
            .join(right.select("b", "fp_b", "at.part", "at.key").alias("r"),
                  (F.col("l.part") == F.col("r.part")) & (F.col("l.key") == F.col("r.key"))
                  & (F.col("a") < F.col("b")) & near)
            .select("a", "b").distinct())


def _signed(bits: Sequence[int]) -> int:
    """The signed 64-bit integer that has these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``documents`` (doc_id, text).

    Documents whose fingerprints differ in at most ``most`` bits are linked;
    component_id is the smallest doc_id that links lead to.  Copies have one
    fingerprint and are compared once, however many there are.  NULL and empty
    texts have fingerprint 0.  A group whose rows all lack a doc_id has none.
    """
    marked = kept(documents.select("doc_id", simhash(F.col("text"), shingle).alias("fp")))
    distinct = kept(marked.groupBy("fp").agg(F.min("doc_id").alias("id")))
    linked = connected_components(near_links(distinct.where("id IS NOT NULL"), most))
    groups = distinct.join(linked, distinct["id"] == linked["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    Groups follow from the texts alone, so documents without a doc_id and different
    texts that share one stay.  The smallest doc_id is kept, NULL last; ties go by text.
    """
    marked = kept(documents.select(F.struct("*").alias("document"), simhash(F.col("text")).alias("fp")))
    order = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", F.xxhash64("document.text"))
    first = marked.groupBy("fp").agg(F.min_by("document", order).alias("document"))
    distinct = kept(marked.select("fp").distinct().withColumn("id", F.col("fp")))
    groups = connected_components(near_links(distinct))
    return (first.join(groups, first["fp"] == groups["node"], "left")
            .groupBy(F.coalesce("component", "fp").alias("group"))
            .agg(F.min_by("document", order).alias("document")).select("document.*"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
