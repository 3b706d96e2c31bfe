"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams (one to three characters,
word borders included) of a text, most frequent first.  A document gets the
language whose profile is nearest by out-of-place distance: the sum, over the
document's n-grams, of how far apart their ranks are, an n-gram that the
language lacks counting as a whole profile length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffline.llm.batches import BUFFER_BYTES, is_held_out

PROFILE_LENGTH = 300
UNDETERMINED = "und"
# At most about so many documents of each language are learned from.
TRAINING_DOCUMENTS_PER_LANGUAGE = 1000

_LONGEST = 3
_BITS = np.uint64(21)  # of one code point; three fill a 64-bit n-gram code


@cache
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def profile(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all n-grams of a text, in code order, and their counts.

    Case is ignored and everything but letters separates words.  A long text
    is counted in parts that overlap by the n-gram length, so memory stays
    bounded by the number of different n-grams.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    parts = [_counted(codes, at) for at in range(0, len(codes), BUFFER_BYTES // 4)]
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)


def _counted(codes: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the n-grams that end in the part that begins at ``at``."""
    before = min(at, _LONGEST - 1)
    end = min(at + BUFFER_BYTES // 4, len(codes))
    letters = _letters()[codes[at - before:end]].astype(np.uint64)
    if not before:
        letters = np.concatenate([[np.uint64(0)], letters])
        before = 1
    if end == len(codes):
        letters = np.concatenate([letters, [np.uint64(0)]])
    two = (letters[:-1] << _BITS) | letters[1:]
    three = (two[:-1] << _BITS) | letters[2:]
    one = letters[before:]
    two = two[before - 1:]
    three = three[max(before - 2, 0):]
    low = np.uint64((1 << 21) - 1)
    # White space inside or alone is no n-gram; as a border it is.
    two = two[two != 0]
    three = three[((three >> _BITS) & low) != 0]
    found = np.sort(np.concatenate([one[one != 0], two, three]))
    if not len(found):
        return found, np.zeros(0, np.int64)
    edges = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    return found[edges], np.diff(np.concatenate([edges, [len(found)]]))


def ranked(grams: np.ndarray, counts: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties in code order."""
    if len(counts) > length:
        least = np.partition(counts, len(counts) - length)[len(counts) - length]
        near = counts >= least
        grams, counts = grams[near], counts[near]
    return grams[np.argsort(-counts, kind="stable")[:length]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages, and the rank of every known n-gram in each of them."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, profiles: dict[str, np.ndarray]) -> LanguageProfiles:
        languages = sorted(profiles)
        grams = np.unique(np.concatenate([profiles[x] for x in languages] or [np.zeros(0, np.uint64)]))
        ranks = np.full((len(languages), len(grams)), PROFILE_LENGTH, np.int32)
        for row, language in zip(ranks, languages):
            row[np.searchsorted(grams, profiles[language])] = np.arange(len(profiles[language]))
        return cls(languages, grams, ranks)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language (the first by name in a tie) and how near it
        is: 1 for equal profiles, 0 for profiles without a common n-gram."""
        own = ranked(*profile(text))
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        apart = np.abs(self.ranks[:, at[known]] - np.flatnonzero(known))
        apart[self.ranks[:, at[known]] == PROFILE_LENGTH] = PROFILE_LENGTH
        distance = apart.sum(axis=1) + PROFILE_LENGTH * np.count_nonzero(~known)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PROFILE_LENGTH * len(own))


def train_languages(documents: DataFrame,
                    per_language: int = TRAINING_DOCUMENTS_PER_LANGUAGE) -> LanguageProfiles:
    """Learn profiles from documents with a language that are not held out.

    About ``per_language`` documents of each language, chosen by a hash of
    their id, are counted; their n-gram counts are summed on the cluster and
    only each language's longest-ranked n-grams reach the driver.
    """
    known = documents.select("doc_id", "lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id")))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    # One row a language: sent to every task, so that no language's texts meet in one.
    chosen = known.join(F.broadcast(sizes), "lang").where(draw * F.col("n") < per_language)

    def count(batches):
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                grams, counts = profile(" ".join(texts))
                yield pd.DataFrame({"lang": language, "gram": grams.astype(np.int64), "n": counts})

    counted = (chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("place", place).where(F.col("place") <= PROFILE_LENGTH).toPandas()
    return LanguageProfiles.of({
        language: rows.sort_values("place")["gram"].to_numpy(np.uint64)
        for language, rows in top.groupby("lang")})


def language_of(spark: SparkSession, profiles: LanguageProfiles) -> Callable:
    """Column function: ``struct<lang, score>`` of a text; language ``und`` and
    score 0 for a text that is NULL or has no letter."""
    shared = spark.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in text], columns=["lang", "score"])

    return predict


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the mark of those never learned from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    predict = language_of(spark, train_languages(documents))
    return (documents
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                    predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    F.col("found.score").alias("score")))
