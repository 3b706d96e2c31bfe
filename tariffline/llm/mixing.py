"""Mix document sources to target weights.

Token weights are raked: each dimension's categories (sources, languages, topics) are
scaled in turn until the tokens of every category meet its target share.  A document
is then kept with the probability that its three categories give it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm.batches import kept

# Targets follow the tokens that each category has, raised to this power: below 1,
# small categories gain.
TEMPERING = {"source": 0.9, "lang": 0.9, "topic": 0.95}
# Up to so many cells (combinations of categories) are raked on the driver, more on the cluster.
CELLS_ON_DRIVER = 50_000
ROUNDS = 200
SEED = 11


def topic_of(text: Column) -> Column:
    """What a text is mostly about as far as its marks tell: ``licensing``,
    ``contacts``, ``tables``, ``code`` or else ``prose``; the first that applies.

    Expressions read only texts that hold a character which they need.
    """
    lower = F.lower(text)
    notice = lower.contains("copyright") | lower.contains("all rights reserved") | (
        lower.contains("d under") | lower.contains("e under")) & lower.rlike("licen[sc]ed? under")
    return (F.when(notice, "licensing")
            .when((text.contains("@") & text.rlike(r"[\w.+-]@[\w-]+\.\w"))
                  | (text.contains("+") & text.rlike(r"\+\d[\d ()-]{8}")), "contacts")
            .when(text.contains(" | ") & text.rlike(r" \| \S+ \| "), "tables")
            .when((text.contains("(") & text.rlike(r"\w\(\w*\)")) | (text.contains("</") & text.rlike(r"</\w+>"))
                  | (text.contains("\n") & text.rlike(r"[{};]\s*\n")), "code")
            .otherwise("prose"))


def token_estimate(text: Column) -> Column:
    """About how many tokens a text has: four bytes each, and its end."""
    return F.coalesce(F.octet_length(text) / 4, F.lit(0.0)) + 1


def rake(cells: np.ndarray, tokens: np.ndarray, targets: list[np.ndarray],
         rounds: int = ROUNDS) -> tuple[list[np.ndarray], float]:
    """Factors and scale that bring the kept tokens to the target shares.

    ``cells`` has a row of category numbers for each cell of ``tokens``.  The scale
    is the largest at which no cell is kept with more than probability 1, so as many
    documents as the targets allow stay.
    """
    factors = [np.ones(len(t)) for t in targets]
    total = tokens.sum()
    for _ in range(rounds):
        worst = 0.0
        for d, target in enumerate(targets):
            weight = tokens * np.prod([f[cells[:, i]] for i, f in enumerate(factors)], axis=0)
            has = np.bincount(cells[:, d], weight, len(target))
            step = np.where(has > 0, target * total / np.maximum(has, 1e-300), 1.0)
            factors[d] = factors[d] * step
            worst = max(worst, float(np.abs(step - 1).max(initial=0)))
        if worst < 1e-9:
            break
    most = np.prod([f[cells[:, i]] for i, f in enumerate(factors)], axis=0).max(initial=0)
    return factors, 1 / most if most else 1.0


def rake_cells(cells: DataFrame, names: Sequence[str], rounds: int = ROUNDS) -> DataFrame:
    """As ``rake``, for any number of cells and categories: adds the ``probability``
    of each cell.  ``cells`` has the category and ``target_`` share of every dimension,
    and ``tokens``."""
    total = cells.agg(F.sum("tokens")).first()[0]
    cells = cells.withColumn("factor", F.lit(1.0))
    for _ in range(rounds):
        steps = []
        for name in names:
            sums = cells.groupBy(name).agg(F.sum(F.col("tokens") * F.col("factor")).alias("has"))
            steps.append(f"step_{name}")
            cells = (cells.drop(steps[-1]).join(sums, name)
                     .withColumn(steps[-1], F.when(F.col("has") > 0, F.col(f"target_{name}") * total / F.col("has"))
                                 .otherwise(1.0))
                     .withColumn("factor", F.col("factor") * F.col(steps[-1])).drop("has"))
        cells = kept(cells)
        if cells.agg(F.max(F.greatest(*(F.abs(F.col(s) - 1) for s in steps), F.lit(0.0)))).first()[0] < 1e-9:
            break
    most = cells.agg(F.max("factor")).first()[0] or 1.0
    return cells.withColumn("probability", F.col("factor") / most)


def target_mixture(documents: DataFrame, dimensions: Mapping[str, Column], tokens: Column,
                   targets: Mapping[str, Mapping[str, float]] | None = None,
                   tempering: Mapping[str, float] = TEMPERING) -> DataFrame:
    """The ``probability`` with which the documents of each cell are kept, learned from
    the tokens of all documents; a cell has one category of every dimension.

    ``targets`` may give the shares of a dimension's categories; categories not
    named share what is left as they did before.  Other dimensions are tempered.
    """
    names = list(dimensions)
    cells = kept(documents.select(*(_category(dimensions[n]).alias(n) for n in names), tokens.alias("tokens"))
                 .groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    placed = cells
    for name in names:
        shares = _target(cells.groupBy(name).agg(F.sum("tokens").alias("share")), name,
                         (targets or {}).get(name), tempering.get(name, 1.0))
        placed = placed.join(shares, name)
    placed = kept(placed)
    if placed.count() > CELLS_ON_DRIVER:
        return rake_cells(placed, names).select(*names, "probability")
    rows = placed.toPandas()
    numbers, shares = [], []
    for name in names:
        _, first, at = np.unique(rows[name].to_numpy(str), return_index=True, return_inverse=True)
        numbers.append(at)
        shares.append(rows[f"target_{name}"].to_numpy(float)[first])
    at = np.array(numbers).T.reshape(-1, len(names))
    factors, scale = rake(at, rows["tokens"].to_numpy(float), shares)
    chance = scale * np.prod([f[at[:, i]] for i, f in enumerate(factors)], axis=0)
    return F.broadcast(documents.sparkSession.createDataFrame(
        [(*row, float(p)) for row, p in zip(rows[names].itertuples(index=False), chance)],
        ", ".join(f"`{n}` string" for n in names) + ", probability double"))


def _category(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _target(shares: DataFrame, name: str, wanted: Mapping[str, float] | None, power: float) -> DataFrame:
    """Target share of each category, from its tokens; they add up to 1."""
    if wanted is None:
        target = shares.withColumn("target", F.pow("share", F.lit(power)))
    else:
        given = shares.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in wanted.items()], f"`{name}` string, given double")
        target = shares.join(given, name, "left")
        named, left = target.agg(F.coalesce(F.sum("given"), F.lit(0.0)),
                                 F.sum(F.when(F.col("given").isNull(), F.col("share")))).first()
        target = target.withColumn("target", F.coalesce(
            "given", F.col("share") * (max(1 - named, 0) / (left or 1))))
    total = target.agg(F.sum("target")).first()[0] or 1.0
    return target.select(name, (F.col("target") / total).alias(f"target_{name}"))


def with_probability(documents: DataFrame, mixture: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """``documents`` with the ``probability`` with which each one is kept."""
    names = list(dimensions)
    cells = mixture.select(F.struct(*names).alias("_cell"), F.least("probability", F.lit(1.0)).alias("probability"))
    own = F.struct(*(_category(dimensions[n]).alias(n) for n in names))
    return documents.withColumn("_cell", own).join(cells, "_cell").drop("_cell")


def is_drawn(doc_id: Column, probability: Column, seed: int = SEED) -> Column:
    """Whether a document is in the sample; the same on every run and retry."""
    draw = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    return draw < probability


def document_dimensions() -> dict[str, Column]:
    """Source, language and topic of a document."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.col("text"))}


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents drawn for the target mixture, with all their columns.

    NULL sources and languages are categories of their own; NULL texts are prose
    of one token.
    """
    marked = kept(documents.select(
        F.struct("*").alias("document"), F.struct(*(c.alias(n) for n, c in document_dimensions().items())).alias("of"),
        token_estimate(F.col("text")).alias("tokens")))
    dimensions = {name: F.col(f"of.{name}") for name in document_dimensions()}
    mixture = target_mixture(marked, dimensions, F.col("tokens"))
    return (with_probability(marked, mixture, dimensions)
            .where(is_drawn(F.col("document.doc_id"), F.col("probability"))).select("document.*"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: categories, estimated tokens, the probability with which
    it is kept for the target mixture, and whether it is."""
    documents = kept(spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", "lang", topic_of(F.col("text")).alias("topic"),
        token_estimate(F.col("text")).alias("tokens")))
    dimensions = {name: F.col(name) for name in ("source", "lang", "topic")}
    mixture = target_mixture(documents, dimensions, F.col("tokens"))
    return (with_probability(documents, mixture, dimensions)
            .withColumn("kept", is_drawn(F.col("doc_id"), F.col("probability"))))
