"""Whiten embeddings along their leading principal components.

The components are the leading eigenvectors of the vectors' covariance, which is never
built: each step only multiplies a narrow block of directions by it, in one pass over
the centred vectors.  A Chebyshev polynomial of the covariance, applied by such passes,
damps the directions below the wanted ones; then the block is made orthonormal and
rotated to its own best directions, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm.batches import kept

COMPONENTS = 8
# Directions that are followed for each wanted one; more of them need fewer passes.
BLOCK = 4
# Residual, relative to its eigenvalue, at which a component is certified.  Rounding may
# keep small components above it: then the residuals must have stopped falling, and be
# below ACCEPTED relative to the largest eigenvalue.
CERTIFIED, ACCEPTED = 1e-14, 1e-11
MAX_ROUNDS = 60
# Passes that bound the covariance's smallest eigenvalue.
BOUND_STEPS = 6
# A polynomial may lift the first component over the last wanted one by this factor.
MAX_LIFT = 1e8
# Vectors are whole numbers: entries times SCALE, rounded down, plus OFFSET.
SCALE, OFFSET = 1024, 100_000
# Numbers held in one row of the stored blocks.
BLOCK_NUMBERS = 1 << 18


def whole_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``embeddings`` with each vector as whole numbers ``x``.

    Left out are NULL and empty vectors, those with NULL or non-finite entries or
    entries whose whole number is above 2^52, and those whose length is not that of
    most of the others (of equally frequent lengths, the largest).
    """
    numbers = F.transform(vector, lambda c: c.cast("double") * SCALE)
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * SCALE) < 2.0 ** 52, F.lit(False)))
    rows = embeddings.where((F.size(vector) > 0) & sound)
    length = (rows.groupBy(F.size(vector).alias("size")).count()
              .agg(F.max(F.struct("count", "size")).alias("most")).first()["most"])
    return (rows.where(F.size(vector) == (length["size"] if length else 0))
            .withColumn("x", F.transform(numbers, lambda c: F.floor(c) + OFFSET)).drop(vector))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one in each row."""
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def _in_blocks(vectors: DataFrame) -> DataFrame:
    """The vectors' whole numbers, many vectors in one row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch).astype(np.int64)
            step = max(1, BLOCK_NUMBERS // rows.shape[1])
            for at in range(0, len(rows), step):
                part = rows[at:at + step]
                yield pa.RecordBatch.from_pydict({"size": [len(part)], "numbers": [part.tobytes()]})

    return kept(vectors.select("x").mapInArrow(pack, "size long, numbers binary"))


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray]):
    """The sum of ``part`` over all blocks of vectors, added up on the cluster level by level."""
    def parts(rows):
        sums = None
        for row in rows:
            found = part(np.frombuffer(row["numbers"], np.int64).reshape(row["size"], -1))
            sums = found if sums is None else sums + found
        return [] if sums is None else [sums]

    return blocks.rdd.mapPartitions(parts).treeReduce(lambda a, b: a + b)


def _lowest(multiply: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator) -> float:
    """A lower bound of the eigenvalues, from a few Lanczos steps."""
    basis = [v := _unit(rng.standard_normal(size))]
    diagonal, beside = [], []
    for _ in range(min(BOUND_STEPS, size)):
        w = multiply(v[:, None])[:, 0]
        diagonal.append(v @ w)
        for _ in range(2):
            w = w - np.array(basis).T @ (np.array(basis) @ w)
        beside.append(np.linalg.norm(w))
        if beside[-1] <= 1e-12 * max(diagonal):
            beside[-1] = 0.0
            break
        basis.append(v := w / beside[-1])
    inner = beside[:-1]
    return max(0.0, np.linalg.eigvalsh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))[0] - beside[-1])


def _unit(v: np.ndarray) -> np.ndarray:
    return v / np.linalg.norm(v)


def _clear(block: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """``block`` without its parts along ``axes``; the second time removes what rounding left."""
    for _ in range(2):
        block = block - axes @ (axes.T @ block)
    return block


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], size: int,
                       wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors, in columns.

    ``multiply`` applies a symmetric matrix without negative eigenvalues to a block of
    columns.  Raises ArithmeticError if they cannot be certified.
    """
    rng = np.random.default_rng(seed)
    width = min(size, BLOCK * wanted)
    low = _lowest(multiply, size, rng) if width < size else 0.0
    block = np.linalg.qr(rng.standard_normal((size, width)))[0]
    done, axes = np.zeros(0), np.zeros((size, 0))  # certified so far; later steps keep clear of them
    best, stalled = np.inf, 0
    for _ in range(MAX_ROUNDS):
        # Rotate the block to the best directions within it, and judge these.
        moved = _clear(multiply(block), axes)
        inner = block.T @ moved
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, moved = block @ turn, moved @ turn
        open_ones = wanted - len(done)
        residuals = np.linalg.norm(moved - block * values, axis=0)[:open_ones]
        off = residuals / np.maximum(values[:open_ones], np.finfo(float).tiny)
        stalled = stalled + 1 if off.max() > best / 2 else 0
        best = min(best, off.max())
        certified = open_ones if stalled >= 2 and residuals.max() <= ACCEPTED * max([*done, *values]) \
            else int((np.append(off, np.inf) > CERTIFIED).argmax())
        if certified:
            done, axes = np.append(done, values[:certified]), np.hstack([axes, block[:, :certified]])
            if len(done) == wanted:
                return done, axes
            values, block, moved = values[certified:], block[:, certified:], moved[:, certified:]
            best = np.inf
        # Damp what lies between the lowest eigenvalue and the block's last one.
        centre, half = (values[-1] + low) / 2, (values[-1] - low) / 2
        if half <= 0:
            block = np.linalg.qr(_clear(moved, axes))[0]
            continue
        lifts = [np.arccosh(max(1.0, (v - centre) / half)) for v in (values[0], values[wanted - len(done) - 1])]
        degree = int(np.clip(np.log(MAX_LIFT) / max(lifts[0] - lifts[1], 1e-3), 1, 12))
        before, block = block, (moved - centre * block) / half
        for _ in range(degree - 1):
            before, block = block, 2 * (_clear(multiply(block), axes) - centre * block) / half - before
        block = np.linalg.qr(_clear(block, axes))[0]
    raise ArithmeticError(f"components not certified: relative residual {best:.1e}")


def whiten(embeddings: DataFrame, components: int = COMPONENTS, vector: str = "embedding") -> DataFrame:
    """Each vector's whitened coordinates along the leading components.

    Returns the columns of ``embeddings`` but the vector, and: ``n``, the number of
    vectors; ``deviation``, n^2 times the vector's squared distance from the mean, exact;
    ``whitened``, an array with one coordinate for each component, by falling eigenvalue
    (its largest entry is positive); ``explained``, each component's share of the
    variance; ``identity_error``, how far the coordinates' covariance is from the identity.
    Rows that ``whole_vectors`` leaves out have no result; repeated rows count each.
    Directions in which the vectors do not vary are no components.
    """
    vectors = whole_vectors(embeddings, vector)
    blocks = _in_blocks(vectors)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in vectors.drop("x").dtypes)
    results = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    schema = f"{schema}, {results}" if schema else results
    n = blocks.agg(F.sum("size")).first()[0]
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    # Python's whole numbers, so that no sum is too large.
    sums = _total(blocks, lambda x: np.array([int(x[:, i].sum()) for i in range(x.shape[1])], object))
    mean = np.array([s // n for s in sums]).astype(float) + np.array([s % n / n for s in sums])

    def multiply(block: np.ndarray) -> np.ndarray:
        return _total(blocks, lambda x: (c := x - mean).T @ (c @ block)) / n

    spread = float(_total(blocks, lambda x: np.square(x - mean).sum()) / n)
    values, axes = leading_components(multiply, len(mean), min(components, len(mean))) if spread else (np.zeros(0), np.zeros((len(mean), 0)))
    varying = values > 1e-12 * spread
    values, axes = values[varying], axes[:, varying]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(len(values))]) / np.sqrt(values)
    covariance = _total(blocks, lambda x: (w := (x - mean) @ axes).T @ w) / n
    error = float(np.abs(covariance - np.eye(len(values))).max(initial=0))
    shares = (values / spread).tolist() if spread else []

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch)
            apart = _apart(x, n, sums)
            columns = {name: batch[name] for name in batch.schema.names if name != "x"}
            yield pa.RecordBatch.from_pydict({
                **columns, "n": pa.array([n] * len(x), pa.int64()),
                "deviation": pa.array(map(Decimal, apart), pa.decimal128(38, 0)),
                "whitened": pa.array(list((x - mean) @ axes), pa.list_(pa.float64())),
                "explained": pa.array([shares] * len(x), pa.list_(pa.float64())),
                "identity_error": pa.array([error] * len(x), pa.float64())})

    return vectors.mapInArrow(project, schema)


def _apart(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """The sum of (n x - sums)^2 of every row, exact."""
    # As n x - sums = n (x - floor) - rest, small numbers stay small.
    floor = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)
    apart = x - floor
    if (int(np.abs(apart).max(initial=0)) * n + n) ** 2 * x.shape[1] < 2 ** 63:
        return np.square(apart * n - rest).sum(axis=1).tolist()
    return [sum((a * n - r) ** 2 for a, r in zip(row, rest.tolist())) for row in apart.tolist()]


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The stored embeddings' whitened coordinates, one row for each vector and component."""
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
        F.col("c.whitened").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error")
