"""Keyed tables on plain Parquet folders: upserts by batch, atomic replacement.

``KeyedTable`` is the table the ingest jobs write into.  Each write batch goes
to its own ``batch=<id>`` folder, already reduced to one row per key, and a
retried batch overwrites only its own folder, so replaying a batch changes
nothing.  Reads reduce all batches to the latest row per key by the table's
explicit order columns; the result therefore does not depend on batch sizes,
batch order or repeats.  ``fold`` merges batches into hash buckets, and reads start
from the newest fold, so read cost does not grow with the stream's length.

``SnapshotTable`` holds a whole table per version.  A new version is written to
its own folder and then committed by appending one row to a commit log;
readers only see committed versions, so replacing the table is atomic and a
failed write leaves the previous version in place.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tariffline.operators.keyed import latest_by_key
from tariffline.sinks.folds import BucketFolds


@dataclass(frozen=True)
class KeyedTable:
    """A table keyed by ``keys`` whose rows are ordered by ``order_by`` (last write wins)."""

    path: str
    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    values: tuple[str, ...]

    @property
    def rejects_path(self) -> str:
        return self.path.rstrip("/") + "_rejects"

    def _batch_dir(self, root: str, batch_id: int) -> str:
        return os.path.join(root, f"batch={int(batch_id)}")

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` as batch ``batch_id``; a repeated id replaces the earlier write."""
        reduced = latest_by_key(rows, self.keys, self.order_by, self.values)
        reduced.write.mode("overwrite").parquet(self._batch_dir(self.path, batch_id))

    def batch_keys(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The keys that batch ``batch_id`` wrote."""
        return spark.read.parquet(self._batch_dir(self.path, batch_id)).select(*self.keys)

    def write_rejects(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows that cannot be stored for batch ``batch_id`` (replacing a retry)."""
        rows.write.mode("overwrite").parquet(self._batch_dir(self.rejects_path, batch_id))

    @property
    def folds(self) -> BucketFolds:
        return BucketFolds(self.path.rstrip("/") + "_folds", self.keys, self.order_by, self.values)

    def fold(self, spark: SparkSession, upto: int) -> None:
        """Fold the batches after the last fold, up to ``upto``, into hash buckets.

        Reads then take the folded rows and only scan later batch folders (partition
        pruning on ``batch``), so their cost stays bounded however long the stream runs.
        Only buckets that the new batches touch are read and written.  Nothing is deleted.
        """
        last = self.folds.newest(spark)
        new = F.col("batch") <= upto
        if last:
            new &= F.col("batch") > last.upto
        self.folds.add(spark.read.parquet(self.path).where(new).drop("batch"), upto)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: one row per key, the latest by ``order_by``."""
        rows = spark.read.parquet(self.path)
        last = self.folds.newest(spark)
        if last:
            rows = rows.where(F.col("batch") > last.upto)
        rows = rows.drop("batch")
        if last and last.runs:
            rows = rows.unionByName(self.folds.read(spark, last.runs).select(*rows.columns))
        return latest_by_key(rows, self.keys, self.order_by, self.values)

    def read_rejects(self, spark: SparkSession, unique_by: Sequence[str] | None = None) -> DataFrame:
        """All rejected rows; with ``unique_by``, rows repeated across batches count once."""
        try:
            rows = spark.read.parquet(self.rejects_path).drop("batch")
        except AnalysisException:
            return spark.createDataFrame([], "reject STRING").limit(0)
        return rows.dropDuplicates(list(unique_by)) if unique_by else rows


@dataclass(frozen=True)
class SnapshotTable:
    """A table replaced as a whole, one committed version at a time."""

    path: str

    @property
    def _log(self) -> str:
        return os.path.join(self.path, "_commits")

    def committed_version(self, spark: SparkSession) -> int | None:
        try:
            row = spark.read.parquet(self._log).agg(F.max("version")).first()
        except AnalysisException:
            return None
        return None if row is None else row[0]

    def publish(self, spark: SparkSession, table: DataFrame) -> int:
        """Write ``table`` as the next version, then commit it; returns the version."""
        current = self.committed_version(spark)
        version = 0 if current is None else current + 1
        table.write.mode("overwrite").parquet(os.path.join(self.path, f"v={version}"))
        (spark.createDataFrame([(version,)], "version INT")
         .coalesce(1).write.mode("append").parquet(self._log))
        return version

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest committed version."""
        version = self.committed_version(spark)
        if version is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return spark.read.parquet(os.path.join(self.path, f"v={version}"))
