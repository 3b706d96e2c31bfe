"""Read the stored input tables by name from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Session setting: number of tasks that parse the texts of a table stored in few splits.
PARSE_TASKS = "spark.tariffline.parseTasks"
# Payloads whose records one task sorts, and such records once they are stored.
PAYLOADS_A_TASK = 20_000
RECORDS_A_TASK = 500_000


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Batch read of one table, keeping only ``columns`` (all when none given)."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan out to ``spark.tariffline.parseTasks`` tasks; without that setting, keep its split.

    A Parquet file written as one row group cannot be split, so a small table scans in
    one task and the text parsing after it runs on one core.  Large tables have many
    splits: leave the setting out, since dealing them out moves every text.
    """
    tasks = parse_tasks(df.sparkSession)
    return df.repartition(tasks) if tasks else df


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` in tasks of about ``rows`` rows, dealt by ``keys``; a smaller one keeps its split.

    For steps that sort what a task holds: their memory then does not grow with the table.
    """
    tasks = df.count() // rows + 1
    return df.repartition(tasks, *keys) if tasks > 1 else df


def parse_tasks(spark: SparkSession) -> int | None:
    """The session's ``spark.tariffline.parseTasks``, or None."""
    tasks = spark.conf.get(PARSE_TASKS, None)
    return int(tasks) if tasks else None


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (in the shared work folder) and read it back.

    Used where one expensive intermediate result feeds several branches of a
    job: the branches then read the written table instead of recomputing it,
    and the lineage is cut, so a lost executor does not recompute it either.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
