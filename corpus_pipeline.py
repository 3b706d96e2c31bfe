"""Prepare a document table for training, stage by stage.

Every stage is a function of (spark, docs, folder); its result is written and reread
as the next stage's ``docs``.  ``folder`` holds the tables that stages consult.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm.contamination import items_in
from tariffline.llm.mixing import mixed_documents
from tariffline.llm.simhash import without_near_duplicates
from tariffline.llm.token_files import tokenized
from tariffline.llm.toxicity import toxicity_score, train_toxicity
from tariffline.session import new_work_dir

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the toxicity model, learned from ``labels``, does not reject.

    NULL texts are scored like empty ones; repeated rows each stay or go.
    """
    score = toxicity_score(spark, train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return docs.where(score("text") < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    NULL and empty texts are one group.  Different texts stay, also without a doc_id or
    with a shared one.
    """
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no item of ``benchmark``.

    NULL and empty texts hold none; items without an id or text are ignored.
    """
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return docs.where(F.size(items_in(benchmark, F.col("text"))) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their token shares.

    NULL sources and languages are categories of their own; NULL texts count as one token.
    """
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token ids; return where each one lies and its checksum.

    NULL texts are empty.  Documents without a doc_id have no key and are left out; those
    that share one are all written, and the row returned leads to the first.
    """
    return tokenized(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
