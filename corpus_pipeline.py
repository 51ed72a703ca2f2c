"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order.  Each takes the session, the documents that the
stage before kept, and the folder of the stored tables; all but the last
return documents with their columns.  ``run`` writes each stage's result under
the cluster's shared folder and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import (line_dedup, near_duplicates, packing, quality_rules,
                           queries)
from eventmart.llm.rows import stored


def pass_rules(spark: SparkSession, docs: DataFrame,
               folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality_rules.judged(quality_rules.measured(docs))
    return judged.where("kept").select(*docs.columns)


def pass_classifier(spark: SparkSession, docs: DataFrame,
                    folder: str) -> DataFrame:
    """Documents that the classifier takes for good ones."""
    return (queries.graded(spark, docs, folder).where("kept")
            .select(*docs.columns))


def drop_passages(spark: SparkSession, docs: DataFrame,
                  folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that came before."""
    left = line_dedup.drop_repeated_runs(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame,
                folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the documents in sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", pass_rules),
    ("quality_classifier", pass_classifier),
    ("line_dedup", drop_passages),
    ("near_duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
