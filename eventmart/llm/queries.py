"""The operators applied to the stored tables, each to the whole of its own.

Where an operator returns texts, token ids or files, the query gives their
digests, so that results can be compared without storing the data again.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import (byte_pairs, chat, classifier, license_scan,
                           line_dedup, near_duplicates, packing, quality_rules, sharding,
                           token_alignment, vectors, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of row counts at most one apart."""
    dealt = sharding.shard_rows(_table(spark, folder, "documents"), 16)
    data = F.coalesce("text", F.lit("")).cast("binary")
    return dealt.select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded, decoded again, and digests of both."""
    ranks = default_ranks()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, _ = byte_pairs.load(ranks)
        decimal = {i: str(i) for i in pairs.tokens}
        for batch in byte_pairs.encode_batches(batches, ranks):
            sizes, shas = [], ([], [])
            for data in batch.column("ids"):
                ids = np.frombuffer(data.as_py(), "<u4").tolist()
                sizes.append(len(ids))
                told = " ".join(map(decimal.__getitem__, ids)).encode()
                for out, x in zip(shas, (told, pairs.decode(ids))):
                    out.append(hashlib.sha256(x).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 *(pa.array(x, pa.string()) for x in shas)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    # One step for both, as each step has worker processes of its own.
    return _table(spark, folder, "documents").select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, "
        "decoded_sha256 string")


def _ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 toxic, 1 of low quality, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0)
                         .when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def graded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` graded by a model of the labelled documents in ``folder``."""
    model = classifier.train(_table(spark, folder, "documents"),
                             _ratings(_table(spark, folder, "labels")))
    return classifier.grade_documents(docs, model)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, chance of being good and verdict of every document."""
    docs = _table(spark, folder, "documents")
    return graded(spark, docs.select("doc_id", "text"), folder).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates: 85 % of all three-word shingles in common."""
    found = near_duplicates.near_duplicates(
        _table(spark, folder, "documents"), n_words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", (
        F.col("doc_id") == F.col("component_id")).alias("kept"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """``turns`` formatted as token sequences, and what is read back."""
    ranks = default_ranks()
    return chat.read_back(chat.format_turns(turns, ranks), ranks)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents less the passages of 50 words or more seen before."""
    return line_dedup.drop_repeated_runs(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back from there."""
    pages = _table(spark, folder, "pages")
    place = warc.archive_folder(pages)
    return warc.read_archives(warc.write_archives(pages, place), place)


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings: a cosine of 0.95 or more."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    docs = _table(spark, folder, "documents")
    counted = quality_rules.measured(docs.select("doc_id", "source", "text"))
    return quality_rules.judged(counted.drop("text")).drop("source")


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    aligned = token_alignment.align_tokens(
        _table(spark, folder, "documents"), with_groups=False)
    return token_alignment.with_link_counts(
        aligned, token_alignment.link_counts(aligned))


def license_places(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names, and where it has plain phrases."""
    found = license_scan.find_licenses(
        _table(spark, folder, "documents").select("doc_id", "text"))
    phrases = F.filter("licenses", lambda x: x["phrase"])
    first = F.transform(phrases, lambda x: x["first_word"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(places, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform(
            "licenses", lambda x: x["strength"])), F.lit(0.0)).alias("score"))
