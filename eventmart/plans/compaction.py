"""Fewer, larger files for a table that many small runs have appended to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.sinks.tables import stage
from eventmart.sources.tables import read_table

FILE_BYTES = 100 * 1024 * 1024


def partition_files(spark: SparkSession, path: str,
                    column: str = "date") -> DataFrame:
    """Rows, data files and their bytes for each partition of a table."""
    per_file = (read_table(spark, path)
                .groupBy(column, F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_size").alias("size"))
                .agg(F.count("*").alias("n")))
    return per_file.groupBy(column).agg(
        F.sum("n").alias("records"), F.count("*").alias("files"),
        F.sum("size").alias("bytes"))


def compact(spark: SparkSession, path: str, work_path: str,
            column: str = "date", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite partitions that have more files than their size needs.

    Returns ``records``, ``files_before`` and ``files_after`` per partition.
    Rows keep their values, and other partitions their files.  Spark writes
    the new files beside the table and swaps them in when all are complete,
    so a failed rewrite changes nothing.  Merged files may compress better and
    then fit into fewer still, so this repeats until no partition can shrink;
    a second call finds nothing to do.
    """
    before = now = stage(partition_files(spark, path, column),
                         f"{work_path}/files-0")
    done = 0
    while True:
        wanted = F.ceil(F.col("bytes") / file_bytes)
        crowded = now.where(F.col("files") > wanted).select(
            F.col(column).alias("_value"), wanted.alias("_parts"))
        if crowded.isEmpty():
            break
        table = read_table(spark, path)
        rows = table.join(crowded, table[column].eqNullSafe(
            crowded["_value"]))
        # Spread by content, so that a task that runs again gives the same.
        share = F.pmod(F.xxhash64(*[c for c in table.columns if c != column]),
                       "_parts")
        (rows.withColumn("_share", share).repartition(column, "_share")
         .select(*table.columns).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(column)
         .parquet(path))
        done += 1
        now = stage(partition_files(spark, path, column),
                    f"{work_path}/files-{done}")
    after = now.select(F.col(column).alias("_value"),
                       F.col("files").alias("files_after"))
    return (before.join(after, before[column].eqNullSafe(after["_value"]))
            .select(column, "records", F.col("files").alias("files_before"),
                    "files_after"))
