"""Table writes: replace, append, partition replacement and sorted marts.

Layer tables that are replaced or merged into change all at once (see
``eventmart.commits``); Bronze and sorted marts are plain Parquet folders.
Partitioned writes first rebalance rows by the partition columns (the
``REBALANCE`` hint): each task writes files for few partition values, adaptive
execution merges tiny shuffle partitions, and a partition value holding a large
share of the rows (one busy day) is split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from eventmart.commits import NULL_PARTITION, commit, is_plain


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` rebalanced by ``partition_by``; skewed values are split."""
    return df.hint("rebalance", *partition_by)


def write_replace(df: DataFrame, path: str) -> None:
    """Create or wholly replace an unpartitioned table, all at once."""
    commit(df, path, replace=True)


def append_partitioned(df: DataFrame, path: str,
                       partition_by: Sequence[str]) -> None:
    """Append rows to a partitioned table; earlier rows are never removed."""
    (clustered(df, partition_by).write.mode("append")
     .partitionBy(*partition_by).parquet(path))


def write_partitioned(df: DataFrame, path: str,
                      partition_by: Sequence[str]) -> None:
    """Create or wholly replace a partitioned table, all at once."""
    commit(clustered(df, partition_by), path, partition_by, replace=True)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str,
                       partition_col: str,
                       emptied: Iterable | None = None) -> None:
    """Replace exactly the partitions that ``df`` holds rows for.

    Other partitions' files are left untouched.  ``emptied`` names partition
    values that must end with no rows but those of ``df``.  The change takes
    effect at once, and emptied partitions are gone.  Only in a plain folder of
    Parquet files, such as Bronze, partitions change one after another, emptied
    ones keep a file without rows, and ``df`` must hold none of them.
    """
    df = clustered(df, [partition_col])
    if not is_plain(spark, path):
        commit(df, path, [partition_col], emptied or ())
        return
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    data_schema = df.drop(partition_col).schema
    for value in emptied or ():
        value = NULL_PARTITION if value is None else value
        (spark.createDataFrame([], data_schema).write.mode("overwrite")
         .parquet(f"{path}/{partition_col}={value}"))


def write_sorted(df: DataFrame, path: str, column: str,
                 partitions: int | None = None) -> None:
    """Store a table range-distributed and sorted by ``column``."""
    out = (df.repartitionByRange(partitions, column) if partitions
           else df.repartitionByRange(column))
    out.sortWithinPartitions(column).write.mode("overwrite").parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query as a temporary view; it stores no rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def partition_values(df: DataFrame, column: str) -> list:
    """Distinct partition values (small metadata) on the driver."""
    return [r[0] for r in df.select(column).distinct().collect()]

