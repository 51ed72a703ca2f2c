"""Layer tables: existence checks, reads and the file manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.commits import has_commits, is_plain, read_commits


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at ``path``."""
    return has_commits(spark, path) or is_plain(spark, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A layer table: as its last commit left it, or, for a plain Parquet
    folder, with the schemas of its files merged."""
    if has_commits(spark, path):
        return read_commits(spark, path)
    return spark.read.option("mergeSchema", True).parquet(path)


def with_file_manifest(rows: DataFrame, manifest: DataFrame,
                       columns: tuple[str, ...] = ("delivered_at",),
                       path_column: str = "_source_file") -> DataFrame:
    """Attach manifest columns (delivery time, source system...) to rows by
    their file path.  The manifest has one row per delivered file, far fewer
    than there are records, and is broadcast: the rows stay where they are, and
    a large file does not land in one task."""
    side = manifest.select(F.col("path").alias(path_column), *columns)
    return rows.join(F.broadcast(side), path_column, "left")
