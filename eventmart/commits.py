"""Tables whose changes take effect all at once.

A change writes its rows into a folder of its own, ``data/_version=<id>``, and
then appends one small file to ``commits``: the list of folders that make up the
table from now on.  Readers take the newest list, so they see the table before a
change or after it, never a mix, and a job that stops anywhere in between leaves
the table as it was.  Partitions that a change leaves without rows are not on
the new list.  The list also holds the table's schema, so reads need no file
footers to find the columns.

One job at a time may write to a table.  Folders of earlier states stay, for
readers that still use them, until storage rules remove them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.session import child_folders, path_exists

# Folder name that Spark gives the partition of null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_RECORD = T.StructType([T.StructField("at", T.LongType()),
                        T.StructField("folder", T.StringType()),
                        T.StructField("schema", T.StringType())])


def has_commits(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` is one of this kind."""
    return path_exists(spark, f"{path}/commits/_SUCCESS")


def is_plain(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder of Parquet files without commits."""
    return path_exists(spark, path) and not path_exists(spark, f"{path}/data")


def _state(spark: SparkSession, path: str) -> tuple[int, list[str], T.StructType]:
    """Time, folders and schema of the newest commit: a row per partition."""
    record = spark.read.schema(_RECORD).parquet(f"{path}/commits")
    newest = record.agg(F.max("at")).first()[0]
    rows = record.where(F.col("at") == newest).collect()
    return (newest, [r["folder"] for r in rows if r["folder"]],
            T.StructType.fromJson(json.loads(rows[0]["schema"])))


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as the last commit left it."""
    _, folders, schema = _state(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    base = f"{path}/data"
    return (spark.read.schema(schema).option("basePath", base)
            .parquet(*[f"{base}/{f}" for f in folders]).drop("_version"))


def commit(df: DataFrame, path: str, partition_by: Sequence[str] = (),
           emptied: Iterable = (), replace: bool = False) -> None:
    """Put the rows of ``df`` in place of the partitions that it has rows for.

    ``emptied`` names values of the partition column, a date or a number, whose
    earlier rows go even if ``df`` has none for them.  With ``replace``, or without ``partition_by``, nothing
    else of the table stays.  A missing table is created.
    """
    spark = df.sparkSession
    version = f"_version={uuid.uuid4().hex}"
    written = f"{path}/data/{version}"
    df.write.partitionBy(*partition_by).parquet(written)
    at, folders, schema = 0, {}, T.StructType()
    if has_commits(spark, path):
        at, known, schema = _state(spark, path)
        if partition_by and not replace:
            folders = {f.partition("/")[2]: f for f in known}
    if partition_by:
        for value in emptied:
            value = NULL_PARTITION if value is None else value
            folders.pop(f"{partition_by[0]}={value}", None)
        folders |= {name: f"{version}/{name}"
                    for name in child_folders(spark, written)}
    else:
        folders = {"": version}
    _record(spark, path, max(at + 1, time.time_ns() // 1000),
            list(folders.values()), _widened(schema, df.schema))


def _widened(old: T.StructType, new: T.StructType) -> T.StructType:
    """The columns of ``new``, nullable, and those that only ``old`` has."""
    return T.StructType([
        T.StructField(f.name, f.dataType) for f in
        [*new, *(f for f in old if f.name not in new.names)]])


def _record(spark: SparkSession, path: str, at: int, folders: list[str],
            schema: T.StructType) -> None:
    folders = folders or [None]
    # From Arrow, no Python process has to start for so few rows.
    rows = pa.table({"at": [at] * len(folders),
                     "folder": pa.array(folders, pa.string()),
                     "schema": [schema.json()] * len(folders)})
    (spark.createDataFrame(rows, _RECORD).coalesce(1)
     .write.mode("append").parquet(f"{path}/commits"))
