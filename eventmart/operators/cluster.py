"""Clustering of a table's files by several columns at once.

Each column's values are numbered by ranges of about equal row counts, so a row
is a cell of a grid.  Rows are stored in the order in which a Hilbert curve
passes the cells.  Neighbours on the curve are neighbours in the grid, so every
file covers a narrow range of each column, and Parquet's statistics let readers
skip files for a filter on any of them.

The ranges come from a sample of whole values, so texts that begin alike, such
as URLs, are told apart.  They shape only the layout: no row is left out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 6
# Rows that the ranges are taken from, on average; they meet in one task.
SAMPLE = 20_000
FILE_BYTES = 100 * 1024 * 1024


def range_bounds(df: DataFrame, columns: Sequence[str],
                 bits: int = BITS) -> list[list]:
    """For each column, up to 2^bits - 1 ascending values that cut the rows
    into ranges of about equal size; fewer where values repeat.  Nulls are
    left out.  Columns may have any type that Spark can sort."""
    n = 1 << bits
    rows = df.count()
    sample = df.select(*columns)
    if rows > SAMPLE:
        sample = sample.sample(SAMPLE / rows, seed=1)
    held = sample.agg(*(F.sort_array(F.collect_list(c)).alias(f"c{i}")
                        for i, c in enumerate(columns)))

    def cuts(values: Column) -> Column:
        at = F.transform(F.sequence(F.lit(1), F.lit(n - 1)), lambda i: F.get(
            values, F.floor(i * F.size(values) / n).cast("int")))
        return F.array_distinct(F.filter(at, lambda v: v.isNotNull()))

    return list(held.select(*(cuts(F.col(c)) for c in held.columns)).first())


def range_number(value: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` are not above ``value``, found by
    halving; 0 for null."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value >= F.lit(bounds[middle]),
                      search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(bounds))


def hilbert_index(axes: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Places on the Hilbert curve of the cells with coordinates ``axes``, each
    of ``bits`` bits (Skilling's transform, for all cells at once)."""
    x = [np.array(a, np.int64) for a in axes]
    # Turn and mirror each sub-cube so that the curve enters where it left.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            if i:
                x[i] ^= swap
    # Gray code across the axes.
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis ^ turned) >> bit & 1
    return place


def clustered_files(df: DataFrame, columns: Sequence[str], n_files: int,
                    bits: int = BITS) -> DataFrame:
    """``df`` in ``n_files`` partitions along the curve, ready to be written.

    ``bits`` times the number of columns is at most 62.  Rows with null in a
    column lie in its first range.
    """
    if not 0 < bits * len(columns) < 63:
        raise ValueError("bits times the number of columns must be 1 to 62")

    @F.pandas_udf("long")
    def place(*axes: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(axes, bits))

    numbers = [range_number(F.col(c), b) for c, b in zip(
        columns, range_bounds(df, columns, bits))]
    return (df.withColumn("_place", place(*numbers))
            .repartitionByRange(n_files, "_place")
            .sortWithinPartitions("_place").drop("_place"))


def files_for(table: DataFrame, file_bytes: int = FILE_BYTES) -> int:
    """How many files of ``file_bytes`` a stored table fills, at least one."""
    size = (table.select("_metadata.file_path", "_metadata.file_size")
            .distinct().agg(F.sum("file_size")).first()[0])
    return max(1, math.ceil((size or 0) / file_bytes))


def file_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per data file of a stored table: rows and min/max of ``columns``,
    the statistics a reader uses to skip files."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return (df.groupBy(F.col("_metadata.file_name").alias("file"))
            .agg(F.count(F.lit(1)).alias("rows"), *aggs))
