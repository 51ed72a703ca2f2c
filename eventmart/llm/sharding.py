"""A uniform shuffle of a table into shards whose sizes are exact."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.rows import ROW_KEY, stored, with_row_key

PART_ROWS = 1 << 20
DRAW_BITS = 40
# numpy draws from populations up to this size.
NUMPY_POPULATION = 10**9


def hypergeometric(rng: np.random.Generator, good: int, others: int,
                   rows: int) -> int:
    """How many of ``rows`` rows, drawn from ``good`` and ``others`` without
    putting any back, are good; for populations of any size.

    The law is inverted around its mode, from the ratios of neighbouring
    chances.  All that lies beyond twelve standard deviations is less likely
    than the random number can tell from nothing.
    """
    if good + others < NUMPY_POPULATION:
        return int(rng.hypergeometric(good, others, rows)) if rows else 0
    share = good / (good + others)
    mode = (rows + 1) * (good + 1) // (good + others + 2)
    reach = 30 + int(12 * math.sqrt(rows * share * (1 - share)))
    low = max(0, rows - others, mode - reach)
    high = min(good, rows, mode + reach)
    k = np.arange(low, high, dtype=np.float64)
    logs = np.append(0.0, np.cumsum(
        np.log((good - k) * (rows - k))
        - np.log((k + 1) * (others - rows + k + 1))))
    below = np.cumsum(np.exp(logs - logs.max()))
    at = np.searchsorted(below, rng.random() * below[-1], side="right")
    return min(low + int(at), high)


def communication_matrix(part_rows: list[int], shard_rows: list[int],
                         seed: int) -> np.ndarray:
    """How many rows each part sends to each shard: rows of the matrix add up
    to ``part_rows`` and columns to ``shard_rows``.

    It is drawn as a uniform shuffle would give it, entry by entry from the
    hypergeometric law.
    """
    rng = np.random.default_rng(seed)
    left = list(shard_rows)
    out = np.zeros((len(part_rows), len(left)), dtype=np.int32)
    for p, rows in enumerate(part_rows):
        others = sum(left)
        for s, good in enumerate(left):
            others -= good
            n = hypergeometric(rng, good, others, rows)
            out[p, s] = n
            left[s] -= n
            rows -= n
    return out


def shard_rows(table: DataFrame, n_shards: int, seed: int = 0,
               cell_rows: int = 4096) -> DataFrame:
    """``table`` with ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from
    0 in each shard): a uniformly random order of all rows, cut into shards
    whose row counts differ by one at most.

    The table is seen in parts of up to a million stored rows.  The driver
    draws from the parts' row counts how many rows each sends to each shard.
    Each part deals out a random order of so many labels, the rows are
    exchanged, and each shard orders what it got at random once more, in cells
    of about ``cell_rows`` rows so that no shard has to fit in one task.  The
    driver holds ``n_shards`` numbers for each million rows, nothing else.

    The deal depends on the seed and on where rows are stored, so tasks that
    run again repeat it.  Equal rows, nulls and empty tables need no special
    care; columns named shard or slot are replaced.
    """
    file, index = ROW_KEY
    keyed = with_row_key(table.drop("shard", "slot"))
    part = F.floor(F.col(index) / PART_ROWS).alias("part")
    sizes = sorted(map(tuple, keyed.groupBy(file, part).agg(
        F.count("*"), F.max(index)).collect()))
    if any(n != last % PART_ROWS + 1 for _, _, n, last in sizes):
        # Rows were filtered out after the read: number the rest anew.
        return shard_rows(stored(table), n_shards, seed, cell_rows)
    total = sum(n for _, _, n, _ in sizes)
    matrix = communication_matrix(
        [n for _, _, n, _ in sizes],
        [total // n_shards + (s < total % n_shards) for s in range(n_shards)],
        seed)
    number = {(f, p): i for i, (f, p, _, _) in enumerate(sizes)}
    shared = table.sparkSession.sparkContext.broadcast((number, matrix))

    @F.pandas_udf("shard int, draw long")
    def deal(files: pd.Series, indexes: pd.Series) -> pd.DataFrame:
        number, matrix = shared.value

        @lru_cache(4)
        def dealt(i: int) -> tuple[np.ndarray, np.ndarray]:
            rng = np.random.default_rng([seed, i])
            labels = np.repeat(np.arange(n_shards, dtype=np.int32), matrix[i])
            return (rng.permutation(labels),
                    rng.integers(0, 1 << DRAW_BITS, len(labels)))

        shards = np.empty(len(files), np.int32)
        draws = np.empty(len(files), np.int64)
        parts = indexes // PART_ROWS
        for (f, p), at in files.groupby([files, parts]).indices.items():
            labels, order = dealt(number[f, p])
            rows = indexes.to_numpy()[at] % PART_ROWS
            shards[at], draws[at] = labels[rows], order[rows]
        return pd.DataFrame({"shard": shards, "draw": draws})

    cells = max(1, round(total / n_shards / cell_rows))
    sent = (keyed.withColumn("_to", deal(file, index))
            .withColumn("_cell", F.shiftright(
                F.col("_to.draw") * F.lit(cells), DRAW_BITS)))
    before = Window.partitionBy("shard").orderBy("_cell")
    first = (sent.groupBy(F.col("_to.shard").alias("shard"), "_cell").count()
             .select("shard", "_cell", (F.sum("count").over(before)
                                        - F.col("count")).alias("_first")))
    inside = Window.partitionBy("shard", "_cell").orderBy("_to.draw", *ROW_KEY)
    return (sent.withColumn("shard", F.col("_to.shard"))
            .withColumn("slot", F.row_number().over(inside).cast("long") - 1)
            .join(first, ["shard", "_cell"])
            .withColumn("slot", F.col("slot") + F.col("_first"))
            .select(*[c for c in table.columns if c not in ("shard", "slot")],
                    "shard", "slot"))
