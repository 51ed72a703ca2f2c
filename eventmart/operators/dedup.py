"""Keep-latest deduplication.

Implemented as a grouped ``max`` over a struct whose leading fields are the
ordering keys and whose other fields are the rest of the row.  Unlike a
``row_number`` window, this aggregates partially on every map task, so a hot
key (the null-id group, or one account sending a third of the rows) is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str],
                order: Sequence[Column | str]) -> DataFrame:
    """One row per distinct ``keys`` value (null is a value of its own).

    The kept row has the greatest ``order`` values, compared left to right;
    null order values rank below any value.  Rows still tied are compared on
    their own columns, so the choice is the same on every run and under any
    partitioning; identical rows are interchangeable.
    """
    found = {k: F.col(f"_k{i}") for i, k in enumerate(keys)}
    found |= {o: F.col(f"_best.o{i}") for i, o in enumerate(order)
              if isinstance(o, str) and o not in found}
    # The row's other columns only: keys and order values are there already.
    others = [c for c in df.columns if c not in found]
    best = F.max(F.struct(
        *[(F.col(o) if isinstance(o, str) else o).alias(f"o{i}")
          for i, o in enumerate(order)],
        *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]))
    found |= {c: F.col(f"_best.c{i}") for i, c in enumerate(others)}
    return (df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
            .agg(best.alias("_best"))
            .select(*[found[c].alias(c) for c in df.columns]))
