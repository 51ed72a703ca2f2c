"""Required-field validation, quarantine and the data-quality record."""

from __future__ import annotations

import json
import logging
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventmart.functions.values import percent

REQUIRED = ("event_id", "event_time")

log = logging.getLogger("eventmart.quality")


def is_valid(required: Sequence[str] = REQUIRED) -> Column:
    """True when every required column is non-null.  Empty strings and NaN
    count as present; an empty list accepts every row."""
    present = (F.isnotnull(name) for name in required)
    return reduce(operator.and_, present, F.lit(True))


def keep_valid(df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Rows whose required columns are all present, unchanged."""
    return df.where(is_valid(required))


def validate_not_null(df: DataFrame, required: Sequence[str] = REQUIRED
                      ) -> tuple[DataFrame, Observation]:
    """Valid rows, and an observation of the pass that computes them.

    Once the caller has written or counted the rows, ``seen.get["rejected"]``
    is the number left out; no pass of its own is needed for it.
    """
    seen = Observation("required_fields")
    watched = df.observe(
        seen, F.count_if(~is_valid(required)).alias("rejected"))
    return keep_valid(watched, required), seen


def failed_columns(required: Sequence[str] = REQUIRED) -> Column:
    """Names of the null required columns, in the order given."""
    flags = [F.when(F.col(n).isNull(), F.lit(n)) for n in required]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*flags))


def quarantine_invalid(df: DataFrame, required: Sequence[str] = REQUIRED
                       ) -> DataFrame:
    """Rows failing the required-field check, with ``failed_columns``."""
    return (df.where(~is_valid(required))
            .withColumn("failed_columns", failed_columns(required)))


def quality_record(df: DataFrame, table: str = "events",
                   required: Sequence[str] = REQUIRED) -> DataFrame:
    """One-row data-quality record: total rows, rows failing the required
    check, and the valid percentage (0 for empty input).  A single
    aggregation pass, partial on every partition."""
    agg = df.agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(~is_valid(required)).alias("invalid"))
    return agg.select(
        F.lit("data_quality").alias("metric"), F.lit(table).alias("table"),
        F.col("total").cast("bigint").alias("total"),
        F.col("invalid").cast("bigint").alias("invalid"),
        percent(F.col("total") - F.col("invalid"), F.col("total"))
        .alias("pct_valid"))


def emit_quality_record(record: DataFrame) -> dict:
    """Log the one-row record as a JSON line and return it."""
    row = record.first()
    payload = row.asDict() if row is not None else {}
    log.info(json.dumps(payload, default=str))
    return payload
