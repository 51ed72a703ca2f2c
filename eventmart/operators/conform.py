"""Schema conformance: type overrides, the typed event schema, and
batches whose columns drifted over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.schema import EVENT_SCHEMA
from eventmart.functions.values import parse_event_time, to_bigint

DEFAULT_OVERRIDES = {"user_id": "bigint", "amount": "decimal(18,2)"}


def convert(value: Column, type_name: str) -> Column:
    """Convert text (or any value) to ``type_name``; values that do not fit,
    including numbers too large for the type, become null.  Decimal targets
    round half up; a bigint takes whole numbers such as 12.0 only."""
    if type_name in ("bigint", "long"):
        return to_bigint(value)
    return value.cast("string").try_cast(type_name)


def override_types(df: DataFrame,
                   overrides: Mapping[str, str] = DEFAULT_OVERRIDES
                   ) -> DataFrame:
    """Replace inferred types of the mapped columns with configured ones.

    Other columns are unchanged; a mapped column the input lacks is added,
    all null.
    """
    out = df
    for name, type_name in overrides.items():
        if name in out.columns:
            out = out.withColumn(name, convert(F.col(name), type_name))
        else:
            out = out.withColumn(name, F.lit(None).cast(type_name))
    return out


def conform_records(records: DataFrame) -> DataFrame:
    """Raw records (event time still text) as the six typed event columns.
    Extra columns are dropped."""
    return records.select(
        "event_id", parse_event_time(F.col("event_time_text"))
        .alias("event_time"), "event_type", "user_id", "amount", "currency"
    ).select(*[F.col(f.name).cast(f.dataType) for f in EVENT_SCHEMA.fields])


def align_batches(batches: Sequence[DataFrame],
                  overrides: Mapping[str, str] = DEFAULT_OVERRIDES
                  ) -> DataFrame:
    """One table from batches with added, missing or differently typed
    columns.

    Each batch first gets the configured types, so batches that wrote a
    value as text or as a number agree; then batches are combined by column
    name, a column a batch lacks reading as null.  Column order is fixed by
    name, so the result does not depend on the order of the batches.
    """
    fixed = [override_types(b, overrides) for b in batches]
    names = sorted({c for b in fixed for c in b.columns})
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), fixed)
    return combined.select(*names)
