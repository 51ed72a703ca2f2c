"""Column expressions shared by the jobs.  All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from eventmart.functions.schema import (
    BRONZE_COLUMNS,
    CANONICAL_TYPES,
    GOLD_COLUMNS,
    REVENUE_TYPES,
    SILVER_COLUMNS,
)
from eventmart.functions.values import (
    ISO_EVENT_TIME,
    parse_event_time,
    percent,
    round_half_up,
    to_bigint,
    to_money,
    utc_day,
)

__all__ = [
    "BRONZE_COLUMNS", "CANONICAL_TYPES", "GOLD_COLUMNS", "REVENUE_TYPES",
    "SILVER_COLUMNS", "ISO_EVENT_TIME", "parse_event_time", "round_half_up",
    "to_bigint", "to_money", "utc_day", "percent",
]
