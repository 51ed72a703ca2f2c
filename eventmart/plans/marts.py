"""Staging view and finance mart over the Gold daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import revenue
from eventmart.session import use_utc
from eventmart.sinks.tables import publish_view, write_sorted
from eventmart.sources.tables import read_table

STAGING_VIEW = "stg_events"


def stg_events(spark: SparkSession, gold: DataFrame,
               start_date: str = "2024-01-01",
               view_name: str = STAGING_VIEW) -> DataFrame:
    """Publish the staging view over Gold and return it."""
    use_utc(spark)
    return publish_view(revenue.staging(gold, start_date), view_name)


def build_mart(spark: SparkSession, staged: DataFrame, mart_path: str
               ) -> DataFrame:
    """Store the finance mart range-distributed and sorted by event_date."""
    use_utc(spark)
    write_sorted(revenue.fct_daily_revenue(staged), mart_path, "event_date")
    return read_table(spark, mart_path).select(*revenue.MART_COLUMNS)
