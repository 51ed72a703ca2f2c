"""The whole chain in one entry point: raw files to the finance mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.schema import GOLD_COLUMNS
from eventmart.operators.summary import daily_event_summary
from eventmart.plans import bronze, marts, silver
from eventmart.session import use_utc
from eventmart.sinks.tables import write_partitioned
from eventmart.sources.tables import read_table


def full_refresh(spark: SparkSession, raw_root: str, manifest: DataFrame,
                 out_dir: str, run_at=None, start_date: str = "2024-01-01",
                 processed_at=None, aggregated_at=None) -> DataFrame:
    """Bronze, Silver, Gold, staging and mart, each stage reading the table
    the previous one stored under ``out_dir``.  Gold is written as a new
    table partitioned by event_date.  Returns the stored mart."""
    use_utc(spark)
    b, s, g, m = (f"{out_dir}/{n}" for n in ("bronze", "silver", "gold",
                                              "mart"))
    clock = F.current_timestamp()
    bronze.bronze_ingest(spark, raw_root, b,
                         run_at if run_at is not None else clock)
    silver.run_silver(spark, b, manifest, s, processed_at)
    summary = daily_event_summary(read_table(spark, s), aggregated_at)
    write_partitioned(summary.select(*GOLD_COLUMNS), g, ["event_date"])
    staged = marts.stg_events(spark, read_table(spark, g).select(*GOLD_COLUMNS),
                              start_date)
    return marts.build_mart(spark, staged, m)
