"""Freshness and backlog of the incremental Bronze schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.plans.bronze import assign_files_to_runs
from eventmart.session import use_utc

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 3_600_000_000


def run_ingest_audit(runs: DataFrame, manifest: DataFrame,
                     records: DataFrame) -> DataFrame:
    """Per bronze run, whatever its status: files and Bronze records it
    committed (0 unless it succeeded) and how long its oldest file waited.

    ``records`` holds one row per raw record with its ``_source_file``.
    """
    assigned = assign_files_to_runs(manifest, runs)
    per_file = records.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("n"))
    files = (assigned.join(per_file, assigned["path"] ==
                           per_file["_source_file"], "left")
             .groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("files"),
                  F.sum(F.coalesce("n", F.lit(0))).alias("records"),
                  F.min("delivered_at").alias("oldest")))
    bronze_runs = runs.where(F.col("job") == "bronze")
    out = bronze_runs.join(files, "run_id", "left")
    wait = ((F.unix_micros("started_at") - F.unix_micros("oldest"))
            / F.lit(MINUTE_MICROS))
    return out.select(
        "run_id", "status", "started_at",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        wait.alias("max_wait_minutes"))


def pending_at(runs: DataFrame, manifest: DataFrame, t) -> DataFrame:
    """Files delivered by ``t`` that no succeeded bronze run started in
    [delivered_at, t] has read: the backlog at ``t``."""
    at = F.lit(t).cast("timestamp")
    assigned = assign_files_to_runs(manifest, runs).select(
        "file_id", "run_started_at")
    files = manifest.where(F.col("delivered_at") <= at)
    out = files.join(assigned, "file_id", "left").where(
        F.col("run_started_at").isNull() | (F.col("run_started_at") > at))
    wait = (F.unix_micros(at) - F.unix_micros("delivered_at")) / F.lit(
        HOUR_MICROS)
    return out.select("file_id", "path", "delivered_at",
                      wait.alias("wait_hours"))


def pending_files(spark: SparkSession, tables_dir: str,
                  t: str = "2024-03-29 14:59:00") -> DataFrame:
    """The ingestion backlog at ``t`` from the stored manifest
    (``raw_files``) and job schedule (``ingest_runs``)."""
    use_utc(spark)
    base = tables_dir.rstrip("/")
    return pending_at(spark.read.parquet(f"{base}/ingest_runs.parquet"),
                      spark.read.parquet(f"{base}/raw_files.parquet"), t)


PENDING_FILES_SQL = """
WITH ok AS (
  SELECT started_at FROM ingest_runs
  WHERE job = 'bronze' AND status = 'succeeded'),
f AS (
  SELECT file_id, path, delivered_at FROM raw_files
  WHERE delivered_at <= TIMESTAMPTZ '2024-03-29 14:59:00+00')
SELECT file_id, path, delivered_at,
       (epoch_us(TIMESTAMPTZ '2024-03-29 14:59:00+00') - epoch_us(delivered_at))
         / 3600000000.0 AS wait_hours
FROM f
WHERE NOT EXISTS (
  SELECT 1 FROM ok
  WHERE ok.started_at >= f.delivered_at
    AND ok.started_at <= TIMESTAMPTZ '2024-03-29 14:59:00+00')
"""
