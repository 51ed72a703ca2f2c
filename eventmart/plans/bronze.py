"""Bronze: raw files to one append-only event table.

Each Bronze row is one raw record with its event time parsed, the audit
columns ``_source_file`` and ``_ingested_at``, and a ``date`` partition (UTC
day of the event time).  Incremental runs read only files that no committed
run has read.  Each appends its rows under a batch id of its own and then
records the files with that id in a small Parquet table.
``committed_rows`` reads recorded batches only, so a run stopped between the
two writes has committed nothing: its rows stay unread, and the next run reads
its files again.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from eventmart.functions.schema import BRONZE_TABLE_COLUMNS
from eventmart.session import list_in_few_tasks, use_utc
from eventmart.sinks.tables import clustered
from eventmart.sources.raw import parse_records, raw_records
from eventmart.sources.tables import read_table, table_exists

log = logging.getLogger("eventmart.bronze")


def bronze_rows(spark: SparkSession, raw_root: str, run_at,
                files: Sequence[str] | None = None,
                further: T.StructType = T.StructType(),
                overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Bronze rows for the raw files under ``raw_root`` (or just ``files``).

    ``run_at`` is the ingestion clock stamped into ``_ingested_at``; a
    Column may be given instead of a value.  ``further`` columns follow the
    usual ones, and ``overrides`` maps columns to other types.
    """
    use_utc(spark)
    list_in_few_tasks(spark)
    records = parse_records(raw_records(
        spark, raw_root, files, further=further, overrides=overrides))
    stamp = run_at if isinstance(run_at, Column) else (
        F.lit(run_at).cast("timestamp"))
    return records.withColumn("_ingested_at", stamp).select(
        *BRONZE_TABLE_COLUMNS, *further.names)


def write_bronze(rows: DataFrame, bronze_path: str,
                 replace: bool = False) -> int:
    """Write Bronze partitioned by ``date``, appending unless ``replace``.

    Returns the number of rows written, observed during the write itself
    rather than by a second pass.  Failures propagate so that the caller
    does not commit the batch.
    """
    seen = Observation("bronze_write")
    # Observed after the shuffle, so the count is of the rows written.
    observed = clustered(rows, ["date"]).observe(
        seen, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.partitionBy("date")
    try:
        if replace:
            (writer.mode("overwrite")
             .option("partitionOverwriteMode", "static").parquet(bronze_path))
        else:
            writer.mode("append").parquet(bronze_path)
    except Exception:
        log.exception("bronze write failed; nothing is committed")
        raise
    written = int(seen.get.get("rows", 0))
    log.info("bronze rows written: %d", written)
    return written


def bronze_ingest(spark: SparkSession, raw_root: str, bronze_path: str,
                  run_at, further: T.StructType = T.StructType(),
                  overrides: Mapping[str, str] | None = None) -> int:
    """Full load: every raw file into a fresh Bronze table."""
    return write_bronze(
        bronze_rows(spark, raw_root, run_at, further=further,
                    overrides=overrides), bronze_path, replace=True)


# --------------------------------------------------------------------------
# Incremental runs and the committed-file record


def succeeded_bronze_runs(runs: DataFrame) -> DataFrame:
    """Succeeded runs of the bronze job; only these commit anything."""
    return runs.where((F.col("job") == "bronze")
                      & (F.col("status") == "succeeded"))


def assign_files_to_runs(manifest: DataFrame, runs: DataFrame) -> DataFrame:
    """The run that reads each file: the first succeeded bronze run starting
    at or after the file's delivery.  Failed and stopped runs read nothing,
    so their files fall to the next succeeded run; files delivered after the
    last succeeded run get none and are left out.

    Each succeeded run covers the delivery interval (previous succeeded
    start, its own start].  The intervals are expanded to the calendar days
    they span and equi-joined to the files on delivery day, then filtered to
    the exact interval: a range join that never compares every file with
    every run.
    """
    ok = succeeded_bronze_runs(runs).select("run_id", "started_at")
    ordered = ok.withColumn(
        "prev_started_at",
        F.lag("started_at").over(Window.orderBy("started_at", "run_id")))
    first_day = manifest.agg(F.to_date(F.min("delivered_at")).alias("d0"))
    intervals = (ordered.crossJoin(F.broadcast(first_day))
                 .withColumn("day", F.explode(F.sequence(
                     F.coalesce(F.to_date("prev_started_at"),
                                F.least(F.col("d0"), F.to_date("started_at"))),
                     F.to_date("started_at"))))
                 .drop("d0"))
    files = manifest.withColumn("day", F.to_date("delivered_at"))
    joined = files.join(intervals, "day").where(
        (F.col("delivered_at") <= F.col("started_at"))
        & (F.col("prev_started_at").isNull()
           | (F.col("delivered_at") > F.col("prev_started_at"))))
    return joined.select(*manifest.columns, "run_id",
                         F.col("started_at").alias("run_started_at"))


def replay_bronze_runs(spark: SparkSession, raw_root: str,
                       manifest: DataFrame, runs: DataFrame,
                       bronze_path: str, commit_log_path: str) -> DataFrame:
    """Catch Bronze up with a schedule of runs in one pass.

    Equivalent to running each succeeded run in turn: every file is read
    once, stamped with the start of the run that reads it, and appended;
    the committed-file record is appended after the data.  Files already in
    the record are skipped, so replaying again adds nothing.
    """
    use_utc(spark)
    assigned = assign_files_to_runs(manifest, runs)
    if table_exists(spark, commit_log_path):
        done = read_table(spark, commit_log_path).select("path")
        assigned = assigned.join(done, "path", "left_anti")
    assigned = assigned.cache()
    try:
        files = [r[0] for r in assigned.select("path").collect()]
        if files:
            rows = bronze_rows(spark, raw_root, None, files).drop(
                "_ingested_at")
            stamps = assigned.select(
                F.col("path").alias("_source_file"),
                F.col("run_started_at").alias("_ingested_at"))
            append_batch(
                rows.join(F.broadcast(stamps), "_source_file").select(
                    *BRONZE_TABLE_COLUMNS), bronze_path,
                assigned.select("path", "run_id", F.col("run_started_at")
                                .alias("committed_at")), commit_log_path)
    finally:
        assigned.unpersist()
    return committed_rows(spark, bronze_path, commit_log_path)


def append_batch(rows: DataFrame, bronze_path: str, files: DataFrame,
                 commit_log_path: str) -> int:
    """Append ``rows`` under a new batch id, then record their ``files``."""
    batch = F.lit(uuid.uuid4().hex)
    written = write_bronze(rows.withColumn("_batch", batch), bronze_path)
    commit_files(files.withColumn("_batch", batch), commit_log_path)
    return written


def committed_rows(spark: SparkSession, bronze_path: str,
                   commit_log_path: str) -> DataFrame:
    """Bronze rows of the recorded batches."""
    batches = read_table(spark, commit_log_path).select("_batch").distinct()
    return (read_table(spark, bronze_path)
            .join(batches, "_batch", "left_semi").drop("_batch"))


def commit_files(committed: DataFrame, commit_log_path: str) -> None:
    """Append files to the committed-file record (after their data)."""
    committed.write.mode("append").parquet(commit_log_path)


def pending_files(spark: SparkSession, manifest: DataFrame,
                  commit_log_path: str, until) -> DataFrame:
    """Files delivered by ``until`` that no committed run has read."""
    due = manifest.where(F.col("delivered_at")
                         <= F.lit(until).cast("timestamp"))
    if table_exists(spark, commit_log_path):
        done = read_table(spark, commit_log_path).select("path")
        due = due.join(done, "path", "left_anti")
    return due


def run_incremental(spark: SparkSession, raw_root: str, manifest: DataFrame,
                    bronze_path: str, commit_log_path: str, run_at,
                    run_id: int | None = None) -> int:
    """One incremental Bronze run at ``run_at``.

    Reads only the files delivered by ``run_at`` that are not yet in the
    committed-file record, appends them to Bronze, then records them.  A
    rerun finds nothing new and adds nothing.  Returns rows written.
    """
    use_utc(spark)
    new = pending_files(spark, manifest, commit_log_path, run_at)
    files = [r[0] for r in new.select("path").collect()]
    if not files:
        return 0
    read = spark.createDataFrame([(f,) for f in files], "path string").select(
        "path", F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(run_at).cast("timestamp").alias("committed_at"))
    return append_batch(bronze_rows(spark, raw_root, run_at, files),
                        bronze_path, read, commit_log_path)
