"""Silver: validated, deduplicated events, one row per event id.

Validation runs before deduplication, so an invalid later delivery never
displaces a valid one.  The latest delivery wins: greatest ``_ingested_at``,
then the latest delivery time of its file (from the file manifest), then the
greatest position in the file; rows still tied are identical copies.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.schema import BRONZE_TABLE_COLUMNS, SILVER_TABLE_COLUMNS
from eventmart.operators.dedup import keep_latest
from eventmart.operators.validate import (
    REQUIRED,
    emit_quality_record,
    keep_valid,
    quality_record,
)
from eventmart.session import use_utc
from eventmart.sinks.tables import write_replace
from eventmart.sources.tables import read_table, table_exists, with_file_manifest

log = logging.getLogger("eventmart.silver")

DELIVERY_ORDER = ("_ingested_at", "_delivered_at", "_source_pos")


def _clock(value) -> Column:
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def latest_deliveries(rows: DataFrame, manifest: DataFrame,
                      key: str = "event_id") -> DataFrame:
    """One row per ``key`` value: the delivery ingested last, then from the
    file delivered last.  Rows keep their Bronze columns unchanged."""
    cols = rows.columns
    ranked = with_file_manifest(
        rows, manifest.withColumnRenamed("delivered_at", "_delivered_at"),
        ("_delivered_at",))
    return keep_latest(ranked, [key], list(DELIVERY_ORDER)).select(*cols)


def silver_rows(bronze: DataFrame, manifest: DataFrame,
                processed_at=None) -> DataFrame:
    """Valid Bronze rows, latest delivery per event id, stamped."""
    valid = keep_valid(bronze.select(*BRONZE_TABLE_COLUMNS), REQUIRED)
    return (latest_deliveries(valid, manifest)
            .withColumn("_silver_processed_at", _clock(processed_at))
            .select(*SILVER_TABLE_COLUMNS))


def run_silver(spark: SparkSession, bronze_path: str, manifest: DataFrame,
               silver_path: str, processed_at=None) -> dict | None:
    """The Silver job: quality record, then replace Silver.

    Returns the quality record with the number of rows written, or None when
    Bronze does not exist yet (the run ends cleanly without writing).
    """
    use_utc(spark)
    if not table_exists(spark, bronze_path):
        log.warning("bronze table %s does not exist; skipping", bronze_path)
        return None
    bronze = read_table(spark, bronze_path)
    record = emit_quality_record(quality_record(bronze))
    seen = Observation("silver_write")
    write_replace(silver_rows(bronze, manifest, processed_at)
                  .observe(seen, F.count(F.lit(1)).alias("rows")), silver_path)
    written = int(seen.get.get("rows", 0))
    record = dict(record, rows_written=written)
    log.info("silver rows passed %d of %d", written, record.get("total"))
    return record
