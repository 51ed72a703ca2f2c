"""User sessions kept open in the state of two streams.

The first stream keeps the latest delivery of every event id in its state, with
the places (user and half-hour) where its deliveries ever put it, and tells each
of these places what the event is now.  The second keeps the events of each
place: being less than half an hour apart, they belong to one session.  A late or
corrected event touches few places, and the busiest account is spread over as
many keys as it has half-hours.  Places that follow one another closely are
joined into sessions when the result is read.

Both states live in the streams' checkpoints.  An event may be corrected at any
time, so they are kept for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.operators.dedup import keep_latest
from eventmart.operators.sessions import GAP_SECONDS
from eventmart.operators.validate import is_valid
from eventmart.sources.tables import with_file_manifest

GAP = GAP_SECONDS * 1_000_000

#: Fields that rank deliveries as Silver does, the latest greatest.
DELIVERY = ("_ingested_at", "delivered_at", "_source_pos", "event_time",
            "event_type", "user_id")

#: ``here`` is false at a place that the event has left; slots are microseconds.
CHANGES = ("user_id long, slot long, change struct<event_id: string, "
           "latest: struct<_ingested_at: timestamp, delivered_at: timestamp, "
           "_source_pos: long, event_time: timestamp, event_type: string, "
           "user_id: long>, here: boolean>")
PARTS = ("user_id long, slot long, first long, last long, events long, "
         "purchases long")


def event_changes(stream: DataFrame, manifest: DataFrame) -> DataFrame:
    """What each batch of Bronze rows tells the places of its events.  To be
    run in update mode."""
    at = F.unix_micros("event_time")
    place = F.struct("user_id", (at - F.pmod(at, F.lit(GAP))).alias("slot"))
    events = (with_file_manifest(stream.where(is_valid()), manifest)
              .groupBy("event_id").agg(
                  F.max(F.struct(*DELIVERY)).alias("latest"),
                  F.collect_set(F.when(F.isnotnull("user_id"), place))
                  .alias("places")))
    at = F.unix_micros("latest.event_time")
    here = (F.col("place.user_id").eqNullSafe(F.col("latest.user_id"))
            & (F.col("place.slot") == at - F.pmod(at, F.lit(GAP))))
    return (events.select("event_id", "latest",
                          F.explode("places").alias("place"))
            .select("place.*", F.struct("event_id", "latest",
                                        here.alias("here")).alias("change")))


def session_parts(changes: DataFrame) -> DataFrame:
    """The one part of a session at each place that a batch of changes touches;
    a place that has lost its events has 0.  To be run in update mode."""
    told = changes.groupBy("user_id", "slot").agg(
        F.sort_array(F.collect_set("change")).alias("told"))
    # Sorted by event and delivery, an event's last change is followed by
    # another event's.
    last = F.zip_with(
        "told", F.slice("told", F.lit(2), F.size("told")),
        lambda c, after: F.when(
            c["here"] & ~c["event_id"].eqNullSafe(after["event_id"]),
            c["latest"]))
    events = told.select("user_id", "slot", F.array_compact(last).alias("events"))
    at = F.transform("events", lambda e: F.unix_micros(e["event_time"]))
    return events.select(
        "user_id", "slot", F.array_min(at).alias("first"),
        F.array_max(at).alias("last"),
        F.size("events").cast("long").alias("events"),
        F.size(F.filter("events", lambda e: e["event_type"] == "purchase"))
        .cast("long").alias("purchases"))


def _run_updates(rows: DataFrame, out_path: str, checkpoint: str) -> None:
    """Write what each waiting batch updates to a folder of its own."""
    def write(updates: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a stop writes the same folder.
        updates.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    (rows.writeStream.outputMode("update").foreachBatch(write)
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_sessions(spark: SparkSession, bronze: DataFrame, manifest: DataFrame,
                 out_path: str, checkpoint: str) -> None:
    """Bring the stored sessions up to date with the ``bronze`` stream."""
    _run_updates(event_changes(bronze, manifest), f"{out_path}/changes",
                 f"{checkpoint}/changes")
    changes = (spark.readStream.schema(CHANGES)
               .option("recursiveFileLookup", True)
               .parquet(f"{out_path}/changes"))
    _run_updates(session_parts(changes), f"{out_path}/parts",
                 f"{checkpoint}/parts")


def current_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per session: user_id, session_start, session_end, events and
    purchases."""
    parts = spark.read.schema(f"{PARTS}, batch_id long").parquet(
        f"{out_path}/parts")
    parts = keep_latest(parts, ["user_id", "slot"], ["batch_id"]).where(
        "events > 0")
    order = Window.partitionBy("user_id").orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) >= GAP,
                        F.lit(True))
    return (parts.withColumn("begins", begins)
            .withColumn("session", F.count_if("begins").over(order))
            .groupBy("user_id", "session").agg(
                F.timestamp_micros(F.min("first")).alias("session_start"),
                F.timestamp_micros(F.max("last")).alias("session_end"),
                F.sum("events").alias("events"),
                F.sum("purchases").alias("purchases")).drop("session"))
