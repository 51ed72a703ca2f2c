"""Sessionization that stays balanced when one user sends a large share of
all events.

A session is a run of a user's events with gaps under the inactivity limit;
equal times share a session.  Instead of one window over each user's whole
history (which would put the busiest account in a single task), events are
windowed per user and clock hour.  A small per-(user, hour) summary then
decides which hours continue a session from an earlier hour, resolving
chains across hour boundaries with a window over those summaries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GAP_SECONDS = 30 * 60


def sessionize(events: DataFrame, gap_seconds: int = GAP_SECONDS,
               user: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Events with ``session_start``: the time of their session's first
    event.  Rows without a user or time are dropped."""
    micros = F.lit(gap_seconds * 1_000_000)
    rows = (events.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
            .withColumn("_day", F.date_trunc("hour", ts))
            .withColumn("_t", F.unix_micros(ts)))
    in_day = Window.partitionBy(user, "_day").orderBy("_t")
    prev = F.lag("_t").over(in_day)
    rows = rows.withColumn(
        "_new", prev.isNull() | ((F.col("_t") - prev) >= micros))
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn(
        "_local", F.max(F.when(F.col("_new"), F.col("_t"))).over(running))

    days = (rows.groupBy(user, "_day")
            .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"),
                 F.max("_local").alias("_last_local")))
    by_day = Window.partitionBy(user).orderBy("_day")
    days = days.withColumn(
        "_continues",
        F.coalesce((F.col("_first") - F.lag("_last").over(by_day)) < micros,
                   F.lit(False)))
    # Resolved start of each hour's last session: its own local start unless
    # the whole hour is one session continuing from an earlier hour.
    days = days.withColumn(
        "_anchor",
        F.when((F.col("_last_local") != F.col("_first"))
               | ~F.col("_continues"), F.col("_last_local")))
    days = days.withColumn(
        "_resolved", F.last("_anchor", ignorenulls=True).over(
            by_day.rowsBetween(Window.unboundedPreceding,
                               Window.currentRow)))
    days = days.withColumn("_carry", F.lag("_resolved").over(by_day))

    joined = rows.join(days.select(user, "_day", "_first", "_continues",
                                   "_carry"), [user, "_day"])
    start = F.when(F.col("_continues") & (F.col("_local") == F.col("_first")),
                   F.col("_carry")).otherwise(F.col("_local"))
    return (joined.withColumn("session_start", F.timestamp_micros(start))
            .drop("_day", "_t", "_new", "_local", "_first", "_continues",
                  "_carry"))


def sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per user session: start, end, events and purchases."""
    tagged = sessionize(events, gap_seconds)
    return (tagged.groupBy("user_id", "session_start")
            .agg(F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == "purchase")
                 .alias("purchases"))
            .select("user_id", "session_start", "session_end", "events",
                    "purchases"))
