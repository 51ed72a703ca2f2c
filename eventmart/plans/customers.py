"""How customers come back, subscribe and convert, from Silver events.

Each measure first reduces the events to one row per user and period (or per
session) with partial aggregation, so an account that sends a third of all
events is small before its rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventmart.operators.dedup import keep_latest
from eventmart.plans.silver import DELIVERY_ORDER
from eventmart.sources.tables import with_file_manifest


def weekly_retention(silver: DataFrame) -> DataFrame:
    """For each week's new users, the share active in every later week.

    Weeks start on Monday.  A week in which nobody of the cohort was active
    has no row.
    """
    week = F.to_date(F.date_trunc("week", "event_time"))
    active = (silver.where(F.col("user_id").isNotNull())
              .select("user_id", week.alias("week")).distinct())
    first = F.min("week").over(Window.partitionBy("user_id"))
    per_week = (active.withColumn("cohort_week", first)
                .groupBy("cohort_week",
                         F.floor(F.datediff("week", "cohort_week") / 7)
                         .cast("int").alias("weeks_later"))
                .agg(F.count("*").alias("active_users")))
    # Everybody is active in their first week.
    size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (per_week.withColumn("cohort_users", size)
            .select("cohort_week", "weeks_later", "cohort_users",
                    "active_users",
                    (F.col("active_users") / F.col("cohort_users"))
                    .alias("retention")))


def subscriber_churn_monthly(silver: DataFrame) -> DataFrame:
    """New, retained, returned and lost subscribers of each calendar month.

    A user subscribes in a month that holds a subscription event of theirs.
    Months between the first and the last one without any have a row too.
    """
    months = (silver.where((F.col("event_type") == "subscription")
                           & F.col("user_id").isNotNull())
              .select("user_id", F.to_date(F.date_trunc("month", "event_time"))
                      .alias("month")).distinct())
    by_user = Window.partitionBy("user_id").orderBy("month")
    before = F.lag("month").over(by_user)
    after = F.lead("month").over(by_user)
    counted = (
        months.withColumn("new", before.isNull())
        .withColumn("stayed", F.coalesce(
            before == F.add_months("month", -1), F.lit(False)))
        .withColumn("leaves", F.coalesce(
            after != F.add_months("month", 1), F.lit(True)))
        .groupBy("month")
        .agg(F.count("*").alias("subscribers"),
             F.count_if("new").alias("new_subscribers"),
             F.count_if("stayed").alias("retained"),
             F.count_if(~F.col("new") & ~F.col("stayed")).alias("returned"),
             F.count_if("leaves").alias("leaving")))
    calendar = counted.agg(F.explode(F.sequence(
        F.min("month"), F.max("month"), F.expr("interval 1 month")))
        .alias("month"))
    lost = counted.select(F.add_months("month", 1).alias("month"),
                          F.col("leaving").alias("lost"))
    return (calendar.join(counted.drop("leaving"), "month", "left")
            .join(lost, "month", "left").na.fill(0))


def with_sessions(silver: DataFrame, bronze: DataFrame,
                  manifest: DataFrame) -> DataFrame:
    """Silver events with the session and device of their latest Bronze row
    that names a session; events without such a row are left out."""
    named = with_file_manifest(
        bronze.where(F.col("session_id").isNotNull()
                     & F.col("event_id").isNotNull())
        .select("event_id", "session_id", "device", "_ingested_at",
                "_source_file", "_source_pos"),
        manifest.withColumnRenamed("delivered_at", "_delivered_at"),
        ("_delivered_at",))
    latest = keep_latest(named, ["event_id"], list(DELIVERY_ORDER))
    return (silver.select("event_id", "event_time", "event_type")
            .join(latest.select("event_id", "session_id", "device"),
                  "event_id"))


def session_funnel(events: DataFrame) -> DataFrame:
    """Whether each session reached the cart and then a purchase.

    Device fields are those of the session's earliest event, the smallest
    event id deciding between equal times.  A purchase counts from the first
    ``add_to_cart`` on.
    """
    def time_of(kind: str):
        return F.when(F.col("event_type") == kind, F.col("event_time"))

    return (events.groupBy("session_id")
            .agg(F.min("event_time").alias("started_at"),
                 F.min_by(F.struct("device.os", "device.locale"),
                          F.struct("event_time", "event_id")).alias("first"),
                 F.min(time_of("add_to_cart")).alias("cart_at"),
                 F.max(time_of("purchase")).alias("bought_at"))
            .select("session_id", "started_at", "first.os", "first.locale",
                    F.col("cart_at").isNotNull().alias("added_to_cart"),
                    F.coalesce(F.col("bought_at") >= F.col("cart_at"),
                               F.lit(False)).alias("purchased")))


def user_profiles(silver: DataFrame) -> DataFrame:
    """One row per user: events, first and last times, and net revenue."""
    is_revenue = F.col("event_type").isin("purchase", "subscription", "refund")
    return (silver.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count("*").alias("events"),
                 F.min("event_time").alias("first_event_at"),
                 F.max("event_time").alias("last_event_at"),
                 F.max(F.when(F.col("event_type") == "purchase",
                              F.col("event_time"))).alias("last_purchase_at"),
                 F.sum(F.when(is_revenue, F.col("amount")))
                 .cast("decimal(38,2)").alias("revenue")))
