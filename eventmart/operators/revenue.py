"""Finance measures over the daily summary and over Silver events.

The mart's windows partition by revenue type (and month); after the daily
roll-up there is one row per day and type, so each window partition holds a
bounded calendar of rows however large the event volume grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventmart.functions.schema import REVENUE_TYPES, SALES_TYPES

MART_COLUMNS = ["event_date", "event_type", "total_revenue", "paying_users",
                "transaction_count", "revenue_per_user", "revenue_7d",
                "revenue_mtd"]


def staging(gold: DataFrame, start_date: str = "2024-01-01") -> DataFrame:
    """Gold rows from ``start_date`` on, with the load clock renamed."""
    return (gold.where(F.col("event_date") >= F.lit(start_date).cast("date"))
            .select("event_date", "event_type", "event_count", "unique_users",
                    "total_amount", "avg_amount", "last_event_at",
                    F.col("_gold_aggregated_at").alias("dbt_loaded_at")))


def revenue_rows(df: DataFrame, type_col: str = "event_type") -> DataFrame:
    """Rows whose type is exactly one of the revenue types."""
    return df.where(F.col(type_col).isin(*REVENUE_TYPES))


def daily_revenue(staged: DataFrame) -> DataFrame:
    """Revenue, paying users and transactions per day and revenue type.

    Sums the staged Gold rows as they are (repeated rows are summed too);
    paying users add up distinct counts only at Gold's own grain.
    """
    return (revenue_rows(staged)
            .groupBy("event_date", "event_type")
            .agg(F.sum("total_amount").cast("decimal(38,2)")
                 .alias("total_revenue"),
                 F.sum("unique_users").cast("bigint").alias("paying_users"),
                 F.sum("event_count").cast("bigint")
                 .alias("transaction_count")))


def per_user(revenue: str = "total_revenue",
             users: str = "paying_users"):
    """True division in double, null when there are no users."""
    return F.try_divide(F.col(revenue).cast("double"),
                        F.nullif(F.col(users), F.lit(0)).cast("double"))


def _by_type():
    return Window.partitionBy("event_type").orderBy("event_date")


def rolling_7_rows() -> F.Column:
    """Sum over this row and the six preceding rows of the same type."""
    return F.sum("total_revenue").over(_by_type().rowsBetween(-6, 0))


def month_to_date() -> F.Column:
    """Running sum within the type's calendar month."""
    w = (Window.partitionBy("event_type", F.trunc("event_date", "month"))
         .orderBy("event_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum("total_revenue").over(w)


def rolling_7_days() -> F.Column:
    """Sum over the type's rows dated from six days before to this day."""
    w = (Window.partitionBy("event_type")
         .orderBy(F.unix_date("event_date")).rangeBetween(-6, 0))
    return F.sum("total_revenue").over(w)


def fct_daily_revenue(staged: DataFrame) -> DataFrame:
    """The finance mart: daily revenue with per-user, 7-row and MTD sums."""
    daily = daily_revenue(staged)
    return (daily
            .withColumn("revenue_per_user", per_user())
            .withColumn("revenue_7d", rolling_7_rows().cast("decimal(38,2)"))
            .withColumn("revenue_mtd", month_to_date().cast("decimal(38,2)"))
            .select(*MART_COLUMNS))


def monthly_revenue(silver: DataFrame) -> DataFrame:
    """Per month and revenue type, counting paying users distinct over the
    month (never summed from daily distinct counts)."""
    return (revenue_rows(silver)
            .groupBy(F.trunc(F.to_date("event_time"), "month").alias("month"),
                     "event_type")
            .agg(F.sum("amount").cast("decimal(38,2)").alias("total_revenue"),
                 F.count(F.lit(1)).alias("transaction_count"),
                 F.count_distinct("user_id").alias("paying_users")))


def currency_revenue_daily(silver: DataFrame) -> DataFrame:
    """Daily revenue per revenue type and currency, never converted.  Codes
    are put in upper case, and a missing one is 'UNKNOWN'."""
    return (revenue_rows(silver)
            .groupBy(F.to_date("event_time").alias("event_date"), "event_type",
                     F.coalesce(F.upper("currency"), F.lit("UNKNOWN"))
                     .alias("currency"))
            .agg(F.sum("amount").cast("decimal(38,2)").alias("total_revenue"),
                 F.count("*").alias("transaction_count"),
                 F.count_distinct("user_id").alias("paying_users")))


def net_revenue_daily(silver: DataFrame) -> DataFrame:
    """Gross sales, refunds and net per UTC day with any revenue row."""
    zero = F.lit(0).cast("decimal(38,2)")
    amount = F.col("amount")
    is_sale = F.col("event_type").isin(*SALES_TYPES)
    is_refund = F.col("event_type") == "refund"
    out = (revenue_rows(silver)
           .groupBy(F.to_date("event_time").alias("event_date"))
           .agg(F.coalesce(F.sum(F.when(is_sale, amount)), zero)
                .cast("decimal(38,2)").alias("gross"),
                F.coalesce(F.sum(F.when(is_refund, amount)), zero)
                .cast("decimal(38,2)").alias("refunds")))
    return out.withColumn("net", (F.col("gross") + F.col("refunds"))
                          .cast("decimal(38,2)"))


def user_daily_activity(silver: DataFrame) -> DataFrame:
    """Per user and UTC day: events, purchases, money over revenue types
    (null when none) and distinct event types.  The group key includes the
    day, so even the busiest account splits into one group per day, and
    partial aggregation collapses it before the shuffle."""
    is_revenue = F.col("event_type").isin(*REVENUE_TYPES)
    return (silver.where(F.col("user_id").isNotNull())
            .groupBy("user_id", F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == "purchase")
                 .alias("purchases"),
                 F.sum(F.when(is_revenue, F.col("amount")))
                 .cast("decimal(38,2)").alias("amount_total"),
                 F.count_distinct("event_type").alias("distinct_types")))


def top_users_by_revenue(silver: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the highest net revenue (refunds signed), ties
    broken by user id.  The top-k is taken per partition and merged
    (``TakeOrderedAndProject``), so no task ever sees all users."""
    from pyspark.sql.window import Window
    per_user = (revenue_rows(silver).where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.sum("amount").cast("decimal(38,2)")
                     .alias("net_revenue"),
                     F.count(F.lit(1)).alias("transactions"))
                .where(F.col("net_revenue").isNotNull()))
    top = per_user.orderBy(F.desc("net_revenue"), F.asc("user_id")).limit(n)
    rank = F.row_number().over(
        Window.orderBy(F.desc("net_revenue"), F.asc("user_id")))
    return top.select("user_id", rank.cast("int").alias("rank"),
                      "net_revenue", "transactions")


def revenue_7d_calendar(mart: DataFrame) -> DataFrame:
    """Seven-calendar-day rolling revenue beside the mart's 7-row sum."""
    return mart.select("event_date", "event_type",
                       rolling_7_days().cast("decimal(38,2)")
                       .alias("revenue_7d_days"),
                       F.col("revenue_7d").alias("revenue_7d_rows"))
