"""Finance queries over a stored Gold daily summary.

Each function takes the folder that holds the warehouse tables (one Parquet
dataset per table name) and reads the Gold summary from it; the table name
is a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.schema import GOLD_COLUMNS
from eventmart.operators import revenue
from eventmart.plans import marts
from eventmart.session import new_work_dir, use_utc

GOLD_TABLE = "summary_snapshot"
START_DATE = "2024-01-01"


def warehouse_table(spark: SparkSession, tables_dir: str,
                    name: str) -> DataFrame:
    """Table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _staged(spark: SparkSession, tables_dir: str, start_date: str,
            gold_table: str) -> DataFrame:
    use_utc(spark)
    gold = warehouse_table(spark, tables_dir, gold_table).select(*GOLD_COLUMNS)
    return marts.stg_events(spark, gold, start_date)


def stg_events(spark: SparkSession, tables_dir: str,
               start_date: str = START_DATE,
               gold_table: str = GOLD_TABLE) -> DataFrame:
    """The staging view over Gold (published as ``stg_events``)."""
    return _staged(spark, tables_dir, start_date, gold_table)


def daily_revenue(spark: SparkSession, tables_dir: str,
                  start_date: str = START_DATE,
                  gold_table: str = GOLD_TABLE) -> DataFrame:
    """Revenue, paying users and transactions per day and revenue type."""
    return revenue.daily_revenue(
        _staged(spark, tables_dir, start_date, gold_table))


def revenue_7d(spark: SparkSession, tables_dir: str,
               start_date: str = START_DATE,
               gold_table: str = GOLD_TABLE) -> DataFrame:
    """7-row rolling revenue per revenue type."""
    daily = daily_revenue(spark, tables_dir, start_date, gold_table)
    return daily.select("event_date", "event_type", "total_revenue",
                        revenue.rolling_7_rows().cast("decimal(38,2)")
                        .alias("revenue_7d"))


def revenue_mtd(spark: SparkSession, tables_dir: str,
                start_date: str = START_DATE,
                gold_table: str = GOLD_TABLE) -> DataFrame:
    """Month-to-date revenue per revenue type."""
    daily = daily_revenue(spark, tables_dir, start_date, gold_table)
    return daily.select("event_date", "event_type", "total_revenue",
                        revenue.month_to_date().cast("decimal(38,2)")
                        .alias("revenue_mtd"))


def revenue_per_user(spark: SparkSession, tables_dir: str,
                     start_date: str = START_DATE,
                     gold_table: str = GOLD_TABLE) -> DataFrame:
    """Revenue per paying user per day and revenue type."""
    daily = daily_revenue(spark, tables_dir, start_date, gold_table)
    return daily.select("event_date", "event_type",
                        revenue.per_user().alias("revenue_per_user"))


def fct_daily_revenue(spark: SparkSession, tables_dir: str,
                      start_date: str = START_DATE,
                      gold_table: str = GOLD_TABLE) -> DataFrame:
    """The finance mart, stored sorted by event_date in a new folder under the
    shared one, and read back from there."""
    staged = _staged(spark, tables_dir, start_date, gold_table)
    return marts.build_mart(spark, staged, new_work_dir(spark, "mart"))


# Reference SQL (DuckDB dialect) stating what each query returns, over the
# Gold summary registered as a view named ``summary_snapshot``.  Tests run
# it next to the Spark query and compare the results.

STAGING_SQL = """
SELECT event_date, event_type, event_count, unique_users, total_amount,
       avg_amount, last_event_at, _gold_aggregated_at AS dbt_loaded_at
FROM summary_snapshot
WHERE event_date >= DATE '2024-01-01'
"""

DAILY_REVENUE_SQL = """
SELECT event_date, event_type,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(unique_users) AS BIGINT) AS paying_users,
       CAST(SUM(event_count) AS BIGINT) AS transaction_count
FROM summary_snapshot
WHERE event_date >= DATE '2024-01-01'
  AND event_type IN ('purchase', 'refund', 'subscription')
GROUP BY event_date, event_type
"""

REVENUE_7D_SQL = f"""
SELECT event_date, event_type, total_revenue,
       CAST(SUM(total_revenue) OVER (PARTITION BY event_type ORDER BY event_date
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS revenue_7d
FROM ({DAILY_REVENUE_SQL}) d
"""

REVENUE_MTD_SQL = f"""
SELECT event_date, event_type, total_revenue,
       CAST(SUM(total_revenue) OVER (
            PARTITION BY event_type, date_trunc('month', event_date)
            ORDER BY event_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS revenue_mtd
FROM ({DAILY_REVENUE_SQL}) d
"""

REVENUE_PER_USER_SQL = f"""
SELECT event_date, event_type,
       CAST(total_revenue AS DOUBLE) / NULLIF(paying_users, 0)
         AS revenue_per_user
FROM ({DAILY_REVENUE_SQL}) d
"""

FCT_DAILY_REVENUE_SQL = f"""
SELECT event_date, event_type, total_revenue, paying_users, transaction_count,
       CAST(total_revenue AS DOUBLE) / NULLIF(paying_users, 0)
         AS revenue_per_user,
       CAST(SUM(total_revenue) OVER (PARTITION BY event_type ORDER BY event_date
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS revenue_7d,
       CAST(SUM(total_revenue) OVER (
            PARTITION BY event_type, date_trunc('month', event_date)
            ORDER BY event_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS revenue_mtd
FROM ({DAILY_REVENUE_SQL}) d
"""
