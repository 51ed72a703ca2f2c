"""Finance queries over the stored Gold summary, checked against SQL."""

import pytest

from eventmart.plans import finance
from tests.compare import assert_same

CASES = [
    (finance.stg_events, finance.STAGING_SQL),
    (finance.daily_revenue, finance.DAILY_REVENUE_SQL),
    (finance.revenue_7d, finance.REVENUE_7D_SQL),
    (finance.revenue_mtd, finance.REVENUE_MTD_SQL),
    (finance.revenue_per_user, finance.REVENUE_PER_USER_SQL),
    (finance.fct_daily_revenue, finance.FCT_DAILY_REVENUE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, query, sql):
    tables = f"{data_dir}/{scale}"
    assert_same(query(spark, tables), sql, tables, ["summary_snapshot"])


def test_mtd_last_row_is_month_total(spark, data_dir):
    from pyspark.sql import functions as F
    tables = f"{data_dir}/sf0.01"
    mtd = finance.revenue_mtd(spark, tables)
    month = F.trunc("event_date", "month")
    totals = mtd.groupBy("event_type", month.alias("m")).agg(
        F.sum("total_revenue").alias("total"),
        F.max_by("revenue_mtd", "event_date").alias("last"))
    bad = totals.where(~F.col("total").eqNullSafe(F.col("last"))).count()
    assert bad == 0
