"""Customer, account and delivery measures on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from eventmart.plans import customers

EVENTS = ("event_id string, event_time timestamp, event_type string, "
          "user_id bigint, amount decimal(18,2)")


def _day(month, day, hour=0):
    return dt.datetime(2023, month, day, hour)


def _silver(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", *row) for i, row in enumerate(rows)], EVENTS)


def test_weekly_retention(spark):
    # 2023-05-01 is a Monday.
    df = _silver(spark, [
        (_day(5, 1), "view", 1, None), (_day(5, 7, 23), None, 2, None),
        (_day(5, 8), "view", 1, None), (_day(5, 22), "view", 1, None),
        (_day(5, 9), "view", 3, None), (_day(5, 9), "view", None, None)])
    got = {(r["cohort_week"].day, r["weeks_later"]):
           (r["cohort_users"], r["active_users"], r["retention"])
           for r in customers.weekly_retention(df).collect()}
    assert got == {(1, 0): (2, 2, 1.0), (1, 1): (2, 1, 0.5),
                   (1, 3): (2, 1, 0.5), (8, 0): (1, 1, 1.0)}
    assert customers.weekly_retention(df.limit(0)).count() == 0


def test_churn_fills_months_without_subscribers(spark):
    kind = "subscription"
    df = _silver(spark, [
        (_day(1, 31), kind, 1, None), (_day(2, 1), kind, 1, None),
        (_day(2, 2), kind, 2, None), (_day(5, 1), kind, 1, None),
        (_day(3, 1), "Subscription", 1, None), (_day(6, 1), kind, None, None)])
    got = [tuple(r)[1:] for r in
           customers.subscriber_churn_monthly(df).orderBy("month").collect()]
    assert got == [(1, 1, 0, 0, 0), (2, 1, 1, 0, 0), (0, 0, 0, 0, 2),
                   (0, 0, 0, 0, 0), (1, 0, 0, 1, 0)]
    assert customers.subscriber_churn_monthly(df.limit(0)).count() == 0


def test_funnel_needs_the_cart_first(spark):
    device = "struct<os:string,app_version:string,locale:string>"
    df = spark.createDataFrame([
        ("a", _day(1, 1, 1), "purchase", "early", ("mac", "1", "de")),
        ("b", _day(1, 1, 2), "add_to_cart", "early", None),
        ("c", _day(1, 1, 3), "purchase", "same", None),
        ("d", _day(1, 1, 3), "add_to_cart", "same", ("win", "1", "fr")),
        ("e", _day(1, 1, 4), None, "idle", (None, "2", None))],
        "event_id string, event_time timestamp, event_type string, "
        f"session_id string, device {device}")
    got = {r["session_id"]: tuple(r)[2:]
           for r in customers.session_funnel(df).collect()}
    assert got == {"early": ("mac", "de", True, False),
                   "same": (None, None, True, True),
                   "idle": (None, None, False, False)}
