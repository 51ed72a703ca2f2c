"""Operators on small hand-built rows, including the odd cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventmart.functions.values import parse_event_time, percent, to_money
from eventmart.operators.dedup import keep_latest
from eventmart.operators.validate import (
    quality_record,
    quarantine_invalid,
    validate_not_null,
)


def test_event_time_parsing(spark):
    cases = {
        "2024-01-01T10:00:00Z": dt.datetime(2024, 1, 1, 10),
        "2024-01-01T10:00:00.123+00:00": dt.datetime(2024, 1, 1, 10, 0, 0,
                                                     123000),
        "2024-01-01 23:30:00": dt.datetime(2024, 1, 1, 23, 30),
        "2025-01-01T23:30:00-05:00": dt.datetime(2025, 1, 2, 4, 30),
        "2024-01-01": dt.datetime(2024, 1, 1),
        "2024-01-01T10:00": dt.datetime(2024, 1, 1, 10),
        "2024-02-30T10:00:00Z": None,
        "31/01/2024 10:00": None,
        "1735725600": None,
        "": None,
        "nope": None,
        "N/A": None,
        " 2024-01-01": None,
        "2024-01-01T24:00:00Z": None,
        "2024-01-01T10:00:00.1234567Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in
           df.select("t", parse_event_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_money_rounds_half_up_and_rejects_text(spark):
    df = spark.createDataFrame(
        [("1.005",), ("-1.005",), ("8.0",), ("1e10",), ("abc",), ("1e30",)],
        "a string")
    got = [r[0] for r in df.select(to_money(F.col("a"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("8.00"),
                   Decimal("10000000000.00"), None, None]


def test_validation_rate(spark):
    # 5 of 7 is 71.428..., 1 of 1,600 is 0.0625; an empty input gives 0.
    got = spark.range(1).select(
        percent(F.lit(5), F.lit(7)).alias("sevenths"),
        percent(F.lit(1), F.lit(1600)).alias("small"),
        percent(F.lit(0), F.lit(0)).alias("none")).first()
    assert tuple(got) == (71.43, 0.06, 0.0)


def test_required_columns(spark):
    df = spark.createDataFrame(
        [("", "noon", 1), ("blue", "dusk", 2), (None, None, 3),
         (None, "dawn", 4), ("red", None, 5)],
        "event_id string, event_time string, n int")
    valid, seen = validate_not_null(df, ["event_id", "event_time"])
    assert sorted(r["n"] for r in valid.collect()) == [1, 2]
    assert seen.get["rejected"] == 3
    bad = {r["n"]: r["failed_columns"]
           for r in quarantine_invalid(df, ["event_id", "event_time"]).collect()}
    assert bad == {3: ["event_id", "event_time"], 4: ["event_id"],
                   5: ["event_time"]}
    everything, seen = validate_not_null(df, [])
    assert len(everything.collect()) == 5 and seen.get["rejected"] == 0
    rec = quality_record(df).first()
    assert (rec["total"], rec["invalid"], rec["pct_valid"]) == (5, 3, 40.0)


def test_keep_latest(spark):
    df = spark.createDataFrame(
        [("oak", "new", dt.datetime(2023, 6, 4)),
         ("oak", "old", dt.datetime(2023, 6, 2)),
         ("oak", "undated", None),
         ("elm", "undated", None),
         (None, "new", dt.datetime(2023, 6, 3)),
         (None, "undated", None)],
        "tree string, state string, seen_at timestamp")
    got = {r["tree"]: r["state"] for r in
           keep_latest(df, ["tree"], ["seen_at"]).collect()}
    assert got == {"oak": "new", "elm": "undated", None: "new"}


def test_keep_latest_is_partitioning_independent(spark):
    rows = [("k", i % 3, i) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    picks = {keep_latest(df.repartition(n), ["k"], ["o"]).first()["v"]
             for n in (1, 3, 7)}
    assert picks == {59}
