"""Incremental ingestion laws: reruns add nothing, restarts lose nothing.

The raw files are made up for the test.
"""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from eventmart.plans import bronze


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def _line(i, t="2024-01-01T10:00:00Z"):
    return (f'{{"event_id": "e{i}", "event_time": "{t}", '
            f'"event_type": "view", "user_id": {i}}}')


def _manifest(spark, rows):
    return spark.createDataFrame(
        rows, "path string, delivered_at timestamp").withColumn(
        "file_id", F.monotonically_increasing_id())


def test_incremental_runs_read_each_file_once(spark, scratch):
    raw = f"{scratch}/raw"
    _write(raw, "raw/a/1.json", [_line(1), _line(2)])
    _write(raw, "raw/a/2.json", [_line(3)])
    manifest = _manifest(spark, [
        ("raw/a/1.json", dt.datetime(2024, 1, 1, 1)),
        ("raw/a/2.json", dt.datetime(2024, 1, 1, 5))])
    b, log = f"{scratch}/bronze", f"{scratch}/log"
    assert bronze.run_incremental(spark, raw, manifest, b, log,
                                  "2024-01-01 03:00:00", 1) == 2
    assert bronze.run_incremental(spark, raw, manifest, b, log,
                                  "2024-01-01 03:00:00", 1) == 0
    assert bronze.run_incremental(spark, raw, manifest, b, log,
                                  "2024-01-01 06:00:00", 2) == 1
    rows = spark.read.parquet(b).collect()
    assert sorted(r["event_id"] for r in rows) == ["e1", "e2", "e3"]
    stamps = {r["event_id"]: r["_ingested_at"] for r in rows}
    assert stamps["e3"] == dt.datetime(2024, 1, 1, 6)


def test_schedule_replay_is_idempotent(spark, scratch):
    raw = f"{scratch}/raw"
    _write(raw, "raw/a/1.json", [_line(1)])
    _write(raw, "raw/a/2.json", [_line(2)])
    _write(raw, "raw/a/3.json", [_line(3)])
    manifest = _manifest(spark, [
        ("raw/a/1.json", dt.datetime(2024, 1, 1, 1)),
        ("raw/a/2.json", dt.datetime(2024, 1, 1, 4)),
        ("raw/a/3.json", dt.datetime(2024, 1, 1, 9))])
    runs = spark.createDataFrame([
        (1, "bronze", dt.datetime(2024, 1, 1, 3), "succeeded"),
        (2, "bronze", dt.datetime(2024, 1, 1, 6), "failed"),
        (3, "bronze", dt.datetime(2024, 1, 1, 7), "succeeded")],
        "run_id long, job string, started_at timestamp, status string")
    b, log = f"{scratch}/bronze", f"{scratch}/log"
    first = bronze.replay_bronze_runs(spark, raw, manifest, runs, b, log)
    got = {r["event_id"]: r["_ingested_at"] for r in first.collect()}
    assert got == {"e1": dt.datetime(2024, 1, 1, 3),
                   "e2": dt.datetime(2024, 1, 1, 7)}
    again = bronze.replay_bronze_runs(spark, raw, manifest, runs, b, log)
    assert again.count() == 2


def test_a_run_stopped_before_its_record_repeats_nothing(
        spark, scratch, monkeypatch):
    raw = f"{scratch}/raw"
    _write(raw, "raw/a/1.json", [_line(1), _line(2)])
    manifest = _manifest(spark, [("raw/a/1.json", dt.datetime(2024, 1, 1, 1))])
    b, log = f"{scratch}/bronze", f"{scratch}/log"

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(bronze, "commit_files", stop)
        with pytest.raises(RuntimeError):
            bronze.run_incremental(spark, raw, manifest, b, log,
                                   "2024-01-01 03:00:00", 1)
    assert bronze.run_incremental(spark, raw, manifest, b, log,
                                  "2024-01-01 04:00:00", 2) == 2
    rows = bronze.committed_rows(spark, b, log).collect()
    assert sorted(r["event_id"] for r in rows) == ["e1", "e2"]
    assert {r["_ingested_at"].hour for r in rows} == {4}
