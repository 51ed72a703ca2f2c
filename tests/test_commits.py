"""Jobs that stop after any of their writes, and tables that change at once.

All deliveries and accounts are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from eventmart import commits
from eventmart.sinks.tables import replace_partitions, write_partitioned
from eventmart.sources.tables import read_table, table_exists

BRONZE = ("event_id string, event_time timestamp, event_type string, "
          "user_id bigint, amount decimal(18,2), currency string, "
          "_corrupt_record string, _source_file string, "
          "_ingested_at timestamp, date date, _source_pos long")


class Stopped(Exception):
    pass


def stops(monkeypatch):
    """Run a job again and again, stopped after one more write each time."""
    write = DataFrameWriter.parquet

    def run(job):
        allowed = 0
        while True:
            done = []

            def counted(self, *args, **options):
                write(self, *args, **options)
                done.append(1)
                if len(done) > allowed:
                    raise Stopped

            with monkeypatch.context() as patch:
                patch.setattr(DataFrameWriter, "parquet", counted)
                try:
                    job(allowed)
                    return
                except Stopped:
                    allowed += 1
            yield

    return run


def row(event, day, amount, file, user=1, pos=0):
    when = dt.datetime(2024, 1, day, 5)
    return (event, when, "purchase", user, Decimal(amount), None, None, file,
            dt.datetime(2024, 1, 1 if file == "f1" else 5), when.date(), pos)


def seen(table, *columns):
    return sorted(map(tuple, table.select(*columns).collect()))


@pytest.fixture
def manifest(spark):
    return spark.createDataFrame(
        [("f1", dt.datetime(2024, 1, 1)), ("f2", dt.datetime(2024, 1, 4))],
        "path string, delivered_at timestamp")


def test_partitions_and_columns_of_a_committed_table(spark, scratch):
    path = f"{scratch}/t"
    assert not table_exists(spark, path)
    day = [dt.date(2024, 1, d) for d in (1, 2)]
    write_partitioned(spark.createDataFrame(
        [(1, day[0]), (2, day[1]), (3, None)], "a int, d date"), path, ["d"])
    before = set(read_table(spark, path).inputFiles())
    replace_partitions(spark, spark.createDataFrame(
        [(4, "new", day[1])], "a int, b string, d date"), path, "d",
        emptied=[None])
    assert seen(read_table(spark, path), "a", "d", "b") == [
        (1, day[0], None), (4, day[1], "new")]
    assert len(before & set(read_table(spark, path).inputFiles())) == 1
    replace_partitions(spark, spark.createDataFrame([], "a int, d date"), path,
                       "d", emptied=day)
    assert table_exists(spark, path) and read_table(spark, path).count() == 0
    commits.commit(spark.createDataFrame([(9,)], "a int"), path, replace=True)
    assert seen(read_table(spark, path), "a") == [(9,)]
