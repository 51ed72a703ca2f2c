"""File scans over a small raw folder written by the test.

The records below are made up for the test: a truncated JSON line, a
header that gains a column, a quoted cell with a comma and a doubled quote.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventmart.functions import values
from eventmart.sources import raw
from eventmart.sources.tables import with_file_manifest


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    base = tmp_path_factory.mktemp("raw")
    a = base / "raw/events/source=api/2024/01/01"
    b = base / "raw/events/source=sftp/2024/02/03"
    a.mkdir(parents=True)
    b.mkdir(parents=True)
    (a / "ev-1-aa.json").write_text(
        '{"event_id": "e1", "event_time": "2024-01-01T10:00:00Z", '
        '"user_id": 12, "amount": 12.50, "tags": []}\n'
        '\n'
        '{"event_id": "e2", "event_ti\n'
        '{"event_id": "e1", "event_time": "2024-01-01T11:00:00Z", '
        '"user_id": "12", "amount": "13.00", "channel": "web"}\n',
        encoding="utf-8")
    (b / "ev-2-bb.csv").write_text(
        'event_id,event_time,event_type,user_id,amount\n'
        'e3,2024-01-02 10:00:00," purchase, x",7,1.5\n'
        ',2024-01-02,"say ""hi""",,\n', encoding="utf-8")
    (b / "ev-3-cc.csv").write_text(
        'event_id,event_time,event_type,user_id,amount,currency\n'
        'e4,2024-02-03,view,8,,eur\n', encoding="utf-8")
    table = pa.table({"event_id": ["p1", "p1"],
                      "event_time": ["2024-01-05", "2024-01-06"],
                      "user_id": pa.array([1, 1], pa.int64())})
    pq.write_table(table, str(a / "ev-4-dd.parquet"))
    return str(base)


def test_json_scan_keeps_text_and_flags_corrupt(spark, root):
    df = raw.read_json_files(spark, root, schema=None)
    rows = df.orderBy("_corrupt_record", "event_time").collect()
    assert len(rows) == 3
    assert rows[0]["amount"] == "12.50" and rows[0]["user_id"] == "12"
    assert rows[1]["amount"] == "13.00" and rows[1]["channel"] == "web"
    assert rows[2]["_corrupt_record"] == '{"event_id": "e2", "event_ti'
    assert rows[2]["event_id"] is None
    assert {r["_source_file"] for r in rows} == {
        "raw/events/source=api/2024/01/01/ev-1-aa.json"}
    assert "ts" in df.columns


def test_csv_scan_matches_headers_by_name(spark, root):
    rows = {r["event_id"]: r for r in raw.read_csv_files(spark, root).collect()}
    assert rows["e3"]["event_type"] == " purchase, x"
    assert rows["e3"]["currency"] is None
    assert rows[None]["event_type"] == 'say "hi"'
    assert rows[None]["amount"] is None
    assert rows["e4"]["currency"] == "eur" and rows["e4"]["amount"] is None


def test_numbered_lines_count_empty_lines(spark, root):
    got = {(r["line_no"], r["line"][:12]) for r in
           raw.numbered_lines(spark, root, "json").collect()}
    assert (1, "") in got and (3, '{"event_id":') in got


def test_raw_records_positions_and_types(spark, root):
    recs = raw.parse_records(raw.raw_records(spark, root))
    rows = {(os.path.basename(r["_source_file"]), r["_source_pos"]): r
            for r in recs.collect()}
    assert len(rows) == 8
    later = rows[("ev-1-aa.json", 3)]
    assert later["user_id"] == 12 and str(later["amount"]) == "13.00"
    corrupt = rows[("ev-1-aa.json", 2)]
    assert corrupt["_corrupt_record"] is not None
    assert rows[("ev-4-dd.parquet", 1)]["event_time_text"] == \
        "2024-01-06"
    assert sorted(r["_source_pos"] for r in recs.collect()
                  if r["_source_file"].endswith(".csv")) == [1, 1, 2]


def test_corrupt_only_queries_run(spark, root):
    df = raw.read_json_files(spark, root)
    assert df.where(F.col("_corrupt_record").isNotNull()).count() == 1


def _land(folder, name, text):
    path = f"{folder}/raw/events/source=api/2024/01/01"
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/{name}", "w", newline="") as out:
        out.write(text)


def test_wide_csv_keeps_every_column(spark, scratch):
    names = [f"c{i}" for i in range(70)] + ["event_id"]
    _land(scratch, "a.csv", ",".join(names) + "\n"
          + ",".join(["x"] * 70 + ["evt_1"]) + "\n")
    row = raw.read_csv_files(spark, scratch).first()
    assert row["event_id"] == "evt_1" and row["c69"] == "x"


def test_only_lines_of_one_json_object_are_read(spark, scratch):
    bad = ['{"event_id":"a"} rest', '{"event_id":"b"}{"event_id":"c"}',
           '[{"event_id":"d"}]', '{"event_id":"e"', '"text"']
    _land(scratch, "a.json", "\n".join([*bad, '{"event_id":"ok"}', ""]))
    rows = raw.raw_records(spark, scratch, formats=("json",)).collect()
    assert sorted(r._corrupt_record for r in rows
                  if r.event_id is None) == sorted(bad)
    assert [r.event_id for r in rows if r.event_id] == ["ok"]


def test_json_scan_is_strict_and_keeps_numbers_as_written(spark, scratch):
    bad = ['{"event_id":"a","odd":1} rest', '{"event_id":"b"}{"event_id":"c"}',
           '[1]', "7", '{"event_id":"e"', " "]
    good = [r'{"event_id":"1","amount":12.50,"props":"x \" 3.0, -4","n":1e5}',
            '{"event_id":"2","amount":"07.10","device":{"os":-1.0,"v":2.00},'
            '"tags":[1.10,"b"],"two words":true}',
            '{"event_id":"3","amount":null,"n":null,"tags":[],"void":null}',
            '{"event_id":"4","n":"' + "9" * 50_000 + '","amount":-0.0}']
    _land(scratch, "a.json", "\n".join([*bad, *good, "", ""]))
    df = raw.read_json_files(spark, scratch, schema=None)
    assert "odd" not in df.columns
    rows = {r.event_id or r._corrupt_record: r for r in df.collect()}
    assert len(rows) == len(bad) + len(good)
    for line in bad:
        kept = rows[line].asDict()
        assert kept.pop("_corrupt_record") == line and kept.pop("_source_file")
        assert set(kept.values()) == {None}
    assert [rows[i].amount for i in "1234"] == ["12.50", "07.10", None, "-0.0"]
    assert rows["1"].props == 'x " 3.0, -4' and rows["1"].n == "1e5"
    assert (rows["2"].device.os, rows["2"].device.v) == ("-1.0", "2.00")
    assert rows["2"].tags == ["1.10", "b"] and rows["2"]["two words"] == "true"
    assert rows["3"].tags == [] and rows["3"].void is None
    assert len(rows["4"].n) == 50_000


def test_json_scan_of_no_objects_has_the_known_columns(spark, scratch):
    _land(scratch, "a.json", "rest\n")
    row = raw.read_json_files(spark, scratch, schema=None).first()
    assert row.event_id is None and row._corrupt_record == "rest"


def test_whole_numbers_and_exact_times(spark):
    df = spark.createDataFrame(
        [("12.0", "2024-01-01\n"), ("12.5", "2024-01-01"), ("x", None)],
        "n string, t string")
    rows = df.select(values.to_bigint(F.col("n")).alias("n"),
                     values.parse_event_time(F.col("t")).isNull().alias("t"))
    assert [tuple(r) for r in rows.collect()] == [
        (12, True), (None, False), (None, True)]


def test_typed_columns_are_not_converted_through_text(spark, capsys):
    rows = spark.createDataFrame(
        [(2**53 + 1, "12.0", "a", 0)],
        "user_id long, amount string, _source_file string, _source_pos long")
    columns = raw.event_columns(rows)
    columns.explain()
    plan = capsys.readouterr().out
    assert "decimal(38,10)" not in plan and "decimal(18,2)" in plan
    row = columns.first()
    assert (row.user_id, str(row.amount)) == (2**53 + 1, "12.00")


def test_scans_neither_shuffle_nor_sort_text(spark, root, capsys):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    # As if the folder held too many files for a broadcast by size.
    spark.conf.set(setting, "-1")
    try:
        records = raw.raw_records(spark, root)
        with_file_manifest(records, spark.createDataFrame(
            [("ev-9-zz.csv", None)], "path string, delivered_at timestamp")
        ).explain()
    finally:
        spark.conf.set(setting, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
