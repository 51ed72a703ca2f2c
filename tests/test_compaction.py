"""Compaction keeps rows, merges small files and then rests."""

from eventmart.plans.compaction import compact


def test_small_files_become_one(spark, scratch):
    path = f"{scratch}/table"
    rows = spark.sql("""select id % 10 as n, 'x' as word,
        case when id % 3 > 0 then date_add(date'2023-01-01', int(id % 3)) end
        as date from range(60)""")
    for _ in range(3):
        rows.coalesce(1).write.mode("append").partitionBy("date").parquet(path)
    single = spark.sql("select 1L as n, 'y' as word, date'2023-02-01' as date")
    single.write.mode("append").partitionBy("date").parquet(path)

    def contents():
        return sorted(map(str, spark.read.parquet(path).collect()))

    def files():
        return set(spark.read.parquet(path).inputFiles())

    old_rows, old_files = contents(), files()
    got = {str(r["date"]): tuple(r)[1:]
           for r in compact(spark, path, f"{scratch}/w1").collect()}
    assert got == {"None": (60, 3, 1), "2023-01-02": (60, 3, 1),
                   "2023-01-03": (60, 3, 1), "2023-02-01": (1, 1, 1)}
    assert contents() == old_rows
    assert len(files() & old_files) == 1
    merged = files()
    again = compact(spark, path, f"{scratch}/w2").collect()
    assert all(r["files_before"] == r["files_after"] for r in again)
    assert files() == merged


def test_large_partitions_keep_several_files(spark, scratch):
    path = f"{scratch}/table"
    rows = spark.sql("select uuid() as word, date'2023-01-01' as date "
                     "from range(0, 20000, 1, 12)")
    rows.write.partitionBy("date").parquet(path)
    row, = compact(spark, path, f"{scratch}/w", file_bytes=200_000).collect()
    assert row["records"] == 20000 and row["files_before"] == 12
    assert 1 <= row["files_after"] < 12
