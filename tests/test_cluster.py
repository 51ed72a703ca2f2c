"""Files clustered along a Hilbert curve."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.operators import cluster


@pytest.mark.parametrize("n_axes,bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_passes_every_cell_in_single_steps(n_axes, bits):
    cells = np.indices((1 << bits,) * n_axes).reshape(n_axes, -1)
    place = cluster.hilbert_index(cells, bits)
    assert sorted(place) == list(range(cells.shape[1]))
    path = cells[:, np.argsort(place)]
    assert (np.abs(np.diff(path)).sum(0) == 1).all()


def test_range_numbers_count_bounds_up_to_the_value(spark):
    bounds = ["b", "ba", "d"]
    rows = spark.createDataFrame(
        [(v,) for v in ("", "a", "b", "b~", "baa", "d", "é", None)], "v string")
    found = rows.select("v", cluster.range_number(F.col("v"), bounds)).collect()
    for value, number in found:
        assert number == sum(b <= (value or "") for b in bounds)


def test_texts_with_a_shared_beginning_share_no_files(spark, scratch):
    url = "https://shop.example/catalogue/item/"
    rows = spark.range(20_000).select(
        F.format_string(url + "%05d", F.pmod(F.xxhash64("id"), F.lit(20_000)))
        .alias("page"),
        F.format_string(url + "%05d", F.pmod(F.hash("id"), F.lit(20_000)))
        .alias("referrer"), "id")
    cluster.clustered_files(rows, ["page", "referrer"], 16).write.parquet(
        f"{scratch}/t")
    table = spark.read.parquet(f"{scratch}/t")
    assert table.exceptAll(rows).isEmpty() and table.count() == 20_000
    files = cluster.file_ranges(table, ["page", "referrer"]).collect()
    assert len(files) == 16
    for column in ("page", "referrer"):
        wanted = url + "07000"
        hit = [f for f in files
               if f[f"{column}_min"] <= wanted <= f[f"{column}_max"]]
        assert 1 <= len(hit) <= 8


def test_odd_values_keep_their_rows(spark):
    rows = spark.createDataFrame(
        [(None, None, 1), (float("nan"), None, 2), (1.5, b"\x00", 3),
         (1.5, b"\x00", 3), (-0.0, b"\xff", 4)], "a double, b binary, c int")
    for table in (rows, rows.limit(0), rows.where("a is null")):
        laid = cluster.clustered_files(table, ["a", "b", "c"], 2)
        assert sorted(map(repr, laid.collect())) == sorted(
            map(repr, table.collect()))
    with pytest.raises(ValueError):
        cluster.clustered_files(rows, ["a", "b", "c"], 2, bits=21)


def test_number_of_files_follows_the_table(spark, scratch):
    spark.range(50_000).repartition(3).write.parquet(f"{scratch}/t")
    table = spark.read.parquet(f"{scratch}/t")
    one, many = (cluster.files_for(table, b) for b in (1 << 30, 50_000))
    assert one == 1 and many > 3
    assert cluster.files_for(table, 25_000) in (2 * many, 2 * many - 1)
