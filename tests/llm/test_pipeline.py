"""The stages in order, on the smallest stored tables and on odd rows."""

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_stages_take_empty_and_odd_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame(
        [(None, None, None, None, None), (1, "", "en", None, 0),
         (1, "", "en", None, 0)], docs.schema)
    for table in (odd, odd.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, table, folder)
            if name != "packing":
                assert found.columns == docs.columns
            assert found.count() <= table.count()
