import os

import pytest


@pytest.fixture(scope="session")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture
def table(spark, scratch):
    """Store rows as Parquet in several files and read them back."""
    made = []

    def write(rows, schema, files=3):
        made.append(f"{scratch}/t{len(made)}")
        (spark.createDataFrame(rows, schema).repartition(files)
         .write.parquet(made[-1]))
        return spark.read.parquet(made[-1])

    return write
