"""Row identity and stored intermediate tables shared by the operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.session import new_work_dir
from eventmart.sinks.tables import stage

#: The columns that identify a stored row: its file and its place in there.
ROW_KEY = ("_row_file", "_row_index")


def stored(df: DataFrame, label: str = "rows") -> DataFrame:
    """``df`` written under the cluster's shared folder and read back, so a
    lost executor costs one re-read and not the work that led here."""
    return stage(df, new_work_dir(df.sparkSession, label))


def _plain_scan(df: DataFrame) -> bool:
    """Whether each row of ``df`` is a row of its own in one stored table."""
    step = df._jdf.queryExecution().analyzed()
    while step.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        step = step.children().head()
    return step.nodeName() == "LogicalRelation"


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with the columns of ``ROW_KEY``, which tell apart even rows that
    are equal in every column and stay the same when a task is run again.

    A table read from Parquet is used as it is, with its columns and filters.
    Anything else is stored first, as a join or explode may have made several
    rows of a stored one.  Rows that have the columns keep them.
    """
    if set(ROW_KEY) <= set(df.columns):
        return df
    if not _plain_scan(df):
        return with_row_key(stored(df))
    try:
        meta = df.metadataColumn("_metadata")
        return df.withColumns({
            ROW_KEY[0]: F.xxhash64(meta["file_path"]),
            ROW_KEY[1]: meta["row_index"],
        })
    except AnalysisException:
        return with_row_key(stored(df))
