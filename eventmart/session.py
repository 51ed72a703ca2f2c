"""Session settings and the shared work folder used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC so calendar days are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let a task look up many files.  By default each of the first 10,000 has
    a task of its own, which takes longer than reading small files."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(4 * spark.sparkContext.defaultParallelism))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints must live on storage every executor
    can reach.  Only a session on one machine that names no folder gets a
    temporary one.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    active = spark.sparkContext.getCheckpointDir()
    found = active or conf_dir
    if not found and spark.sparkContext.master.startswith("local["):
        spark.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="eventmart-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` as Spark's file listing reports it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)
            if s.isDirectory()]
