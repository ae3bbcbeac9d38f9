"""Where jobs put the folders they write.

Jobs that write tables, text files or streaming checkpoints do so in a fresh
folder below the shared folder named by the session's ``spark.checkpoint.dir``,
so every executor and a restarted driver see the same files. A local session
without that setting gets a folder of its own; a cluster session must set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster shares for checkpoints and job output."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bazaar-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder (created by its writer)."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    The result no longer depends on the plan that produced it, so iterative
    jobs keep a short lineage and a lost executor costs a re-read, not a
    recomputation. Unlike an eager RDD checkpoint, the plan runs only once.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _folder(spark: SparkSession, path: str):
    """A path of any file system that Spark can reach, and that file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run."""
    folder, files = _folder(spark, path)
    files.delete(folder, True)


def finished_parts(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers n of the folders ``path/name=<n>`` whose writer has finished."""
    marks, files = _folder(spark, f"{path}/{name}=*/_SUCCESS")
    return [int(found.getPath().getParent().getName().partition("=")[2]) for found in files.globStatus(marks) or []]


def finished_folders(spark: SparkSession, path: str, table: str) -> list[str]:
    """Names of the folders in ``path`` whose ``table`` has been written to the end."""
    marks, files = _folder(spark, f"{path}/*/{table}/_SUCCESS")
    return [found.getPath().getParent().getParent().getName() for found in files.globStatus(marks) or []]


class Copies:
    """Lineage cuts of an iterative job: each new copy replaces the one before it."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label, self.path = spark, label, None

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df``, delete the copy that it was made from, and read the new one."""
        last, self.path = self.path, fresh_dir(self.spark, self.label)
        df.write.parquet(self.path)
        if last:
            remove_folder(self.spark, last)
        return self.spark.read.parquet(self.path)
