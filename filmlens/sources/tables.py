"""Reading the export tables and locating the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CATALOG = "film_catalog"
RATINGS = "film_ratings"
SCORES = "film_scores"
BOX_OFFICE = "box_office"
REQUESTS = "view_requests"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``.  Column pruning and filters
    reach the Parquet scan through Catalyst; a missing table raises."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: ``spark.checkpoint.dir``.

    On a cluster it must be set (every executor has to see it).  Only a local
    session without one gets a fresh folder of its own, which is then also
    registered as the checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="filmlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared working folder."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(spark: SparkSession, df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared working folder
    and continue from that copy, for a result that several later plans read.
    The copy survives the loss of any executor, and its file sizes let the
    planner pick broadcast joins.  It is removed when the application ends."""
    return WorkTables(spark, label).write(df)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that ``path`` names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, the same from any working directory."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path if "://" in path else os.path.abspath(path))
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString()


class WorkTables:
    """Intermediate Parquet tables of one job, in a new folder of its own under
    the shared working folder, so that they outlive any executor.  The folder
    goes when the application ends, or at the end of a ``with`` block."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = fresh_dir(spark, label)
        self.written = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and continue from the copy."""
        path = f"{self.folder}/{self.written:03d}"
        df.write.parquet(path)
        if not self.written:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
        self.written += 1
        copy = self.spark.read.schema(df.schema).parquet(path)
        copy.work_path = path
        return copy

    def drop(self, *copies: DataFrame) -> None:
        """Remove copies that no later step reads."""
        for copy in copies:
            self._delete(copy.work_path)

    def _delete(self, path: str) -> None:
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        found.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(found, True)

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *error: object) -> None:
        self._delete(self.folder)
