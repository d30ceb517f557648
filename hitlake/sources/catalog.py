"""Where tables live, and where a job keeps its own output and checkpoints.

A catalog root is a folder holding one Parquet table per name, as
``<root>/<name>.parquet``; a table may be a single file or a folder of files.
Jobs that write (lake appends, stream checkpoints, report snapshots) put their
output under the session's checkpoint folder (``spark.checkpoint.dir``), which
on a cluster is shared storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader


def table_path(root: str, name: str) -> str:
    """The path of table ``name`` under catalog ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of catalog ``root`` in batch."""
    return spark.read.parquet(table_path(root, name))


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, asked of the Hadoop file system that serves it.

    A path that does not exist counts as a folder, so streaming it fails
    with Spark's own message about the missing path.
    """
    hpath, fs = hadoop_path(spark, path)
    return not fs.exists(hpath) or bool(fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the Hadoop file system that serves it."""
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly in ``path``, by name; none if it does not exist."""
    hpath, fs = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory())


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                **options: str) -> DataFrame:
    """Stream the files of a table from its first file on.

    A file stream needs a folder. A table stored as one file is streamed from
    its parent folder with a file-name filter.
    """
    reader: DataStreamReader = spark.readStream.format(fmt).schema(schema).options(**options)
    if is_directory(spark, path):
        return reader.load(path)
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", leaf).load(parent or "/")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a narrow batch scan over the session's cores.

    A table stored as a few large row groups is read by a few tasks, and a
    costly per-row step after it (JSON parsing, typing) would then run on a
    few cores. A scan of at least as many partitions as there are cores, the
    normal case for a large table, is left alone and costs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def scratch_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{scratch_root(spark)}/hitlake/{job}-{uuid.uuid4().hex[:12]}"
