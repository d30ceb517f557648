"""The lake table: batch snapshots, tailing streams, checkpointed appends."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitlake.schema import LAKE_SCHEMA
from hitlake.sources.catalog import file_stream, hadoop_path, path_exists, subfolders

FILE_FORMATS = {"parquet", "orc", "json", "csv", "avro"}


def read_lake(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
              **options: str) -> DataFrame:
    """Read the lake table at ``path``.

    In batch, a snapshot of its current rows. As a stream, its current rows and
    then every append. File formats are read with the lake schema; a table
    format such as ``delta`` brings its own.
    """
    if not streaming:
        return spark.read.format(fmt).options(**options).load(path)
    if fmt in FILE_FORMATS:
        return file_stream(spark, path, LAKE_SCHEMA, fmt, **options)
    return spark.readStream.format(fmt).options(**options).load(path)


def _stage_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint across restarts."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def _publish(spark: SparkSession, staged: str, path: str) -> None:
    """Move the data files of a complete staging folder into the lake; those already moved are gone from it."""
    source, fs = hadoop_path(spark, staged)
    root = fs.getFileStatus(source).getPath().toString().rstrip("/") + "/"
    files, found = [], fs.listFiles(source, True)
    while found.hasNext():
        files.append(found.next().getPath())
    for file in files:
        inner = file.toString()[len(root):]
        if inner.rpartition("/")[2][0] in "_.":
            continue
        target, _ = hadoop_path(spark, f"{path.rstrip('/')}/{inner}")
        fs.mkdirs(target.getParent())
        if not fs.rename(file, target):
            raise RuntimeError(f"could not move {file.toString()} to {target.toString()}")


def append_lake(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), trigger: dict | None = None,
                query_name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Append each micro-batch of ``stream`` to the lake at ``path``, beside any other writers.

    A micro-batch is first written to a folder of its own under
    ``<path>/_staging``, which readers pass over, and its files are then moved
    into the lake. The folder is named after the stream and the batch, so a
    batch that is repeated after a stop moves what is left of it and writes no
    row twice. Batch appends and other streams may write to the same lake.

    With the ``output_mode`` ``update``, a running aggregate appends the groups that
    a micro-batch changed.

    A table format such as ``delta`` brings its own log and sink. A lake that
    was written by Spark's streaming file sink hides other writers' files and
    is refused.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if fmt not in FILE_FORMATS:
        writer = writer.format(fmt)
        return (writer.partitionBy(*partition_by) if partition_by else writer).start(path)
    if path_exists(spark, f"{path.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{path} has the log of a streaming file sink; copy its rows to a new lake first")

    def write(batch: DataFrame, batch_id: int) -> None:
        staging = f"{path.rstrip('/')}/_staging/{_stage_id(spark, checkpoint)}-{batch_id}"
        complete = [d for d in subfolders(spark, staging) if path_exists(spark, f"{d}/_SUCCESS")]
        if not complete:
            complete = [f"{staging}/{uuid.uuid4().hex}"]
            batch.write.format(fmt).partitionBy(*partition_by).save(complete[0])
        _publish(spark, complete[0], path)

    return writer.foreachBatch(write).start()
