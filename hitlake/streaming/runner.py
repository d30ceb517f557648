"""Starting, awaiting and reading live reports."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitlake.sources.catalog import hadoop_path, path_exists, subfolders
from hitlake.streaming.live import LiveReport

AVAILABLE_NOW = {"availableNow": True}


def print_rows(df: DataFrame) -> None:
    """Print every row under a header, tab-separated, a partition at a time."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("NULL" if value is None else str(value) for value in row))


def _snapshot_writer(report: LiveReport, path: str, echo: bool):
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        # Names sort by time. Readers take the last complete folder, and the one
        # before stays for those still reading it.
        folder = f"{path.rstrip('/')}/{time.time_ns():020d}"
        report.finish(batch).write.parquet(folder)
        written.append(folder)
        spark = batch.sparkSession
        if len(written) > 2:
            old, fs = hadoop_path(spark, written.pop(0))
            fs.delete(old, True)
        if echo:
            print(f"{report.name}, batch {batch_id}")
            print_rows(read_snapshot(spark, report, path))

    return write


def start_report(report: LiveReport, snapshot: str, checkpoint: str,
                 trigger: dict | None = None, echo: bool = False) -> StreamingQuery:
    """Start one live report: complete-mode state, finished into ``snapshot`` after each batch.

    With ``echo`` the finished result is also printed after each batch.
    """
    return (report.state.writeStream.outputMode("complete")
            .foreachBatch(_snapshot_writer(report, snapshot, echo))
            .option("checkpointLocation", checkpoint)
            .queryName(f"{report.name}-{uuid.uuid4().hex[:8]}")
            .trigger(**(trigger or AVAILABLE_NOW))
            .start())


def start_reports(reports: Iterable[LiveReport], root: str,
                  trigger: dict | None = None, echo: bool = False) -> dict[str, StreamingQuery]:
    """Start every report before waiting on any; each gets its own checkpoint and snapshot."""
    return {r.name: start_report(r, f"{root}/{r.name}/snapshot", f"{root}/{r.name}/checkpoint", trigger, echo)
            for r in reports}


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for every query to end. As soon as one fails, stop the others and raise its error."""
    queries = list(queries)
    running = queries
    while running:
        running[0].awaitTermination(1)
        for q in running:
            if not q.isActive and q.exception() is not None:
                for other in queries:
                    other.stop()
                raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
        running = [q for q in running if q.isActive]


def latest_snapshot(spark: SparkSession, snapshot: str) -> str | None:
    """The folder of the last complete result under ``snapshot``; None before any batch."""
    complete = (f for f in reversed(subfolders(spark, snapshot)) if path_exists(spark, f"{f}/_SUCCESS"))
    return next(complete, None)


def read_snapshot(spark: SparkSession, report: LiveReport, snapshot: str) -> DataFrame:
    """The report's latest result; before any batch, the result over no rows."""
    folder = latest_snapshot(spark, snapshot)
    out = spark.read.parquet(folder) if folder else report.finish(spark.createDataFrame([], report.state.schema))
    return out.orderBy(*report.order) if report.order else out
