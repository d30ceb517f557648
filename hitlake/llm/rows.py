"""Rows of tables: written to the checkpoint folder, numbered, or mapped by Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlake.sources.catalog import run_dir

#: Rows that a Python function gets at once.
SLICE = 500


def written(rows: DataFrame) -> DataFrame:
    """The rows, written as a table and read back.

    A table has a known size, by which Spark chooses a join before it moves the
    other side: ids of a few documents are sent to all texts, not the other way round.
    """
    path = run_dir(rows.sparkSession, "rows")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, into: str) -> DataFrame:
    """The rows with a column `into` added, a bigint that is different in each.

    They are written out, so that a row has the same number each time it is read.
    """
    return written(rows.withColumn(into, F.monotonically_increasing_id()))


def in_slices(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function, given at most SLICE rows at once; free memory goes back to the system after the last."""

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                yield batch.slice(at, SLICE)

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(slices(batches))
        pa.default_memory_pool().release_unused()

    return sliced


def mapped(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """`mapInArrow` with little memory in each worker.

    An executor keeps the workers of earlier stages beside those at work, so what each holds adds up.
    """
    return rows.mapInArrow(in_slices(run), schema)
