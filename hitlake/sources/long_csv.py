"""One long CSV file read by many tasks, though its cells hold line breaks.

Tasks cannot tell whether the part of a file they begin with lies inside a quoted
cell. Each therefore numbers the records of its part for both cases. The quotes of
all parts, added up, then tell which case is true.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlake.functions.predicates import sql_identifier
from hitlake.sources.catalog import run_dir

_LINES = "part bigint, line bigint, outside bigint, inside bigint, quotes bigint, text string"


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with their number in their part, the records begun so far if the part begins outside quotes or inside, and the quotes so far.

    The lines of a part come in their order.
    """
    part, line, outside, inside, quotes = None, 0, 0, 0, 0
    for batch in batches:
        parts, texts = batch.column(0).to_numpy(), batch.column(1)
        starts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
        for begin, end in zip(starts, starts[1:], strict=False):
            if begin == end:
                continue
            if parts[begin] != part:
                part, line, outside, inside, quotes = parts[begin], 0, 0, 0, 0
            text = texts.slice(begin, end - begin)
            total = quotes + np.cumsum(pc.count_substring(text, '"').to_numpy(zero_copy_only=False).astype(np.int64))
            odd = np.append(quotes, total[:-1]) % 2
            records = [outside + np.cumsum(odd == 0), inside + np.cumsum(odd == 1)]
            yield pa.RecordBatch.from_arrays([pa.array(parts[begin:end]), pa.array(line + np.arange(len(text))), *map(pa.array, records), pa.array(total), text], ["part", "line", "outside", "inside", "quotes", "text"])
            line, outside, inside, quotes = line + len(text), int(records[0][-1]), int(records[1][-1]), int(total[-1])


def read_long_csv(spark: SparkSession, path: str, part_bytes: int | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """The records of one CSV file: record_no from 1, first_line, and the cells as text, named as in the header.

    Lines end with `\\n`; the header is line 1 and no record. Cells that hold quotes,
    commas or line breaks are quoted, and quotes in them doubled. Empty and missing
    cells are NULL, everything else keeps its exact text. The file must not be
    compressed. `part_bytes` sets the size of the parts, `spark.sql.files.maxPartitionBytes` by default.

    The numbered lines are written to the checkpoint folder, so that all steps see
    the same parts. Only records of several lines are shuffled.
    """
    names = spark.read.option("header", "true").option("escape", '"').csv(path).columns
    work = run_dir(spark, "long-csv")
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("part"), "value")
    changed = {"spark.sql.files.maxPartitionBytes": str(part_bytes), "spark.sql.files.openCostInBytes": "0"} if part_bytes else {}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        lines.mapInArrow(_numbered, _LINES).write.option("compression", "zstd").parquet(f"{work}/lines")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    lines = spark.read.parquet(f"{work}/lines")

    # What lies before each part, from one row per part.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("part").agg(F.max(F.col("line") + 1).alias("lines"), F.max("quotes").alias("quotes"), F.max("outside").alias("outside"), F.max("inside").alias("inside"))
    parts = parts.withColumn("odd", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).withColumn("records", F.when(F.col("odd"), F.col("inside")).otherwise(F.col("outside")))
    parts.select("part", "odd", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("lines", "records"))).write.parquet(f"{work}/parts")

    own_quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    placed = lines.join(spark.read.parquet(f"{work}/parts"), "part").select(
        (F.col("records_before") + F.when(F.col("odd"), F.col("inside")).otherwise(F.col("outside")) - 1).alias("record_no"), (F.col("lines_before") + F.col("line") + 1).alias("first_line"), "text",
        # A whole record begins and ends outside quotes.
        ((own_quotes % 2 == 0) & ((F.col("quotes") % 2 == 1) == F.col("odd"))).alias("whole"))
    placed = placed.where("record_no > 0")
    several = placed.where("NOT whole").groupBy("record_no").agg(F.sort_array(F.collect_list(F.struct("first_line", "text"))).alias("lines"))
    joined = several.select("record_no", F.col("lines")[0]["first_line"].alias("first_line"), F.array_join("lines.text", "\n").alias("text"))
    records = placed.where("whole").select("record_no", "first_line", "text").unionByName(joined)
    schema = ", ".join(f"{sql_identifier(n)} string" for n in names)
    cells = F.from_csv("text", schema, {"escape": '"', "lineSep": "\n", "maxCharsPerColumn": "-1", **(options or {})})
    return records.select("record_no", "first_line", F.inline(F.array(cells))).select("record_no", "first_line", *(F.nullif(F.col(sql_identifier(n)), F.lit("")).alias(n) for n in names))
