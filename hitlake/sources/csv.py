"""CSV exports of session hits, read with their header into text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RAW = "_raw_record"
# A quoted cell. Doubled quotes within it pair up, so it matches in parts that leave no comma behind.
_QUOTED_CELL = r'"[^"]*"'


def read_csv(spark: SparkSession, path: str, multi_line: bool = True, line_sep: str = "\n",
             keep_empty: bool = True, recursive: bool = True) -> DataFrame:
    """Read CSV files with a header line into string columns named as in the header.

    Quoted cells may hold commas, doubled quotes and line breaks, which are
    restored exactly (``\\r\\n`` inside a cell stays ``\\r\\n``). Each file's
    first line is its header, and every file must carry the same header.

    With ``keep_empty`` an empty cell reads as ``''`` and a missing trailing
    cell of a short record as NULL. Spark's reader gives NULL for both; a short
    record is flagged as malformed and keeps its raw text, and the number of
    cells in that text says which trailing cells are missing. Otherwise both
    read as NULL.

    ``multi_line`` lets a quoted cell span lines but makes each file one task;
    turn it off for exports known to hold no line breaks inside cells, so
    large files split. ``recursive`` reads files in nested folders too and
    treats folder names as plain names, not partition values.
    """
    opts = {"header": "true", "multiLine": str(multi_line).lower(), "escape": '"', "lineSep": line_sep,
            "mode": "PERMISSIVE", "recursiveFileLookup": str(recursive).lower()}
    header = spark.read.options(**opts).csv(path).schema
    names = [f.name for f in header.fields]
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names]
                          + [T.StructField(_RAW, T.StringType(), True)])
    raw = (spark.read.schema(schema).options(**opts)
           .option("enforceSchema", "false").option("columnNameOfCorruptRecord", _RAW).csv(path))
    if not keep_empty:
        return raw.select(*names)
    text = F.col(_RAW)
    cells = F.size(F.split(F.regexp_replace(text, _QUOTED_CELL, ""), ",", -1))
    out = []
    for i, n in enumerate(names):
        present = text.isNull() | (F.lit(i) < cells)
        out.append(F.when(present, F.coalesce(F.col(n), F.lit(""))).alias(n))
    return raw.select(*out)
