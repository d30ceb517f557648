"""Removing lines that repeat earlier ones, three at a time.

Every three consecutive lines of a document are a window. A window that occurred
before, in an earlier document or further up, marks its three lines; marked lines
are removed. Windows overlap, so a repeated passage of any greater length is
removed as a whole, while single common lines stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counts: bool = True) -> DataFrame:
    """The documents, all columns kept, with repeated lines removed from the text.

    With `counts`, the columns `n_lines` and `n_removed` are added or replaced.

    Blank lines are not part of windows; they go with the marked line before them.
    Documents come in the order of their ids. A null text stays null, texts of
    fewer than three lines stay as they are, and so do rows without an id, which
    have no place in the order. Rows that repeat an id are taken as copies of one
    document, each losing the same lines.
    """
    source = docs.where(docs[id_col].isNotNull()).select(docs[id_col].alias("doc"), F.split(docs[text_col], "\n").alias("lines"))
    source = source.select("doc", F.size("lines").alias("total"), F.expr("filter(transform(lines, (line, i) -> named_struct('line', line, 'at', i)), x -> trim(x.line) != '')").alias("lines"))
    window = ", ".join(f"lines[i + {j}].line" for j in range(WINDOW))
    # A window covers all up to the next line that is not blank.
    windows = source.where(F.size("lines") >= WINDOW).select("doc", F.explode(F.expr(
        f"transform(sequence(0, size(lines) - {WINDOW}), i -> named_struct('hash', unhex(md5(concat_ws('\\n', {window}))), 'at', lines[i].at, 'until', coalesce(get(lines, i + {WINDOW}).at, total) - 1))")).alias("w")).select("doc", "w.*")
    # Only windows found more than once are joined with the rest; a frequent one is counted where it is read.
    first = windows.groupBy("hash").agg(F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = windows.join(first, "hash").where(F.struct("doc", "at") > F.col("first"))
    marked = later.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("at", "until")))).alias("__marked"))

    joined = docs.join(marked, docs[id_col] == marked["doc"], "left").drop(marked["doc"]).withColumn("__lines", F.split(F.col(text_col), "\n"))
    kept = F.expr("array_join(transform(array_except(sequence(0, size(__lines) - 1), __marked), i -> __lines[i]), '\\n')")
    numbers = {"n_lines": F.coalesce(F.size("__lines"), F.lit(0)).cast("bigint"), "n_removed": F.coalesce(F.size("__marked"), F.lit(0)).cast("bigint")} if counts else {}
    return joined.withColumns({text_col: F.when(F.col("__marked").isNull(), F.col(text_col)).otherwise(kept), **numbers}).drop("__marked", "__lines")
