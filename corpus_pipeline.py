"""From raw documents to packed token sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage
before kept; `run` writes every result as Parquet and reads it back for the next.
All stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.benchmark_leaks import without_leaks
from hitlake.llm.jobs import vocabulary
from hitlake.llm.language import UNKNOWN, detect_languages, learn, with_letters
from hitlake.llm.near_duplicates import near_duplicate_groups
from hitlake.llm.packing import pack
from hitlake.llm.repeated_lines import remove_repeated_lines
from hitlake.llm.rows import numbered, written
from hitlake.sources.catalog import read_table, run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without text or letters."""
    model = learn(docs)
    if not model.languages:  # no document is labelled, so none can be told from those in no language
        return with_letters(docs)
    found = detect_languages(docs, model, into="__language")
    return found.where(F.col("__language.lang_pred") != UNKNOWN).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat passages of earlier documents, and documents of which nothing is left."""
    cleaned = remove_repeated_lines(docs, counts=False)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.where(F.col("text") != "").select(*docs.columns)


def first_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, or any if none has an id.

    Rows are grouped by their texts alone, whether their ids are set, repeated or missing.
    """
    rows = numbered(docs, "__row")
    groups = near_duplicate_groups(rows, id_col="__row").join(rows.select("__row", "doc_id"), "__row").checkpoint()
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "__row")).alias("first")).select("first.__row")
    others = written(groups.select("__row").join(first, "__row", "left_anti"))
    return rows.join(others, "__row", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training contexts."""
    return pack(docs, vocabulary())


STAGES = [
    ("language", known_language),
    ("repeated lines", new_lines),
    ("near copies", first_of_near_copies),
    ("benchmark leaks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a catalog: one row per packed piece."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
