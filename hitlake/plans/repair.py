"""Restoring lake rows that a writer lost, from the messages still on the topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlake.plans.ingest import ingest
from hitlake.schema import LAKE_COLUMNS
from hitlake.sources.lake import read_lake


def _digest() -> Column:
    """SHA-256 of a whole lake row, NULL equal to NULL and NaN to NaN."""
    # JSON holds milliseconds only, so the time goes in as a number.
    cells = [F.unix_micros(c).alias(c) if c == "time" else F.col(c) for c in LAKE_COLUMNS]
    return F.unhex(F.sha2(F.to_json(F.struct(*cells), {"ignoreNullFields": "false"}), 256))


def missing_rows(expected: DataFrame, lake: DataFrame) -> DataFrame:
    """The rows of ``expected`` that ``lake`` lacks, each as often as it is lacking.

    Of the lake only a digest and a count per distinct row are shuffled.
    """
    held = lake.select(_digest().alias("_digest")).groupBy("_digest").agg(F.count(F.lit(1)).alias("_held"))
    given = expected.groupBy(*LAKE_COLUMNS).agg(F.count(F.lit(1)).alias("_given")).withColumn("_digest", _digest())
    lacking = F.col("_given") - F.coalesce("_held", F.lit(0))
    short = given.join(held, "_digest", "left").withColumn("_lacking", lacking).where("_lacking > 0")
    return short.select(*LAKE_COLUMNS, F.explode(F.expr("sequence(1, _lacking)")).alias("_copy")).drop("_copy")


def repair_lake(messages: DataFrame, country_map: Mapping[str, str] | DataFrame | None, lake_path: str,
                fmt: str = "parquet") -> DataFrame:
    """Append the rows that ``messages`` should have given but the lake lacks, and return them.

    Run it when no ingest of these messages is behind; rows still to be
    written would count as lost. A second run appends nothing.
    """
    lake = read_lake(messages.sparkSession, lake_path, fmt)
    # Once appended the rows are no longer missing, so they are fixed first.
    missing = missing_rows(ingest(messages, country_map), lake).checkpoint()
    if not missing.isEmpty():
        missing.write.mode("append").format(fmt).save(lake_path)
    return missing
