"""Exact visitor counts for any range of days, from a small daily store.

The store numbers every visitor once and keeps, for each day, bitmaps of the numbers
seen. Bitmaps of several days merge, so a range of days is answered without reading
the lake, and a visitor of several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.plans.reports import hit_day
from hitlake.sources.catalog import path_exists, run_dir

_NUMBERS = "fullVisitorId string, number bigint"


def _numbers(spark: SparkSession, store: str) -> DataFrame:
    """The number of each visitor in the store."""
    path = f"{store}/visitors"
    return spark.read.schema(_NUMBERS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _NUMBERS)


def add_visitor_days(hits: DataFrame, store: str) -> None:
    """Add hits to the store, which is made if it does not exist.

    Only visitors that the store does not know get a number, and each load adds its
    own bitmaps, so earlier hits are never read again. Adding the same hits twice
    changes nothing. One load at a time may write to a store. Days are UTC days;
    hits without a time are left out, and a day whose hits have no visitor is kept
    without a bitmap.
    """
    spark = hits.sparkSession
    seen = hits.where("time IS NOT NULL").select(hit_day().alias("day"), "fullVisitorId").distinct()
    # The distinct pairs are far fewer than the hits and are needed twice.
    load = run_dir(spark, "visitor-days")
    seen.write.parquet(load)
    seen = spark.read.parquet(load)

    known = _numbers(spark, store)
    last = known.agg(F.max("number")).first()[0]
    new = seen.select("fullVisitorId").where("fullVisitorId IS NOT NULL").distinct().join(known, "fullVisitorId", "left_anti")
    new.withColumn("number", F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)).write.mode("append").parquet(f"{store}/visitors")

    numbered = seen.join(_numbers(spark, store), "fullVisitorId", "left")
    bits = numbered.groupBy("day", F.bitmap_bucket_number("number").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    bits.write.mode("append").parquet(f"{store}/days")


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    """The days on which there were hits."""
    return spark.read.parquet(f"{store}/days").select("day").distinct()


def visitors_in_ranges(ranges: DataFrame, store: str) -> DataFrame:
    """Distinct visitors of each range (from_day, to_day), both days included; 0 if there were none.

    A range that is given more than once is answered once, and one that ends
    before it begins has no visitors.
    """
    ranges = ranges.select("from_day", "to_day").distinct()
    days = ranges.where("from_day <= to_day").select("from_day", "to_day", F.explode(F.sequence("from_day", "to_day")).alias("day"))
    stored = ranges.sparkSession.read.parquet(f"{store}/days").where("bucket IS NOT NULL")
    merged = days.join(stored, "day").groupBy("from_day", "to_day", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("visitors"))
    found = merged.groupBy("from_day", "to_day").agg(F.sum("visitors").alias("visitors"))
    return ranges.join(found, ["from_day", "to_day"], "left").select("from_day", "to_day", F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"))


def visitors_by_trailing_days(hits: DataFrame, store: str, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct visitors of the 1, 7 and 28 days that end on each day with a hit, through a store of daily visitors."""
    add_visitor_days(hits, store)
    ends = stored_days(hits.sparkSession, store)
    back = F.explode(F.array(*(F.lit(n - 1) for n in lengths)))
    return visitors_in_ranges(ends.select("day", back.alias("back")).select(F.date_sub("day", F.col("back")).alias("from_day"), F.col("day").alias("to_day")), store)


VISITORS_BY_TRAILING_DAYS_SQL = """
WITH days AS (SELECT DISTINCT CAST(time AS DATE) AS day FROM session_lake WHERE time IS NOT NULL),
ranges AS (SELECT CAST(day - to_days(CAST(n AS INTEGER)) AS DATE) AS from_day, day AS to_day FROM days, (VALUES (0), (6), (27)) AS back(n))
SELECT from_day, to_day, count(DISTINCT fullVisitorId) AS visitors
FROM ranges JOIN (SELECT CAST(time AS DATE) AS day, fullVisitorId FROM session_lake WHERE time IS NOT NULL) ON day BETWEEN from_day AND to_day
GROUP BY from_day, to_day
"""
