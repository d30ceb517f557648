"""Jobs over CSV exports of session hits: replay to the topic, backfill the lake.

An export is a folder of CSV files, each with a header line of the 32 field
names followed by one record per hit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlake.operators.messages import encode_messages
from hitlake.operators import relational
from hitlake.plans.ingest import backfill
from hitlake.schema import FIELD_NAMES, LAKE_COLUMNS, TOPIC
from hitlake.sources.csv import read_csv
from hitlake.sources.lake import read_lake
from hitlake.sources.topic import publish_messages


def export_records(spark: SparkSession, csv_path: str) -> DataFrame:
    """The records of every export file under ``csv_path``, the 32 fields as text."""
    return read_csv(spark, csv_path).select(*FIELD_NAMES)


def topic_rows(payloads: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Payloads shaped as topic messages with no key, for a file-backed topic."""
    return payloads.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_csv(spark: SparkSession, csv_path: str, fmt: str = "kafka", topic: str = TOPIC,
                path: str | None = None, **options: str) -> DataFrame:
    """Send one JSON message per export record to ``topic``, with no key.

    Keys are the 32 field names; an empty cell is ``""`` and a missing
    trailing cell is null. Records of one file are read, and sent, in file
    order. Returns the payloads that were sent (a lazy plan).
    """
    payloads = encode_messages(export_records(spark, csv_path), FIELD_NAMES)
    if fmt == "kafka":
        publish_messages(payloads, "kafka", topic, **options)
    else:
        publish_messages(topic_rows(payloads, topic), fmt, topic, path, **options)
    return payloads


def backfill_lake(spark: SparkSession, csv_path: str, country_map: Mapping[str, str] | DataFrame | None,
                  lake_path: str, fmt: str = "parquet") -> DataFrame:
    """Load every export file straight into the lake table in one batch, cleaned like messages.

    Appends to ``lake_path`` and returns the table as it now stands.
    """
    rows = backfill(export_records(spark, csv_path), country_map)
    rows.write.mode("append").format(fmt).save(lake_path)
    return read_lake(spark, lake_path, fmt).select(*LAKE_COLUMNS)


def headline_reports(lake: DataFrame) -> DataFrame:
    """The four headline reports in one long table: report, position, label, value.

    ``position`` is the row's place in its report (1 for the totals), ``label``
    the channel or product, and ``value`` the count the report ranks by; the
    totals report gives two rows, one per measure.

    All four are derived from one aggregate of hits per (channel, visitor,
    type, product), checkpointed to the session's checkpoint folder: the
    lake is scanned and shuffled once, the lineage is cut there, and each
    report then works on distinct combinations instead of raw hits. Left
    to itself the optimizer would push each report's filter and projection
    into its own scan and read the lake once per report.
    """
    base = lake.groupBy("channelGrouping", "fullVisitorId", "type", "v2ProductName").agg(
        F.count(F.lit(1)).alias("hits")).checkpoint(eager=True)
    pages = relational.page_hits(base)
    totals = base.agg(F.coalesce(F.sum("hits"), F.lit(0)).cast("long").alias("product_views"),
                      F.count_distinct(F.col("fullVisitorId")).alias("unique_visitors"))
    by_channel = relational.sort_desc(
        relational.count_unique(base, "fullVisitorId", ["channelGrouping"], "unique_visitors"), "channelGrouping")
    views = pages.groupBy("v2ProductName").agg(F.sum("hits").cast("long").alias("product_views"))
    top_views = relational.top_ranked(views, "product_views", 5).select(
        "product_views", "v2ProductName", F.col("rank").cast("int").alias("rank"))
    viewers = relational.count_rows(relational.distinct_keys(pages, ["fullVisitorId", "v2ProductName"]),
                                    ["v2ProductName"], "unique_view_count")
    top_viewers = relational.top_k(viewers, "unique_view_count", 5, "v2ProductName")

    def long(df: DataFrame, name: str, label: str, value: str, order) -> DataFrame:
        # Each report has a handful of rows, so numbering them in one partition is cheap.
        w = Window.orderBy(*order)
        return df.select(F.lit(name).alias("report"), F.row_number().over(w).alias("position"),
                         F.col(label).cast("string").alias("label"), F.col(value).cast("long").alias("value"))

    parts = [
        totals.select(F.lit("traffic_totals").alias("report"), F.lit(1).alias("position"),
                      F.lit("product_views").alias("label"), F.col("product_views").alias("value")),
        totals.select(F.lit("traffic_totals").alias("report"), F.lit(2).alias("position"),
                      F.lit("unique_visitors").alias("label"), F.col("unique_visitors").alias("value")),
        long(by_channel, "visitors_by_channel", "channelGrouping", "unique_visitors",
             [F.col("channelGrouping").desc_nulls_last()]),
        long(top_views, "top_products_by_views", "v2ProductName", "product_views",
             [F.col("rank"), F.col("v2ProductName").asc_nulls_last()]),
        long(top_viewers, "top_products_by_visitors", "v2ProductName", "unique_view_count",
             [F.col("unique_view_count").desc(), F.col("v2ProductName").asc_nulls_last()]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
