"""A table of page views per product that takes only the products that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlake.operators.relational import page_hits

PRODUCT = "v2ProductName"


def changed_views(lake: DataFrame) -> DataFrame:
    """Page views and newest view of each product with new hits, for a stream in update mode.

    Appended to one table, the last row of each product is its current count. Rows
    are written for changed products only, however many products there are.
    """
    views = page_hits(lake).groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("product_views"), F.max("time").alias("newest"))
    return views.withColumn("updated_at", F.current_timestamp())


def current_views(table: DataFrame) -> DataFrame:
    """The current page views of every product, from all rows written."""
    return table.groupBy(PRODUCT).agg(F.max("product_views").alias("product_views"))


def view_changes(table: DataFrame) -> DataFrame:
    """Each row written, with the views that were new in it: updated_at, product, new_views, product_views, latest_view.

    ``latest_view`` is the time of the newest of these views, NULL if none of them is
    newer than the product's views before.
    """
    before = Window.partitionBy(PRODUCT).orderBy("product_views")
    newer = F.coalesce(F.col("newest") > F.lag("newest").over(before), F.lit(True))
    return table.select("updated_at", PRODUCT, (F.col("product_views") - F.coalesce(F.lag("product_views").over(before), F.lit(0))).alias("new_views"), "product_views", F.when(newer, F.col("newest")).alias("latest_view"))


VIEW_CHANGES_SQL = """
SELECT *, CAST(sum(new_views) OVER (PARTITION BY v2ProductName ORDER BY week NULLS LAST) AS BIGINT) AS product_views
FROM (SELECT CAST(date_trunc('week', time) AS DATE) AS week, v2ProductName, count(*) AS new_views
      FROM session_lake WHERE type = 'PAGE' GROUP BY ALL)
"""
