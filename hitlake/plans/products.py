"""The product catalogue behind the hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.schema import PAGE


def product_catalogue(lake: DataFrame) -> DataFrame:
    """One row per productSKU: its most frequent name and category, how many names it goes by, its latest price and its page views.

    Equally frequent names go by their order. The price is that of the latest row
    with a time and a price, the highest if there are several. Hits without a SKU are left out.
    """
    priced = F.when(F.col("time").isNotNull() & F.col("productPrice").isNotNull(), F.struct("time", "productPrice"))
    return lake.where("productSKU IS NOT NULL").groupBy("productSKU").agg(
        F.mode("v2ProductName", True).alias("v2ProductName"), F.mode("v2ProductCategory", True).alias("v2ProductCategory"),
        F.count_distinct("v2ProductName").alias("spellings"), F.max(priced)["productPrice"].alias("productPrice"), F.count_if(F.col("type") == PAGE).alias("product_views"))


PRODUCT_CATALOGUE_SQL = """
WITH hits AS (SELECT * FROM session_lake WHERE productSKU IS NOT NULL),
names AS (SELECT productSKU, v2ProductName, row_number() OVER (PARTITION BY productSKU ORDER BY count(*) DESC, v2ProductName) AS n
          FROM hits WHERE v2ProductName IS NOT NULL GROUP BY productSKU, v2ProductName),
categories AS (SELECT productSKU, v2ProductCategory, row_number() OVER (PARTITION BY productSKU ORDER BY count(*) DESC, v2ProductCategory) AS n
               FROM hits WHERE v2ProductCategory IS NOT NULL GROUP BY productSKU, v2ProductCategory),
prices AS (SELECT productSKU, productPrice, row_number() OVER (PARTITION BY productSKU ORDER BY time DESC, productPrice DESC) AS n
           FROM hits WHERE time IS NOT NULL AND productPrice IS NOT NULL)
SELECT h.productSKU, any_value(a.v2ProductName), any_value(c.v2ProductCategory), count(DISTINCT h.v2ProductName) AS spellings,
       any_value(p.productPrice), count(*) FILTER (type = 'PAGE') AS product_views
FROM hits h LEFT JOIN names a ON h.productSKU = a.productSKU AND a.n = 1
LEFT JOIN categories c ON h.productSKU = c.productSKU AND c.n = 1 LEFT JOIN prices p ON h.productSKU = p.productSKU AND p.n = 1
GROUP BY h.productSKU
"""
