"""Batch reports over lake rows.

Each report is a function of a lake DataFrame. The headline four are traffic
totals, visitors per channel, and the top products by views and by distinct
visitors; the rest slice the same hits by country, city, page, category,
visitor and transaction. Text keys are compared exactly (case, spaces and
Unicode form count) and NULL is a group of its own. Beside each report stands
the SQL that states its result over a table ``session_lake``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.operators.cleaning import keep_first
from hitlake.operators.relational import (
    count_rows,
    count_unique,
    count_unique_approx,
    distinct_keys,
    estimated_unique,
    page_hits,
    sort_desc,
    top_k,
    top_ranked,
)
from hitlake.schema import LAKE_COLUMNS, REPORT_COLUMNS

VISITOR = "fullVisitorId"
PRODUCT = "v2ProductName"
CHANNEL = "channelGrouping"


def report_columns(df: DataFrame) -> DataFrame:
    """The four columns the headline reports read, in a fixed order."""
    return df.select(*REPORT_COLUMNS)


REPORT_COLUMNS_SQL = "SELECT fullVisitorId, channelGrouping, type, v2ProductName FROM session_lake"

# Every lake row as it is, repeats included: a snapshot, a tailed stream, a copy.
LAKE_ROWS_SQL = "SELECT " + ", ".join(LAKE_COLUMNS) + " FROM session_lake"

PAGE_HITS_SQL = "SELECT " + ", ".join(LAKE_COLUMNS) + " FROM session_lake WHERE type = 'PAGE'"


def traffic_totals(df: DataFrame) -> DataFrame:
    """One row: every hit counted (``product_views``) and distinct non-NULL visitors."""
    return df.agg(F.count(F.lit(1)).alias("product_views"),
                  F.count_distinct(F.col(VISITOR)).alias("unique_visitors"))


TRAFFIC_TOTALS_SQL = """
SELECT count(*) AS product_views, count(DISTINCT fullVisitorId) AS unique_visitors
FROM session_lake
"""


def visitors_by_channel(df: DataFrame) -> DataFrame:
    """Distinct non-NULL visitors per channel grouping, channels by name descending."""
    return sort_desc(count_unique(df, VISITOR, [CHANNEL], "unique_visitors"), CHANNEL)


VISITORS_BY_CHANNEL_SQL = """
SELECT channelGrouping, count(DISTINCT fullVisitorId) AS unique_visitors
FROM session_lake GROUP BY channelGrouping ORDER BY channelGrouping DESC NULLS LAST
"""


def page_views_by_product(df: DataFrame) -> DataFrame:
    """Page views per product, every product."""
    return count_rows(page_hits(df), [PRODUCT], "product_views")


PAGE_VIEWS_BY_PRODUCT_SQL = """
SELECT v2ProductName, count(*) AS product_views
FROM session_lake WHERE type = 'PAGE' GROUP BY v2ProductName
"""


def top_products_by_views(df: DataFrame, n: int = 5) -> DataFrame:
    """Products ranked by page views; ranks up to ``n``, ties included."""
    ranked = top_ranked(page_views_by_product(df), "product_views", n)
    return (ranked.select("product_views", PRODUCT, F.col("rank").cast("int").alias("rank"))
            .orderBy("rank", F.col(PRODUCT).asc_nulls_last()))


TOP_PRODUCTS_BY_VIEWS_SQL = """
SELECT * FROM (
  SELECT count(*) AS product_views, v2ProductName,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS rank
  FROM session_lake WHERE type = 'PAGE' GROUP BY v2ProductName) r
WHERE rank <= 5 ORDER BY rank, v2ProductName NULLS LAST
"""


def distinct_visitor_products(df: DataFrame) -> DataFrame:
    """Each distinct (visitor, product) pair among page hits; NULL is a value."""
    return distinct_keys(page_hits(df), [VISITOR, PRODUCT])


DISTINCT_VISITOR_PRODUCTS_SQL = """
SELECT DISTINCT fullVisitorId, v2ProductName FROM session_lake WHERE type = 'PAGE'
"""


def unique_viewers_by_product(df: DataFrame) -> DataFrame:
    """Distinct visitors per product among page hits, a NULL visitor counting as one."""
    return count_rows(distinct_visitor_products(df), [PRODUCT], "unique_view_count")


UNIQUE_VIEWERS_BY_PRODUCT_SQL = """
SELECT v2ProductName, count(*) AS unique_view_count
FROM (SELECT DISTINCT fullVisitorId, v2ProductName FROM session_lake WHERE type = 'PAGE') d
GROUP BY v2ProductName
"""


def top_products_by_visitors(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products seen by the most distinct visitors, ties by name, NULL last."""
    return top_k(unique_viewers_by_product(df), "unique_view_count", k, PRODUCT)


TOP_PRODUCTS_BY_VISITORS_SQL = """
SELECT v2ProductName, count(*) AS unique_view_count
FROM (SELECT DISTINCT fullVisitorId, v2ProductName FROM session_lake WHERE type = 'PAGE') d
GROUP BY v2ProductName ORDER BY unique_view_count DESC, v2ProductName NULLS LAST LIMIT 5
"""


def hits_by_group(df: DataFrame) -> DataFrame:
    """Hits per (channel grouping, hit type)."""
    return count_rows(df, [CHANNEL, "type"], "hits")


HITS_BY_GROUP_SQL = """
SELECT channelGrouping, type, count(*) AS hits FROM session_lake GROUP BY channelGrouping, type
"""


def unique_visitors_by_country(df: DataFrame) -> DataFrame:
    """Distinct non-NULL visitors per country."""
    return count_unique(df, VISITOR, ["country"], "unique_visitors")


UNIQUE_VISITORS_BY_COUNTRY_SQL = """
SELECT country, count(DISTINCT fullVisitorId) AS unique_visitors FROM session_lake GROUP BY country
"""


def top_countries_by_hits(df: DataFrame, n: int = 10) -> DataFrame:
    """Countries ranked by hits; ranks up to ``n``, ties included."""
    ranked = top_ranked(count_rows(df, ["country"], "hits"), "hits", n)
    return ranked.select("country", "hits", F.col("rank").cast("int").alias("rank"))


TOP_COUNTRIES_BY_HITS_SQL = """
SELECT * FROM (
  SELECT country, count(*) AS hits, CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS rank
  FROM session_lake GROUP BY country) r
WHERE rank <= 10
"""


def hits_by_channel(df: DataFrame) -> DataFrame:
    """Hits per channel grouping, busiest first."""
    return sort_desc(count_rows(df, [CHANNEL], "hits"), "hits")


HITS_BY_CHANNEL_SQL = """
SELECT channelGrouping, count(*) AS hits FROM session_lake GROUP BY channelGrouping ORDER BY hits DESC
"""


def top_cities_by_visitors(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most distinct visitors, ties by name, NULL last."""
    return top_k(count_unique(df, VISITOR, ["city"], "unique_visitors"), "unique_visitors", k, "city")


TOP_CITIES_BY_VISITORS_SQL = """
SELECT city, count(DISTINCT fullVisitorId) AS unique_visitors FROM session_lake GROUP BY city
ORDER BY unique_visitors DESC, city NULLS LAST LIMIT 10
"""


def unique_visitors_by_channel_and_country(df: DataFrame) -> DataFrame:
    """Distinct non-NULL visitors per (channel grouping, country)."""
    return count_unique(df, VISITOR, [CHANNEL, "country"], "unique_visitors")


UNIQUE_VISITORS_BY_CHANNEL_AND_COUNTRY_SQL = """
SELECT channelGrouping, country, count(DISTINCT fullVisitorId) AS unique_visitors
FROM session_lake GROUP BY channelGrouping, country
"""


def top_categories_by_views(df: DataFrame, n: int = 5) -> DataFrame:
    """Product categories ranked by page views; ranks up to ``n``, ties included."""
    ranked = top_ranked(count_rows(page_hits(df), ["v2ProductCategory"], "product_views"), "product_views", n)
    return ranked.select("v2ProductCategory", "product_views", F.col("rank").cast("int").alias("rank"))


TOP_CATEGORIES_BY_VIEWS_SQL = """
SELECT * FROM (
  SELECT v2ProductCategory, count(*) AS product_views,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS rank
  FROM session_lake WHERE type = 'PAGE' GROUP BY v2ProductCategory) r
WHERE rank <= 5
"""


def top_pages_by_hits(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` first-level page paths with the most hits, ties by path, NULL last."""
    return top_k(count_rows(df, ["pagePathLevel1"], "hits"), "hits", k, "pagePathLevel1")


TOP_PAGES_BY_HITS_SQL = """
SELECT pagePathLevel1, count(*) AS hits FROM session_lake GROUP BY pagePathLevel1
ORDER BY hits DESC, pagePathLevel1 NULLS LAST LIMIT 5
"""


def unique_transactions_by_channel(df: DataFrame) -> DataFrame:
    """Distinct non-NULL transaction ids per channel grouping."""
    return count_unique(df, "transactionId", [CHANNEL], "transactions")


UNIQUE_TRANSACTIONS_BY_CHANNEL_SQL = """
SELECT channelGrouping, count(DISTINCT transactionId) AS transactions
FROM session_lake GROUP BY channelGrouping
"""


def visitors_per_product_category(df: DataFrame) -> DataFrame:
    """Distinct non-NULL visitors per product category among page hits."""
    return count_unique(page_hits(df), VISITOR, ["v2ProductCategory"], "unique_visitors")


VISITORS_PER_PRODUCT_CATEGORY_SQL = """
SELECT v2ProductCategory, count(DISTINCT fullVisitorId) AS unique_visitors
FROM session_lake WHERE type = 'PAGE' GROUP BY v2ProductCategory
"""


def hits_per_visitor(df: DataFrame) -> DataFrame:
    """Hits per visitor id, NULL a visitor of its own."""
    return count_rows(df, [VISITOR], "hits")


HITS_PER_VISITOR_SQL = """
SELECT fullVisitorId, count(*) AS hits FROM session_lake GROUP BY fullVisitorId
"""


def visits_per_visitor(df: DataFrame) -> DataFrame:
    """Distinct non-NULL visits and hits per visitor id."""
    return df.groupBy(VISITOR).agg(F.count_distinct(F.col("visitId")).alias("visits"),
                                   F.count(F.lit(1)).alias("hits"))


VISITS_PER_VISITOR_SQL = """
SELECT fullVisitorId, count(DISTINCT visitId) AS visits, count(*) AS hits
FROM session_lake GROUP BY fullVisitorId
"""


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats collapsed to one row; NULL equals NULL."""
    return df.distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM session_lake"


def repeat_counts(df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows, and rows that repeat another."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                        F.count(F.lit(1)).alias("distinct_rows"))
    return totals.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


REPEAT_COUNTS_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM session_lake) d) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM session_lake) d) AS repeated_rows
FROM session_lake
"""


def first_hit_per_visit(df: DataFrame) -> DataFrame:
    """The entry hit of each (visitor, visit): earliest by time, NULL times last.

    Ties on time go to the row that sorts first by the other columns in table
    order, each ascending with NULLs last, so exact repeats give one row.
    """
    return keep_first(df.select(*LAKE_COLUMNS), [VISITOR, "visitId"], ["time"])


FIRST_HIT_PER_VISIT_SQL = (
    "SELECT " + ", ".join(LAKE_COLUMNS) + " FROM (SELECT *, row_number() OVER ("
    "PARTITION BY fullVisitorId, visitId ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in ("time",) + tuple(
        c for c in LAKE_COLUMNS if c not in ("fullVisitorId", "visitId", "time")))
    + ") AS rn FROM session_lake) ranked WHERE rn = 1"
)


def traffic_totals_approx(df: DataFrame) -> DataFrame:
    """Exact hit count, estimated distinct visitors with a fixed-size sketch."""
    return df.agg(F.count(F.lit(1)).alias("product_views"),
                  estimated_unique(VISITOR).alias("unique_visitors"))


def visitors_by_channel_approx(df: DataFrame) -> DataFrame:
    """Estimated distinct visitors per channel grouping, channels by name descending."""
    return sort_desc(count_unique_approx(df, VISITOR, [CHANNEL], "unique_visitors"), CHANNEL)


def unique_viewers_by_product_approx(df: DataFrame) -> DataFrame:
    """Estimated distinct visitors per product among page hits, NULL counting as one."""
    return count_unique_approx(page_hits(df), VISITOR, [PRODUCT], "unique_view_count", null_is_value=True)


def top_products_by_visitors_approx(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest estimated distinct visitors."""
    return top_k(unique_viewers_by_product_approx(df), "unique_view_count", k, PRODUCT)


def hit_day(time_col: str = "time"):
    """The UTC calendar day of a hit time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time_col)) / F.lit(86400)).cast("int"))


def daily_traffic(df: DataFrame) -> DataFrame:
    """Hits and distinct non-NULL visitors per UTC day of the hit time, days in order, NULL last."""
    daily = df.select(hit_day().alias("day"), VISITOR).groupBy("day").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct(F.col(VISITOR)).alias("unique_visitors"))
    return daily.orderBy(F.col("day").asc_nulls_last())


DAILY_TRAFFIC_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS hits,
       count(DISTINCT fullVisitorId) AS unique_visitors
FROM session_lake GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def ecommerce_funnel(df: DataFrame) -> DataFrame:
    """Hits and distinct visits per e-commerce action type, action types in order, NULL last.

    A visit is a (visitor, visitId) pair with both present; the count shows
    how many visits reach each step (product view, add to cart, checkout,
    purchase, ...).
    """
    funnel = df.groupBy("eCommerceAction_type").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct(F.col(VISITOR), F.col("visitId")).alias("visits"))
    return funnel.orderBy(F.col("eCommerceAction_type").asc_nulls_last())


ECOMMERCE_FUNNEL_SQL = """
SELECT eCommerceAction_type, count(*) AS hits,
       count(DISTINCT CASE WHEN fullVisitorId IS NOT NULL AND visitId IS NOT NULL
                           THEN fullVisitorId || '#' || CAST(visitId AS VARCHAR) END) AS visits
FROM session_lake GROUP BY eCommerceAction_type ORDER BY eCommerceAction_type NULLS LAST
"""
