"""Reports on visits and on the sales they lead to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlake.plans.reports import FIRST_HIT_PER_VISIT_SQL, first_hit_per_visit, hit_day
from hitlake.schema import LAKE_COLUMNS, PAGE


def visit_summary(lake: DataFrame) -> DataFrame:
    """One row per visit: how it came in, when it ran, what it saw and whether it bought.

    A visit is a visitor and visitId, NULL equal to NULL. Channel and entry
    page are those of its first hit.
    """
    first = first_hit_per_visit(lake).select(
        F.col("fullVisitorId").alias("_visitor"), F.col("visitId").alias("_visit"), "channelGrouping", F.col("pagePathLevel1").alias("entry_page"))
    page = F.col("type") == PAGE
    seen = lake.groupBy("fullVisitorId", "visitId").agg(
        F.min("time").alias("started"), F.max("time").alias("ended"), F.count(F.lit(1)).alias("hits"), F.count_if(page).alias("page_hits"),
        F.count_distinct(F.when(page, F.col("v2ProductName"))).alias("products_viewed"), F.count_distinct("transactionId").alias("transactions"))
    same = F.col("fullVisitorId").eqNullSafe(F.col("_visitor")) & F.col("visitId").eqNullSafe(F.col("_visit"))
    return seen.join(first, same).select(
        "fullVisitorId", "visitId", "channelGrouping", "entry_page", "started", "ended", "hits", "page_hits", "products_viewed", "transactions")


VISIT_SUMMARY_SQL = f"""
SELECT s.fullVisitorId, s.visitId, f.channelGrouping, f.pagePathLevel1 AS entry_page, started, ended,
       hits, page_hits, products_viewed, s.transactions
FROM (SELECT fullVisitorId, visitId, min(time) AS started, max(time) AS ended, count(*) AS hits,
             count(*) FILTER (type = 'PAGE') AS page_hits,
             count(DISTINCT v2ProductName) FILTER (type = 'PAGE') AS products_viewed,
             count(DISTINCT transactionId) AS transactions
      FROM session_lake GROUP BY fullVisitorId, visitId) s
JOIN ({FIRST_HIT_PER_VISIT_SQL}) f
  ON s.fullVisitorId IS NOT DISTINCT FROM f.fullVisitorId AND s.visitId IS NOT DISTINCT FROM f.visitId
"""


#: Products of one visit that a task pairs with all others of the visit.
BLOCK = 64


def products_viewed_together(lake: DataFrame, k: int = 5) -> DataFrame:
    """For every product the ``k`` others that most visits viewed too, ties by name.

    Visits are distinct (visitor, visitId) pairs; page hits without a visitor,
    visit or product are left out. A visit of many products is paired in blocks,
    so that no task holds all its pairs.
    """
    visit = ["fullVisitorId", "visitId"]
    seen = lake.where(F.col("type") == PAGE).select(*visit, "v2ProductName").dropna().distinct()
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(*visit)) / BLOCK).cast("int")
    seen = seen.withColumn("_blocks", blocks)
    one = seen.select(*visit, "v2ProductName", F.pmod(F.xxhash64("v2ProductName"), F.col("_blocks")).cast("int").alias("_block"))
    other = seen.select(*visit, F.col("v2ProductName").alias("also_viewed"), F.explode(F.expr("sequence(0, _blocks - 1)")).alias("_block"))
    # Each pair is counted in one direction and listed in both.
    pairs = one.join(other, [*visit, "_block"]).where("v2ProductName < also_viewed").groupBy("v2ProductName", "also_viewed").agg(F.count(F.lit(1)).alias("visits"))
    both = pairs.select(F.inline(F.array(
        F.struct("v2ProductName", "also_viewed", "visits"),
        F.struct(F.col("also_viewed").alias("v2ProductName"), F.col("v2ProductName").alias("also_viewed"), "visits"))))
    rank = F.row_number().over(Window.partitionBy("v2ProductName").orderBy(F.desc("visits"), "also_viewed"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k)


PRODUCTS_VIEWED_TOGETHER_SQL = """
WITH seen AS (SELECT DISTINCT fullVisitorId, visitId, v2ProductName FROM session_lake
              WHERE type = 'PAGE' AND fullVisitorId IS NOT NULL AND visitId IS NOT NULL AND v2ProductName IS NOT NULL),
pairs AS (SELECT a.v2ProductName, b.v2ProductName AS also_viewed, count(*) AS visits
          FROM seen a JOIN seen b USING (fullVisitorId, visitId) WHERE a.v2ProductName <> b.v2ProductName GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY v2ProductName ORDER BY visits DESC, also_viewed) AS rank
FROM pairs QUALIFY rank <= 5
"""


def revenue_by_acquisition_channel(lake: DataFrame) -> DataFrame:
    """Orders and revenue by currency and by the channel that first brought the buyer to the shop.

    Hits that were sent again count once. Sales without a visitor have no
    channel, and revenue that is missing or not finite adds nothing.
    """
    order = F.struct(F.col("time").isNull(), "time", F.col("channelGrouping").isNull(), F.col("channelGrouping").alias("channel"))
    first = lake.where("fullVisitorId IS NOT NULL").groupBy("fullVisitorId").agg(F.min(order).alias("first"))
    sales = lake.select(*LAKE_COLUMNS).where("transactionId IS NOT NULL").distinct()
    amount = F.when(F.abs("productRevenue") < float("inf"), F.col("productRevenue"))
    return sales.join(first, "fullVisitorId", "left").groupBy(F.col("first.channel").alias("acquisition_channel"), "currencyCode").agg(
        F.count_distinct("transactionId").alias("orders"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue"))


REVENUE_BY_ACQUISITION_CHANNEL_SQL = """
SELECT f.channelGrouping AS acquisition_channel, s.currencyCode, count(DISTINCT s.transactionId) AS orders,
       coalesce(sum(s.productRevenue) FILTER (isfinite(s.productRevenue)), 0.0) AS revenue
FROM (SELECT DISTINCT * FROM session_lake WHERE transactionId IS NOT NULL) s
LEFT JOIN (SELECT fullVisitorId, channelGrouping, row_number() OVER (
             PARTITION BY fullVisitorId ORDER BY time ASC NULLS LAST, channelGrouping ASC NULLS LAST) AS n
           FROM session_lake WHERE fullVisitorId IS NOT NULL) f
  ON s.fullVisitorId = f.fullVisitorId AND f.n = 1
GROUP BY f.channelGrouping, s.currencyCode
"""


#: The eCommerceAction_type values that lead to a sale: view, add to cart, check out, buy.
SHOPPING_STEPS = (2, 3, 5, 6)


def ordered_shopping_funnel(lake: DataFrame, steps: Sequence[int] = SHOPPING_STEPS) -> DataFrame:
    """How many visits took each shopping step after all earlier ones.

    A visit reaches a step if it has a hit of each type so far whose times, in the
    order of the steps, never fall; hits of equal times count as in order. Hits
    without a visitor, visit or time are left out. A step that no visit reaches gives 0.
    """
    visit = ["fullVisitorId", "visitId"]
    kind = "eCommerceAction_type"
    taken = lake.where(F.col(kind).isin(*steps)).select(*visit, "time", kind).dropna().distinct()
    # The earliest time for a step, given the earliest for the one before, leaves most room for the next.
    whole = Window.partitionBy(*visit)
    for n, value in enumerate(steps):
        due = F.col(kind) == value if n == 0 else (F.col(kind) == value) & (F.col("time") >= F.col(f"step_{n - 1}"))
        taken = taken.withColumn(f"step_{n}", F.min(F.when(due, F.col("time"))).over(whole))
    visits = taken.groupBy(*visit).agg(*(F.max(f"step_{n}").alias(f"step_{n}") for n in range(len(steps))))
    reached = visits.agg(*(F.count(f"step_{n}").alias(f"step_{n}") for n in range(len(steps))))
    rows = F.array(*(F.struct(F.lit(n + 1).alias("step"), F.lit(value).alias(kind), F.col(f"step_{n}").alias("visits")) for n, value in enumerate(steps)))
    return reached.select(F.inline(rows))


ORDERED_SHOPPING_FUNNEL_SQL = """
WITH hits AS (SELECT fullVisitorId, visitId, time, eCommerceAction_type AS kind FROM session_lake
              WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL AND time IS NOT NULL),
a AS (SELECT fullVisitorId, visitId, min(time) AS time FROM hits WHERE kind = 2 GROUP BY ALL),
b AS (SELECT fullVisitorId, visitId, min(h.time) AS time FROM a JOIN hits h USING (fullVisitorId, visitId) WHERE kind = 3 AND h.time >= a.time GROUP BY ALL),
c AS (SELECT fullVisitorId, visitId, min(h.time) AS time FROM b JOIN hits h USING (fullVisitorId, visitId) WHERE kind = 5 AND h.time >= b.time GROUP BY ALL),
d AS (SELECT fullVisitorId, visitId, min(h.time) AS time FROM c JOIN hits h USING (fullVisitorId, visitId) WHERE kind = 6 AND h.time >= c.time GROUP BY ALL)
SELECT 1 AS step, 2 AS eCommerceAction_type, (SELECT count(*) FROM a) AS visits UNION ALL
SELECT 2, 3, (SELECT count(*) FROM b) UNION ALL
SELECT 3, 5, (SELECT count(*) FROM c) UNION ALL
SELECT 4, 6, (SELECT count(*) FROM d)
"""


#: Size of the quantile summaries: ranks are right to about half a percent.
SUMMARY_SIZE = 800


def store_time_on_site(lake: DataFrame, store: str) -> None:
    """Write a summary of the visits' times on site for each channel and day to a new folder.

    A visit belongs to the channel of its first hit and the UTC day of that hit's
    time. Its time on site is the highest finite timeOnSite; visits without one, or
    without any time, are left out.
    """
    order = [part for c in ("time", *(c for c in LAKE_COLUMNS if c not in ("fullVisitorId", "visitId", "time"))) for part in (F.isnull(c).alias(f"no_{c}"), F.col(c))]
    finite = F.when(F.abs("timeOnSite") < float("inf"), F.col("timeOnSite"))
    visits = lake.groupBy("fullVisitorId", "visitId").agg(F.min(F.struct(*order)).alias("first"), F.max(finite).alias("seconds"))
    visits = visits.where("first.time IS NOT NULL AND seconds IS NOT NULL").select("first.channelGrouping", hit_day("first.time").alias("day"), "seconds")
    visits.groupBy("channelGrouping", "day").agg(F.count(F.lit(1)).alias("visits"), F.kll_sketch_agg_double("seconds", F.lit(SUMMARY_SIZE)).alias("summary")).write.parquet(store)


def time_on_site_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """Median and 95th percentile of the time on site per channel and day, and per channel over all days (day NULL), from the stored summaries."""
    days = spark.read.parquet(store)
    season = days.groupBy("channelGrouping").agg(F.sum("visits").alias("visits"), F.kll_merge_agg_double("summary", F.lit(SUMMARY_SIZE)).alias("summary"))
    both = days.unionByName(season.withColumn("day", F.lit(None).cast("date")))
    share = {name: F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias(name) for name, p in (("median_seconds", 0.5), ("p95_seconds", 0.95))}
    return both.select("channelGrouping", "day", "visits", *share.values())


def visitor_retention(lake: DataFrame) -> DataFrame:
    """Of the visitors first seen in each week, how many had a hit in that week and in each later one.

    Weeks are UTC weeks from Monday on. Hits without a visitor or time are left out.
    """
    # 1970-01-05 was a Monday.
    week = F.date_add(F.lit("1970-01-05").cast("date"), (F.floor(F.datediff(hit_day(), F.lit("1970-01-05").cast("date")) / 7) * 7).cast("int"))
    seen = lake.where("fullVisitorId IS NOT NULL AND time IS NOT NULL").select("fullVisitorId", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("fullVisitorId"))
    return seen.withColumn("cohort_week", cohort).groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(F.count(F.lit(1)).alias("visitors"))


VISITOR_RETENTION_SQL = """
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_later, count(*) AS visitors
FROM (SELECT *, min(week) OVER (PARTITION BY fullVisitorId) AS cohort_week
      FROM (SELECT DISTINCT fullVisitorId, CAST(date_trunc('week', time) AS DATE) AS week FROM session_lake
            WHERE fullVisitorId IS NOT NULL AND time IS NOT NULL))
GROUP BY ALL
"""
