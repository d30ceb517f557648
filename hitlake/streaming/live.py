"""Live reports: the batch reports kept up to date as the lake grows.

Each report is a streaming aggregation whose state holds exactly what the
all-history answer needs (a count per group, or the distinct pairs behind a
distinct count), plus a finishing step applied to the complete aggregate
after every micro-batch. Columns are projected before the stateful step so
the state holds only keys, and distinct keys are found in two salted stages
so a hot visitor or product does not land on one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.operators.relational import estimated_unique, page_hits, top_k, top_ranked

VISITOR = "fullVisitorId"
PRODUCT = "v2ProductName"
CHANNEL = "channelGrouping"


# Buckets a hot key's rows are split over before its final deduplication.
SALT_BUCKETS = 8


def distinct_keys_stream(stream: DataFrame, keys: Sequence[str], buckets: int = SALT_BUCKETS) -> DataFrame:
    """The distinct ``keys`` rows of a stream, each emitted once, the first time it is seen.

    A streaming dedup sends every row of a key to one task, so a visitor with
    a third of all hits would put a third of each micro-batch on one core.
    The rows are first deduplicated on the key plus a salt taken from the
    partition they are read in, which splits a hot key over ``buckets`` tasks; the
    second dedup on the key alone then sees at most ``buckets`` rows per key,
    ever. Both stages shuffle only the key columns. The price is state: up to
    ``buckets`` entries per key in the first stage. ``buckets=1`` gives the
    single-stage form.
    """
    keys = list(keys)
    if buckets <= 1:
        return stream.select(*keys).dropDuplicates(keys)
    salt = F.spark_partition_id() % buckets
    salted = stream.select(*keys, salt.alias("_salt")).dropDuplicates([*keys, "_salt"])
    return salted.drop("_salt").dropDuplicates(keys)


@dataclass(frozen=True)
class LiveReport:
    """A streaming aggregate, its finishing step, and the order of its rows."""

    name: str
    state: DataFrame
    finish: Callable[[DataFrame], DataFrame]
    order: tuple = field(default=())


def _identity(df: DataFrame) -> DataFrame:
    return df


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).alias(name)


def live_traffic_totals(stream: DataFrame) -> LiveReport:
    """All-history hits and distinct non-NULL visitors, emitted as one row per trigger.

    Two branches of the same stream meet in one global aggregate: every hit
    counts one, and each visitor passes a deduplication once, the first time
    it is seen. State is the set of seen visitors plus a single aggregate
    row, and each trigger emits that one row, however many visitors exist.
    """
    hits = stream.select(F.lit(1).cast("long").alias("hit"), F.lit(None).cast("string").alias(VISITOR))
    firsts = (distinct_keys_stream(stream.where(F.col(VISITOR).isNotNull()), [VISITOR])
              .select(F.lit(0).cast("long").alias("hit"), VISITOR))
    state = hits.unionByName(firsts).groupBy().agg(F.sum("hit").alias("product_views"),
                                                   F.count(F.col(VISITOR)).alias("unique_visitors"))

    def finish(b: DataFrame) -> DataFrame:
        # The aggregate holds at most one row; over no rows at all the totals are 0 and 0.
        return b.agg(F.coalesce(F.max("product_views"), F.lit(0)).cast("long").alias("product_views"),
                     F.coalesce(F.max("unique_visitors"), F.lit(0)).cast("long").alias("unique_visitors"))

    return LiveReport("live_traffic_totals", state, finish)


def _distinct_visitors(stream: DataFrame, by: str, name: str) -> DataFrame:
    pairs = distinct_keys_stream(stream, [by, VISITOR])
    return pairs.groupBy(by).agg(F.count(F.col(VISITOR)).alias(name))


def live_visitors_by_channel(stream: DataFrame) -> LiveReport:
    """Distinct non-NULL visitors per channel grouping, by name descending."""
    state = _distinct_visitors(stream, CHANNEL, "unique_visitors")

    def finish(b: DataFrame) -> DataFrame:
        return b.orderBy(F.col(CHANNEL).desc_nulls_last())

    return LiveReport("live_visitors_by_channel", state, finish, (F.col(CHANNEL).desc_nulls_last(),))


def live_unique_visitors_by_country(stream: DataFrame) -> LiveReport:
    """Distinct non-NULL visitors per country."""
    return LiveReport("live_unique_visitors_by_country",
                      _distinct_visitors(stream, "country", "unique_visitors"), _identity)


def live_hits_by_channel(stream: DataFrame) -> LiveReport:
    """Hits per channel grouping."""
    return LiveReport("live_hits_by_channel", stream.select(CHANNEL).groupBy(CHANNEL).agg(_count("hits")),
                      _identity)


def _page_views(stream: DataFrame) -> DataFrame:
    return page_hits(stream.select("type", PRODUCT)).groupBy(PRODUCT).agg(_count("product_views"))


def live_page_views_by_product(stream: DataFrame) -> LiveReport:
    """Page views per product, every product."""
    return LiveReport("live_page_views_by_product", _page_views(stream), _identity)


def live_top_products_by_views(stream: DataFrame, n: int = 5) -> LiveReport:
    """Products ranked by page views; ranks up to ``n``, ties included."""

    def finish(b: DataFrame) -> DataFrame:
        ranked = top_ranked(b, "product_views", n)
        return (ranked.select("product_views", PRODUCT, F.col("rank").cast("int").alias("rank"))
                .orderBy("rank", F.col(PRODUCT).asc_nulls_last()))

    return LiveReport("live_top_products_by_views", _page_views(stream), finish,
                      (F.col("rank"), F.col(PRODUCT).asc_nulls_last()))


def _viewers(stream: DataFrame) -> DataFrame:
    pairs = distinct_keys_stream(page_hits(stream), [VISITOR, PRODUCT])
    return pairs.groupBy(PRODUCT).agg(_count("unique_view_count"))


def live_unique_viewers_by_product(stream: DataFrame) -> LiveReport:
    """Distinct visitors per product among page hits, a NULL visitor counting as one."""
    return LiveReport("live_unique_viewers_by_product", _viewers(stream), _identity)


def live_top_products_by_visitors(stream: DataFrame, k: int = 5) -> LiveReport:
    """The ``k`` products with the most distinct viewing visitors, ties by name, NULL last."""

    def finish(b: DataFrame) -> DataFrame:
        return top_k(b, "unique_view_count", k, PRODUCT)

    return LiveReport("live_top_products_by_visitors", _viewers(stream), finish,
                      (F.col("unique_view_count").desc(), F.col(PRODUCT).asc_nulls_last()))


def live_hourly_traffic(stream: DataFrame) -> LiveReport:
    """Hits and estimated distinct visitors for every hour of hit time, open hours and late hits included.

    State is one row per hour, with a sketch of bounded size; hits without a
    time are an hour of their own, NULL.
    """
    hour = F.date_trunc("hour", F.col("time"))
    state = stream.select(hour.alias("hour_start"), VISITOR).groupBy("hour_start").agg(
        _count("hits"), estimated_unique(VISITOR).alias("unique_visitors"))

    def finish(b: DataFrame) -> DataFrame:
        end = (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_end")
        return b.select("hour_start", end, "hits", "unique_visitors")

    return LiveReport("live_hourly_traffic", state, finish, (F.col("hour_start").asc_nulls_last(),))


# The four headline live reports, started together.
LIVE_REPORTS: dict[str, Callable[[DataFrame], LiveReport]] = {
    "live_traffic_totals": live_traffic_totals,
    "live_visitors_by_channel": live_visitors_by_channel,
    "live_top_products_by_views": live_top_products_by_views,
    "live_top_products_by_visitors": live_top_products_by_visitors,
}
