"""Reports over the lake match their SQL statement in DuckDB, row for row."""

from __future__ import annotations

import pytest

from hitlake.plans import jobs, reports, visits
from oracle import assert_same_multiset, duck, duck_rows, spark_rows

# (job, SQL, whether the SQL fixes the row order)
CASES = [
    (jobs.report_traffic_totals, reports.TRAFFIC_TOTALS_SQL, False),
    (jobs.report_visitors_by_channel, reports.VISITORS_BY_CHANNEL_SQL, True),
    (jobs.report_top_products_by_views, reports.TOP_PRODUCTS_BY_VIEWS_SQL, True),
    (jobs.report_top_products_by_visitors, reports.TOP_PRODUCTS_BY_VISITORS_SQL, True),
    (jobs.project_report_columns, reports.REPORT_COLUMNS_SQL, False),
    (jobs.count_hits_by_group, reports.HITS_BY_GROUP_SQL, False),
    (jobs.count_unique_visitors_by_country, reports.UNIQUE_VISITORS_BY_COUNTRY_SQL, False),
    (jobs.distinct_visitor_products, reports.DISTINCT_VISITOR_PRODUCTS_SQL, False),
    (jobs.top_countries_by_hits, reports.TOP_COUNTRIES_BY_HITS_SQL, False),
    (jobs.hits_by_channel_sorted, reports.HITS_BY_CHANNEL_SQL, False),
    (jobs.top_cities_by_visitors, reports.TOP_CITIES_BY_VISITORS_SQL, True),
    (jobs.unique_visitors_by_channel_and_country, reports.UNIQUE_VISITORS_BY_CHANNEL_AND_COUNTRY_SQL, False),
    (jobs.page_views_by_product, reports.PAGE_VIEWS_BY_PRODUCT_SQL, False),
    (jobs.unique_viewers_by_product, reports.UNIQUE_VIEWERS_BY_PRODUCT_SQL, False),
    (jobs.top_categories_by_views, reports.TOP_CATEGORIES_BY_VIEWS_SQL, False),
    (jobs.top_pages_by_hits, reports.TOP_PAGES_BY_HITS_SQL, True),
    (jobs.unique_transactions_by_channel, reports.UNIQUE_TRANSACTIONS_BY_CHANNEL_SQL, False),
    (jobs.visitors_per_product_category, reports.VISITORS_PER_PRODUCT_CATEGORY_SQL, False),
    (jobs.hits_per_visitor, reports.HITS_PER_VISITOR_SQL, False),
    (jobs.visits_per_visitor, reports.VISITS_PER_VISITOR_SQL, False),
    (jobs.dedup_lake_rows, reports.DISTINCT_ROWS_SQL, False),
    (jobs.lake_repeat_counts, reports.REPEAT_COUNTS_SQL, False),
    (jobs.first_hit_per_visit, reports.FIRST_HIT_PER_VISIT_SQL, False),
    (jobs.read_lake_snapshot, reports.LAKE_ROWS_SQL, False),
    (jobs.visit_summary, visits.VISIT_SUMMARY_SQL, False),
    (jobs.revenue_by_acquisition_channel, visits.REVENUE_BY_ACQUISITION_CHANNEL_SQL, False),
    (jobs.products_viewed_together, visits.PRODUCTS_VIEWED_TOGETHER_SQL, False),
    (jobs.page_hits, reports.PAGE_HITS_SQL, False),
    (jobs.daily_traffic, reports.DAILY_TRAFFIC_SQL, True),
    (jobs.ecommerce_funnel, reports.ECOMMERCE_FUNNEL_SQL, True),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, root_name, job, sql, ordered):
    from datadirs import data_dir

    root = data_dir(root_name)
    got = spark_rows(job(spark, root))
    want = duck_rows(duck(root), sql)
    if ordered:
        assert got == want
    else:
        assert_same_multiset(got, want)


def test_hits_by_channel_is_sorted_by_hits(spark, odd):
    hits = [r["hits"] for r in jobs.hits_by_channel_sorted(spark, odd).collect()]
    assert hits == sorted(hits, reverse=True)


def test_headline_schemas(spark, sf0001):
    assert jobs.report_traffic_totals(spark, sf0001).dtypes == [("product_views", "bigint"), ("unique_visitors", "bigint")]
    assert jobs.report_visitors_by_channel(spark, sf0001).dtypes == [("channelGrouping", "string"), ("unique_visitors", "bigint")]
    assert jobs.report_top_products_by_views(spark, sf0001).dtypes == [
        ("product_views", "bigint"), ("v2ProductName", "string"), ("rank", "int")]
    assert jobs.report_top_products_by_visitors(spark, sf0001).dtypes == [
        ("v2ProductName", "string"), ("unique_view_count", "bigint")]


def test_traffic_totals_small_cases(spark):
    # Made-up visitor ids for the test, one NULL.
    schema = "fullVisitorId string"
    rows = [("9000000000000000001",), ("9000000000000000002",), (None,)]
    r = reports.traffic_totals(spark.createDataFrame(rows, schema)).collect()[0]
    assert (r.product_views, r.unique_visitors) == (3, 2)
    r = reports.traffic_totals(spark.createDataFrame([], schema)).collect()[0]
    assert (r.product_views, r.unique_visitors) == (0, 0)


def test_rank_keeps_ties(spark):
    # Made-up products with view counts that tie at the fifth rank.
    counts = [9, 8, 7, 6, 5, 5, 4]
    rows = [(f"p{i}", "PAGE", "v") for i, n in enumerate(counts) for _ in range(n)]
    df = spark.createDataFrame(rows, "v2ProductName string, type string, fullVisitorId string")
    ranks = [r["rank"] for r in reports.top_products_by_views(df).collect()]
    assert ranks == [1, 2, 3, 4, 5, 5]


def test_null_visitor_counts_once_per_product(spark):
    # Made-up page hits: one visitor three times, a NULL visitor twice.
    rows = [("a", "x", "PAGE")] * 3 + [(None, "x", "PAGE")] * 2
    df = spark.createDataFrame(rows, "fullVisitorId string, v2ProductName string, type string")
    assert reports.top_products_by_visitors(df).collect()[0]["unique_view_count"] == 2


@pytest.mark.parametrize("job,exact_sql,key", [
    (jobs.approx_traffic_totals, reports.TRAFFIC_TOTALS_SQL, None),
    (jobs.approx_visitors_by_channel, reports.VISITORS_BY_CHANNEL_SQL, "channelGrouping"),
    (jobs.approx_unique_viewers_by_product, reports.UNIQUE_VIEWERS_BY_PRODUCT_SQL, "v2ProductName"),
])
def test_estimates_within_five_percent(spark, sf001, job, exact_sql, key):
    got = {tuple(r)[0] if key else None: tuple(r)[-1] for r in job(spark, sf001).collect()}
    want = {r[0] if key else None: r[-1] for r in duck(sf001).execute(exact_sql).fetchall()}
    assert set(got) == set(want)
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact


def test_estimated_top_products(spark, sf001):
    exact = dict(duck(sf001).execute(reports.UNIQUE_VIEWERS_BY_PRODUCT_SQL).fetchall())
    top = jobs.approx_top_products_by_visitors(spark, sf001).collect()
    k = sorted(exact.values(), reverse=True)[min(5, len(exact)) - 1]
    assert len(top) == min(5, len(exact))
    assert [r[1] for r in top] == sorted([r[1] for r in top], reverse=True)
    names = {r[0] for r in top}
    assert all(exact[n] >= 0.9 * k for n in names)
    assert all(n in names for n, e in exact.items() if e > 1.1 * k)


def test_daily_traffic_matches_sql(spark, odd):
    got = spark_rows(jobs.daily_traffic(spark, odd))
    assert got == duck_rows(duck(odd), reports.DAILY_TRAFFIC_SQL)


def test_daily_traffic_ignores_session_time_zone(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = spark_rows(jobs.daily_traffic(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tokyo == spark_rows(jobs.daily_traffic(spark, sf0001))


def test_headline_reports_equal_the_separate_reports(spark, odd):
    from hitlake.plans.exports import headline_reports

    lake = jobs.lake(spark, odd)
    got = {}
    for r in headline_reports(lake).collect():
        got.setdefault(r["report"], []).append((r["position"], r["label"], r["value"]))
    totals = reports.traffic_totals(lake).collect()[0]
    assert sorted(got["traffic_totals"]) == [(1, "product_views", totals[0]), (2, "unique_visitors", totals[1])]
    assert sorted(got["visitors_by_channel"]) == [
        (i + 1, r[0], r[1]) for i, r in enumerate(reports.visitors_by_channel(lake).collect())]
    assert sorted(got["top_products_by_views"]) == [
        (i + 1, r[1], r[0]) for i, r in enumerate(reports.top_products_by_views(lake).collect())]
    assert sorted(got["top_products_by_visitors"]) == [
        (i + 1, r[0], r[1]) for i, r in enumerate(reports.top_products_by_visitors(lake).collect())]
    plan = headline_reports(lake)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 0
