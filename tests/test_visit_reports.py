"""Reports on visits and visitors against SQL over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from datadirs import data_dir
from hitlake.plans import jobs, visitor_days, visits
from hitlake.plans.visitor_days import add_visitor_days, stored_days, visitors_in_ranges
from oracle import duck, duck_rows, spark_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.ordered_shopping_funnel, visits.ORDERED_SHOPPING_FUNNEL_SQL), (jobs.visitor_retention, visits.VISITOR_RETENTION_SQL), (jobs.visitors_for_date_ranges, visitor_days.VISITORS_BY_TRAILING_DAYS_SQL)])
def test_report_matches_sql(spark, tables, job, sql):
    root = data_dir(tables)
    assert Counter(spark_rows(job(spark, root))) == Counter(duck_rows(duck(root), sql))


def test_funnel_without_buyers(spark):
    none = jobs.lake(spark, data_dir("sf0.001")).where("false")
    assert [tuple(r) for r in visits.ordered_shopping_funnel(none).collect()] == [(1, 2, 0), (2, 3, 0), (3, 5, 0), (4, 6, 0)]


def test_visitor_store_takes_hits_in_any_order_and_twice(spark, odd, scratch):
    lake = jobs.lake(spark, odd)
    loads = [lake.where("visitId % 3 = 1"), lake.where("visitId % 3 = 2 OR visitId IS NULL"), lake.where("visitId % 3 = 1"), lake.where("visitId % 3 = 0")]
    for hits in loads:
        add_visitor_days(hits, f"{scratch}/store")
    days = sorted(r.day for r in stored_days(spark, f"{scratch}/store").collect())
    seen = defaultdict(set)
    for r in lake.where("time IS NOT NULL").select("time", "fullVisitorId").collect():
        seen[r.time.date()].add(r.fullVisitorId)
    assert days == sorted(seen)
    early = days[0].replace(year=2020)
    ranges = [(days[0], days[-1]), (early, days[3]), (early, early), (days[5], days[5]), (days[5], days[4])]
    got = {(r.from_day, r.to_day): r.visitors for r in visitors_in_ranges(spark.createDataFrame(ranges * 2, "from_day date, to_day date"), f"{scratch}/store").collect()}
    assert got == {(a, b): len(set().union(*(v for d, v in seen.items() if a <= d <= b)) - {None}) for a, b in ranges}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quantiles_are_within_two_percent(spark, tables):
    root = data_dir(tables)
    rows = duck(root).execute(f"""
        SELECT v.channelGrouping, CAST(v.started AS DATE), t.seconds FROM ({visits.VISIT_SUMMARY_SQL}) v
        JOIN (SELECT fullVisitorId, visitId, max(timeOnSite) FILTER (isfinite(timeOnSite)) AS seconds FROM session_lake GROUP BY ALL) t
          ON v.fullVisitorId IS NOT DISTINCT FROM t.fullVisitorId AND v.visitId IS NOT DISTINCT FROM t.visitId
        WHERE v.started IS NOT NULL AND t.seconds IS NOT NULL""").fetchall()
    groups = defaultdict(list)
    for channel, day, seconds in rows:
        groups[channel, day].append(seconds)
        groups[channel, None].append(seconds)
    got = jobs.time_on_site_quantiles(spark, root).collect()
    assert {(r.channelGrouping, r.day): r.visits for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        values = groups[r.channelGrouping, r.day]
        for share, value in ((0.5, r.median_seconds), (0.95, r.p95_seconds)):
            assert sum(x < value for x in values) <= (share + 0.02) * len(values)
            assert sum(x <= value for x in values) >= (share - 0.02) * len(values)
