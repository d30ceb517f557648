"""Streaming jobs over a whole catalog folder equal their SQL statement."""

from __future__ import annotations

import pytest

from hitlake.plans import reports
from hitlake.streaming import jobs
from hitlake.streaming.runner import await_all
from oracle import assert_same_multiset, duck, duck_rows, spark_rows

CASES = [
    (jobs.read_topic_messages, jobs.TOPIC_MESSAGES_SQL, False),
    (jobs.tail_lake_stream, reports.LAKE_ROWS_SQL, False),
    (jobs.append_lake_checkpointed, reports.LAKE_ROWS_SQL, False),
    (jobs.live_traffic_totals, reports.TRAFFIC_TOTALS_SQL, False),
    (jobs.live_visitors_by_channel, reports.VISITORS_BY_CHANNEL_SQL, True),
    (jobs.live_top_products_by_views, reports.TOP_PRODUCTS_BY_VIEWS_SQL, True),
    (jobs.live_top_products_by_visitors, reports.TOP_PRODUCTS_BY_VISITORS_SQL, True),
    (jobs.live_hits_by_channel, reports.HITS_BY_CHANNEL_SQL, False),
    (jobs.live_unique_visitors_by_country, reports.UNIQUE_VISITORS_BY_COUNTRY_SQL, False),
    (jobs.live_page_views_by_product, reports.PAGE_VIEWS_BY_PRODUCT_SQL, False),
    (jobs.live_unique_viewers_by_product, reports.UNIQUE_VIEWERS_BY_PRODUCT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_sql(spark, odd, job, sql, ordered):
    got = spark_rows(job(spark, odd))
    want = duck_rows(duck(odd), sql)
    if ordered:
        assert got == want
    else:
        assert_same_multiset(got, want)


def test_stream_ingest_equals_batch_ingest(spark, odd):
    from hitlake.plans import jobs as batch

    streamed = spark_rows(jobs.ingest_topic_to_lake(spark, odd))
    assert_same_multiset(streamed, spark_rows(batch.clean_messages_batch(spark, odd).drop("partition", "offset")))


def test_stream_dedup_jobs(spark, odd):
    distinct = spark.read.parquet(f"{odd}/hit_messages.parquet").select("value").distinct().count()
    assert jobs.stream_dedup_hits(spark, odd).count() == distinct
    assert jobs.stream_dedup_within_watermark(spark, odd).count() >= distinct


def test_start_live_reports_status(spark, odd):
    rows = {r["report"]: r["rows"] for r in jobs.start_live_reports(spark, odd).collect()}
    assert set(rows) == {"live_traffic_totals", "live_visitors_by_channel", "live_top_products_by_views",
                         "live_top_products_by_visitors"}
    assert rows["live_traffic_totals"] == 1


def test_quarantine_stream_beside_ingest(spark, odd, scratch):
    from hitlake.plans import jobs as batch
    from hitlake.sources.catalog import table_path

    topic = table_path(odd, "hit_messages")
    remap = batch.country_remap(spark, odd)
    await_all([jobs.start_ingest(spark, topic, remap, f"{scratch}/lake", f"{scratch}/ck-ingest"),
               jobs.start_quarantine(spark, topic, f"{scratch}/quarantine", f"{scratch}/ck-quarantine")])
    quarantined = spark_rows(spark.read.parquet(f"{scratch}/quarantine"))
    assert_same_multiset(quarantined, spark_rows(batch.quarantine_corrupt_messages(spark, odd)))
    lake = spark_rows(spark.read.parquet(f"{scratch}/lake"))
    assert_same_multiset(lake, spark_rows(batch.clean_messages_batch(spark, odd).drop("partition", "offset")))
