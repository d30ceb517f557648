"""Streams equal batch: several micro-batches, a restart midway, and no row twice."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute import decode, norm
from hitlake.plans import reports
from hitlake.schema import LAKE_COLUMNS
from hitlake.sources.lake import append_lake, read_lake
from hitlake.streaming import live
from hitlake.streaming.runner import await_all, read_snapshot, start_report, start_reports
from oracle import assert_same_multiset, spark_rows

ONE_FILE = {"maxFilesPerTrigger": "1"}


def _split(df, folder, parts: int, column: str, salt: str = ""):
    """Write ``df`` as ``parts`` files in ``folder``; returns the file-group paths in order."""
    paths = []
    bucket = F.abs(F.xxhash64(F.col(column), F.lit(salt))) % parts
    for i in range(parts):
        path = f"{folder}/part{i}"
        df.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, source_paths, folder, upto):
    for i, src in enumerate(source_paths[:upto]):
        target = f"{folder}/f{i}"
        if not _exists(target):
            spark.read.parquet(src).coalesce(1).write.parquet(target)


def _exists(path):
    import os

    return os.path.exists(path)


@pytest.fixture()
def lake_parts(spark, odd, scratch):
    lake = spark.read.parquet(f"{odd}/session_lake.parquet").select(*LAKE_COLUMNS)
    return lake, _split(lake.withColumn("_r", F.monotonically_increasing_id()), f"{scratch}/src", 3, "_r")


def _lake_stream(spark, folder):
    # Files land in subfolders; the stream reads them recursively.
    return read_lake(spark, folder, streaming=True, recursiveFileLookup="true", **ONE_FILE).select(*LAKE_COLUMNS)


BATCH = {
    "live_traffic_totals": (reports.traffic_totals, False),
    "live_visitors_by_channel": (reports.visitors_by_channel, True),
    "live_top_products_by_views": (reports.top_products_by_views, True),
    "live_top_products_by_visitors": (reports.top_products_by_visitors, True),
}


def test_live_reports_survive_restart(spark, lake_parts, scratch):
    lake, parts = lake_parts
    inbox = f"{scratch}/inbox"
    for upto in (2, 3, 3):
        _stage(spark, [p for p in parts], inbox, upto)
        reps = [make(_lake_stream(spark, inbox)) for make in live.LIVE_REPORTS.values()]
        await_all(start_reports(reps, f"{scratch}/reports").values())
    for r in reps:
        got = spark_rows(read_snapshot(spark, r, f"{scratch}/reports/{r.name}/snapshot"))
        batch, ordered = BATCH[r.name]
        want = spark_rows(batch(lake))
        assert got == want if ordered else Counter(got) == Counter(want)


@pytest.mark.parametrize("make,batch", [
    (live.live_hits_by_channel, reports.hits_by_channel),
    (live.live_unique_visitors_by_country, reports.unique_visitors_by_country),
    (live.live_page_views_by_product, reports.page_views_by_product),
    (live.live_unique_viewers_by_product, reports.unique_viewers_by_product),
])
def test_other_live_reports_equal_batch(spark, lake_parts, scratch, make, batch):
    lake, parts = lake_parts
    inbox = f"{scratch}/inbox"
    for upto in (1, 3):
        _stage(spark, parts, inbox, upto)
        rep = make(_lake_stream(spark, inbox))
        await_all([start_report(rep, f"{scratch}/snap", f"{scratch}/ck")])
    assert_same_multiset(spark_rows(read_snapshot(spark, rep, f"{scratch}/snap")), spark_rows(batch(lake)))


def test_traffic_totals_before_any_row(spark, scratch, lake_parts):
    import os

    os.makedirs(f"{scratch}/empty")
    rep = live.live_traffic_totals(_lake_stream(spark, f"{scratch}/empty"))
    await_all([start_report(rep, f"{scratch}/snap", f"{scratch}/ck")])
    r = read_snapshot(spark, rep, f"{scratch}/snap").collect()[0]
    assert (r.product_views, r.unique_visitors) == (0, 0)


def test_append_lake_restart_adds_nothing(spark, lake_parts, scratch):
    lake, parts = lake_parts
    inbox = f"{scratch}/inbox"
    for upto in (1, 2, 3, 3):
        _stage(spark, parts, inbox, upto)
        await_all([append_lake(_lake_stream(spark, inbox), f"{scratch}/copy", f"{scratch}/ck")])
    assert_same_multiset(spark_rows(read_lake(spark, f"{scratch}/copy")), spark_rows(lake))


def _topic_parts(spark, odd, scratch):
    msgs = spark.read.parquet(f"{odd}/hit_messages.parquet")
    # Early and late offsets in separate files, so resent copies span micro-batches.
    half = msgs.groupBy("partition").agg(F.max("offset").alias("_m"))
    tagged = msgs.join(half, "partition").withColumn("_late", (F.col("offset") * 2 > F.col("_m")).cast("int"))
    paths = []
    for i in (0, 1):
        path = f"{scratch}/topic-src/{i}"
        tagged.where(F.col("_late") == i).drop("_m", "_late").coalesce(1).write.parquet(path)
        paths.append(path)
    return msgs, paths


def test_hourly_traffic_counts_every_hit(spark, scratch):
    import datetime as dt

    # Made-up hits: one is dated far ahead, one comes late, one has no time.
    rows = [("a", dt.datetime(2025, 3, 1, 10, 5)), ("b", dt.datetime(2099, 3, 1, 20, 0)),
            ("a", dt.datetime(2025, 3, 1, 11, 30)), ("c", dt.datetime(2025, 3, 1, 10, 55)), ("d", None)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], "fullVisitorId string, time timestamp").coalesce(1).write.parquet(f"{scratch}/in/f{i}")
    stream = read_lake(spark, f"{scratch}/in", streaming=True, recursiveFileLookup="true", **ONE_FILE)
    rep = live.live_hourly_traffic(stream.select("fullVisitorId", "time"))
    await_all([start_report(rep, f"{scratch}/snap", f"{scratch}/ck")])
    got = [(r.hour_start and (r.hour_start.year, r.hour_start.hour), r.hits, r.unique_visitors)
           for r in read_snapshot(spark, rep, f"{scratch}/snap").collect()]
    assert got == [((2025, 10), 2, 2), ((2025, 11), 1, 1), ((2099, 20), 1, 1), (None, 1, 1)]


def test_stop_between_write_and_commit_adds_no_row(spark, scratch):
    import glob
    import os

    spark.range(50).coalesce(1).write.parquet(f"{scratch}/in")

    def copy():
        stream = spark.readStream.schema("id long").parquet(f"{scratch}/in")
        await_all([append_lake(stream, f"{scratch}/lake", f"{scratch}/ck")])

    copy()
    # As if the process had stopped before the batch was committed: it runs again.
    for name in ("0", ".0.crc"):
        os.rename(f"{scratch}/ck/commits/{name}", f"{scratch}/{name}-taken")
    # And as if its only file had not been moved yet.
    (moved,) = glob.glob(f"{scratch}/lake/*.parquet")
    (staged,) = glob.glob(f"{scratch}/lake/_staging/*/*")
    os.rename(moved, f"{staged}/{os.path.basename(moved)}")
    copy()
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/lake").collect()) == list(range(50))


def test_first_failure_ends_all_reports(spark, scratch):
    spark.range(5).coalesce(1).write.parquet(f"{scratch}/in")

    def start(name, work):
        stream = spark.readStream.schema("id long").parquet(f"{scratch}/in")
        return stream.writeStream.foreachBatch(work).option("checkpointLocation", f"{scratch}/{name}").trigger(processingTime="1 second").start()

    def fail(batch, batch_id):
        raise ValueError("made to fail")

    healthy, failing = start("healthy", lambda batch, batch_id: None), start("failing", fail)
    with pytest.raises(RuntimeError, match="made to fail"):
        await_all([healthy, failing])
    assert not healthy.isActive


def test_live_report_echo_and_empty_folder(spark, scratch, lake_parts, capsys):
    import os

    lake, parts = lake_parts
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    rep = live.live_hits_by_channel(_lake_stream(spark, inbox))
    await_all([start_report(rep, f"{scratch}/snap", f"{scratch}/ck", echo=True)])
    assert read_snapshot(spark, rep, f"{scratch}/snap").count() == 0
    _stage(spark, parts, inbox, 3)
    await_all([start_report(live.live_hits_by_channel(_lake_stream(spark, inbox)), f"{scratch}/snap",
                            f"{scratch}/ck", echo=True)])
    assert "live_hits_by_channel, batch" in capsys.readouterr().out
    assert_same_multiset(spark_rows(read_snapshot(spark, rep, f"{scratch}/snap")),
                         spark_rows(reports.hits_by_channel(lake)))


@pytest.mark.parametrize("buckets", [1, 3])
def test_salted_distinct_keys_equal_batch(spark, lake_parts, scratch, buckets):
    lake, parts = lake_parts
    inbox = f"{scratch}/inbox"
    for upto in (1, 3):
        _stage(spark, parts, inbox, upto)
        keys = live.distinct_keys_stream(_lake_stream(spark, inbox), ["channelGrouping", "fullVisitorId"], buckets)
        await_all([append_lake(keys, f"{scratch}/out", f"{scratch}/ck")])
    got = spark_rows(spark.read.parquet(f"{scratch}/out"))
    assert_same_multiset(got, spark_rows(lake.select("channelGrouping", "fullVisitorId").distinct()))


def test_catch_up_in_steps_equals_the_batch_reports(spark, odd, scratch):
    from hitlake.streaming.jobs import catch_up_live_reports

    lake = spark.read.parquet(f"{odd}/session_lake.parquet").select(*LAKE_COLUMNS)
    early, late = lake.randomSplit([0.6, 0.4], seed=1)
    for part in (early, late):
        part.repartition(4).write.mode("append").parquet(f"{scratch}/lake")
        rows = catch_up_live_reports(spark, f"{scratch}/lake", f"{scratch}/reports", files=1)
    want = Counter()
    for name, metrics in [("traffic_totals", ["product_views", "unique_visitors"]), ("visitors_by_channel", ["unique_visitors"]),
                          ("top_products_by_views", ["product_views"]), ("top_products_by_visitors", ["unique_view_count"])]:
        for row in getattr(reports, name)(lake).collect():
            label = next((x for x in row if isinstance(x, str)), None)
            want.update((name, metric, label, row[metric]) for metric in metrics)
    assert Counter(tuple(r) for r in rows.collect()) == want
    # One batch for every file, four after each append.
    batches = spark.read.text(f"{scratch}/reports/live_traffic_totals/checkpoint/offsets/7").count()
    assert batches > 0
