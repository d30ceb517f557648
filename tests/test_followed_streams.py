"""Jobs that follow streams, over several micro-batches and restarts."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

from hitlake.schema import LAKE_SCHEMA
from hitlake.streaming import jobs
from hitlake.streaming.changes import current_views

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)


def _hits(spark, rows):
    """Lake rows of (visitor, visitId, minute, channel, page, product)."""
    names = ("fullVisitorId", "visitId", "time", "channelGrouping", "pagePathLevel1", "v2ProductName", "type")
    full = [{**dict.fromkeys(LAKE_SCHEMA.names), **dict(zip(names, (v, i, None if m is None else START + m * MINUTE, c, p, n, "PAGE"), strict=True))} for v, i, m, c, p, n in rows]
    return spark.createDataFrame([tuple(r[c] for c in LAKE_SCHEMA.names) for r in full], LAKE_SCHEMA)


def test_visits_come_out_once_after_their_end(spark, scratch):
    batches = [
        [("a", 1, 0, "Direct", "/b", None), ("a", 1, 0, "Direct", "/a", None), ("a", 1, 30, "Email", "/c", None), (None, None, 5, None, "/n", None), ("x", 1, None, None, None, None)],
        [("a", 1, 61, "Email", "/d", None), ("b", 2, 70, "Email", "/e", None), (None, None, 20, None, "/m", None)],
        [("z", 9, 1000, None, None, None)],
        [("z", 9, 1001, None, None, None)],
    ]
    seen = []
    for rows in batches:
        _hits(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/lake")
        found = jobs.report_ended_visits(spark, f"{scratch}/lake", f"{scratch}/work", files=1)
        seen.append(Counter((r.fullVisitorId, r.visitId, (r.started - r.started.replace(hour=0, minute=0)) // MINUTE, (r.ended - r.started) // MINUTE, r.hits, r.channelGrouping, r.entry_page) for r in found.collect()))
    assert not seen[0]
    assert all(before <= after for before, after in zip(seen, seen[1:], strict=False))
    assert seen[-1] == Counter([("a", 1, 0, 30, 3, "Direct", "/a"), ("a", 1, 61, 0, 1, "Email", "/d"), ("b", 2, 70, 0, 1, "Email", "/e"), (None, None, 5, 15, 2, None, "/n")])


def test_only_changed_products_are_written(spark, scratch):
    batches = [[("a", 1, 0, None, None, "cup"), ("b", 1, 1, None, None, "cup"), ("a", 1, 2, None, None, None)], [("a", 1, 9, None, None, "hat")], [("a", 1, 10, None, None, "cup"), ("a", 1, None, None, None, "hat")]]
    for rows in batches:
        _hits(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/lake")
        changes = jobs.publish_view_changes(spark, f"{scratch}/lake", f"{scratch}/work", files=1)
    got = [(r.v2ProductName, r.new_views, r.product_views, None if r.latest_view is None else r.latest_view.minute) for r in changes.collect()]
    assert Counter(got) == Counter([("cup", 2, 2, 1), (None, 1, 1, 2), ("hat", 1, 1, 9), ("cup", 1, 3, 10), ("hat", 1, 2, None)])
    assert {tuple(r) for r in current_views(spark.read.parquet(f"{scratch}/work/views")).collect()} == {("cup", 3), ("hat", 2), (None, 1)}
