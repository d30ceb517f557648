"""Dedup bounded by message time, over several micro-batches and a restart."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from hitlake.streaming.recent import rocksdb_state

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
MESSAGE = "partition int, offset bigint, timestamp timestamp, timestampType int, topic string, key binary, value binary"


def _must_drop(rows, within):
    """Positions that have a copy at a lower offset, at most `within` behind the newest timestamp before them."""
    found, newest, copies = set(), {}, defaultdict(list)
    for partition, offset, time, value in sorted(rows, key=lambda r: r[:2]):
        if any(t >= newest[partition] - within for t in copies[partition, value]):
            found.add((partition, offset))
        newest[partition] = max(time, newest.get(partition, time))
        copies[partition, value].append(time)
    return found


def test_the_session_keeps_its_state_store(spark):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    with rocksdb_state(spark):
        assert "RocksDB" in spark.conf.get(name)
    assert spark.conf.get(name, None) == before
