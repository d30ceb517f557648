"""Dropping resent messages with a state bounded by the messages' own time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from hitlake.operators.messages import value_digest

#: The state store that operators with a state of their own need.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Groups that the messages of a topic partition are dealt to.
BUCKETS = 16
#: Bytes by which payloads are told apart.
KEY = 40


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB; the session's setting is then put back."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _unpacked(payloads: bytes) -> set[bytes]:
    """The payload keys, KEY bytes each, joined in a value of the state."""
    return {bytes(payloads[at : at + KEY]) for at in range(0, len(payloads), KEY)}


class _Recent(StatefulProcessor):
    """Remembers the payloads of a group until all their copies lie `within` behind the newest message.

    Payloads are kept in slots of time, each one value of the state: a micro-batch
    reads and writes whole slots instead of one entry for each message.
    """

    def __init__(self, within: timedelta) -> None:
        self.within = within // timedelta(microseconds=1)
        self.slot = max(1, self.within // 8)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "slot bigint", "payloads binary")
        self.clock = handle.getValueState("clock", "newest bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # Rows come in no order, so those of a micro-batch are sorted before the first copy is chosen.
        batch = pd.concat(rows).sort_values("dedup_offset", kind="stable")
        slots = {slot: bytes(payloads) for (slot,), (payloads,) in self.seen.iterator()}
        known = {slot: _unpacked(payloads) for slot, payloads in slots.items()}
        payloads = batch["dedup_payload"]
        passes = ~payloads.duplicated() & ~payloads.isin(set().union(*known.values()))
        newest = int(batch["dedup_time"].max())
        if self.clock.exists():
            newest = max(newest, self.clock.get()[0])
        self.clock.update((newest,))
        # A payload is kept in the slot of its latest copy, and in earlier ones until they expire.
        latest = batch.groupby("dedup_payload", sort=False)["dedup_time"].max() // self.slot
        # Slots that end before this one have expired.
        oldest = (newest - self.within) // self.slot
        for slot, added in latest.groupby(latest):
            new = [payload for payload in added.index if payload not in known.get(slot, ())]
            if new and slot >= oldest:
                self.seen.updateValue((int(slot),), (slots.get(slot, b"") + b"".join(new),))
        for slot in slots:
            if slot < oldest:
                self.seen.removeKey((slot,))
        yield batch[passes].drop(columns=["dedup_partition", "dedup_bucket", "dedup_payload", "dedup_offset", "dedup_time"])

    def close(self) -> None:
        pass


def drop_recent_repeats(stream: DataFrame, within: timedelta = timedelta(hours=12), buckets: int = BUCKETS) -> DataFrame:
    """Pass messages but those whose payload was read before from the same partition.

    A payload is forgotten once all its copies lie `within` or more behind the
    newest timestamp of its partition, so the state holds the messages of that
    time and a little more, however long the stream runs. A first copy always
    passes, however late it comes; only copies that come later than that pass
    again. NULL payloads are equal. The stream needs the columns partition, offset,
    timestamp and value; start it under `rocksdb_state`.
    """
    payload = F.coalesce(value_digest(F.col("value")), F.lit(bytes(KEY)))
    keyed = stream.select("*", F.col("partition").alias("dedup_partition"), F.pmod(F.xxhash64("value"), F.lit(buckets)).alias("dedup_bucket"),
                          payload.alias("dedup_payload"), F.col("offset").alias("dedup_offset"), F.unix_micros("timestamp").alias("dedup_time"))
    return keyed.groupBy("dedup_partition", "dedup_bucket").transformWithStateInPandas(_Recent(within), stream.schema, "append", "none")
