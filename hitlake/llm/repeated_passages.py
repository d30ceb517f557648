"""Removing passages that occur earlier in the corpus, word for word.

A window is 20 consecutive words. Hashing every one would move the whole corpus,
so shorter word runs, the anchors, are hashed at a few positions only: those whose
number modulo a period is in a difference cover. Any two equal windows then have
an anchor at the same place within them. Where an anchor is found twice, its
surroundings are extended to full windows, and these are compared.

Both comparisons work alike: each task first settles what it can among its own
rows and sends one row of each hash on, so that a frequent passage costs one row
per task, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.llm.words import mix, runs, words_of

WINDOW = 20
#: Every number modulo PERIOD is a difference of two of these.
COVER = (0, 1, 3, 9)
PERIOD = 13
#: Words in an anchor: with this many, a window holds an anchor at each offset below PERIOD.
ANCHOR = WINDOW - PERIOD + 1
#: Hashes that a task compares at once.
CHUNK = 2_000_000

_NAMES = ["packet", "hash", "check", "doc", "at", "settled", "n"]
_SCHEMA = "packet int, hash binary, check binary, doc binary, at binary, settled binary, n bigint"
Rows = tuple[np.ndarray, ...]


def _packed(key: np.ndarray, rows: Rows, packets: int) -> pa.RecordBatch:
    """One row for all places whose key goes to the same partition, in order and as differences, which compress well."""
    packet = (key.view(np.uint64) % np.uint64(packets)).astype(np.int32)
    order = np.lexsort((rows[3], rows[2], packet))
    packet, rows = packet[order], [r[order] for r in rows]
    starts = np.flatnonzero(np.diff(packet, prepend=-1))
    bounds = list(zip(starts, [*starts[1:], len(packet)], strict=True))

    def column(values: np.ndarray, differences: bool) -> pa.Array:
        if not values.any():
            return pa.array([b""] * len(bounds), pa.binary())
        return pa.array([(np.diff(values[a:b], prepend=values.dtype.type(0)) if differences else values[a:b]).tobytes() for a, b in bounds], pa.binary())

    columns = [column(rows[0], False), column(rows[1], False), column(rows[2], True), column(rows[3].astype(np.int32), True), column(rows[4], False)]
    return pa.RecordBatch.from_arrays([pa.array(packet[starts]), *columns, pa.array([int(b - a) for a, b in bounds], pa.int64())], _NAMES)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Rows | None:
    """All places of a partition."""
    parts = []
    for batch in batches:
        for *values, n in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            hashes, check, doc, at, settled = (np.frombuffer(v, kind) if v else np.zeros(n, kind) for v, kind in zip(values, (np.int64, np.int32, np.int64, np.int32, bool), strict=True))
            parts.append((hashes, check, np.cumsum(doc), np.cumsum(at), settled))
    return tuple(np.concatenate(c) for c in zip(*parts, strict=True)) if parts else None


def _grouped(rows: Rows) -> tuple[Rows, np.ndarray]:
    """Rows ordered by hash and place, and the index of the first row of each one's hash."""
    order = np.lexsort((rows[3], rows[2], rows[1], rows[0]))
    rows = tuple(r[order] for r in rows)
    new = np.ones(len(order), bool)
    new[1:] = (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])
    return rows, np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))


def _repeated(rows: Rows, first: np.ndarray) -> np.ndarray:
    """Rows whose hash another place has too."""
    elsewhere = (rows[2] != rows[2][first]) | (rows[3] != rows[3][first])
    several = np.zeros(len(first), bool)
    several[first[elsewhere]] = True
    return several[first]


def _later(rows: Rows, first: np.ndarray) -> np.ndarray:
    """Rows whose hash an earlier place has."""
    return (rows[2] != rows[2][first]) | (rows[3] != rows[3][first])


def _settle(rows: Rows, chosen: Callable[[Rows, np.ndarray], np.ndarray]) -> Rows:
    """Mark rows that are chosen already; all but the first of each hash get a random hash, which spreads them."""
    rows, first = _grouped(rows)
    settled = chosen(rows, first)
    spare = first != np.arange(len(first))
    hashes = np.where(spare, mix((rows[0] + np.arange(len(first))).view(np.uint64)).view(np.int64), rows[0])
    return hashes, rows[1], rows[2], rows[3], settled


def _found(places: DataFrame, chosen: Callable[[Rows, np.ndarray], np.ndarray]) -> DataFrame:
    """For each document with any, the places `at` that are chosen among all rows of their hash."""
    partitions = _partitions(places)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := _unpacked(batches)) is not None:
            rows, first = _grouped(rows)
            keep = np.flatnonzero(rows[4] | chosen(rows, first))
            none = np.zeros(len(keep), np.int64)
            yield _packed(mix(rows[2][keep].view(np.uint64)), (none, none, rows[2][keep], rows[3][keep], none), partitions)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (rows := _unpacked(batches)) is not None:
            order = np.lexsort((rows[3], rows[2]))
            doc, at = rows[2][order], rows[3][order].astype(np.int32)
            starts = np.append(np.flatnonzero(np.append(True, doc[1:] != doc[:-1])), len(doc))
            for i in range(0, len(starts) - 1, 10_000):
                part = starts[i : i + 10_001]
                yield pa.RecordBatch.from_arrays([pa.array(doc[part[:-1]]), pa.array([at[a:b].tobytes() for a, b in zip(part, part[1:], strict=False)], pa.binary())], ["doc", "at"])

    found = places.repartitionById(partitions, "packet").mapInArrow(choose, _SCHEMA)
    return found.repartitionById(partitions, "packet").mapInArrow(gather, "doc bigint, at binary")


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hashed(docs: DataFrame, hashes: Callable[..., Rows | None], chosen: Callable[[Rows, np.ndarray], np.ndarray]) -> DataFrame:
    """Packed rows from `hashes`, which gives hash, check and place of what a document row holds."""
    partitions = _partitions(docs)

    def settled(parts: list[Rows]) -> pa.RecordBatch:
        rows = _settle(tuple(np.concatenate(c) for c in zip(*parts, strict=True)), chosen)
        return _packed(rows[0], rows, partitions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[Rows] = []
        held = 0
        for batch in batches:
            for doc, *values in zip(*batch.columns, strict=True):
                if (found := hashes(*values)) is not None and len(found[0]):
                    parts.append((found[0].view(np.int64), (found[1] >> np.uint64(32)).astype(np.uint32).view(np.int32), np.full(len(found[0]), doc.as_py()), found[2]))
                    held += len(found[0])
                    if held >= CHUNK:
                        yield settled(parts)
                        parts, held = [], 0
        if parts:
            yield settled(parts)

    return docs.mapInArrow(run, _SCHEMA)


def _anchors(text: pa.Scalar) -> Rows:
    found = runs(words_of(text.as_py().encode())[2], ANCHOR)
    at = np.flatnonzero(np.isin(np.arange(len(found)) % PERIOD, COVER))
    return found[at], np.zeros(len(at), np.uint64), at


def _windows(text: pa.Scalar, anchors: pa.Scalar, copied: pa.Scalar) -> Rows | None:
    """Windows around repeated anchors; none for copies of a whole text, whose first one speaks for all."""
    if copied.is_valid or not anchors.is_valid:
        return None
    words = words_of(text.as_py().encode())[2]
    near = np.zeros(len(words) + 1, np.int64)
    places = np.frombuffer(anchors.as_py(), np.int32)
    places = places[places < len(words)]  # a longer text may have the same id
    np.add.at(near, np.maximum(places - PERIOD + 1, 0), 1)
    np.add.at(near, places + 1, -1)
    at = np.flatnonzero(np.cumsum(near)[: max(0, len(words) - WINDOW + 1)])
    return runs(words, WINDOW)[at], runs(words, WINDOW, seed=1)[at], at


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, `n_words`, `n_removed`, and `text`, the kept words joined by one space.

    A word is removed if it lies in a window whose words also start at an earlier
    place: in a document with a smaller id, or further up in the same one. Words
    are runs of anything but ASCII white space. Ids must be integers; rows that
    repeat an id are taken as one document, and rows without an id, which have no
    place in the order, stay whole. Null texts have no words.
    """
    # A computed text, unlike a renamed column, is the same to Spark in both joins below, which then share one shuffle.
    source = docs.select(docs[id_col].cast("bigint").alias("doc"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    placed = source.where("doc IS NOT NULL")
    digests = placed.where("text != ''").select("doc", F.unhex(F.md5("text")).alias("digest"))
    original = digests.groupBy("digest").agg(F.min("doc").alias("original"), F.max("doc").alias("last")).where("last > original")
    copies = digests.join(original, "digest").where("doc > original").select("doc", "original").distinct()

    repeated = _found(_hashed(placed, _anchors, _repeated), _repeated).withColumnRenamed("at", "anchors")
    near = placed.join(repeated, "doc", "left").join(copies, "doc", "left").select("doc", "text", "anchors", "original")
    later = _found(_hashed(near, _windows, _later), _later).withColumnRenamed("at", "later")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, kept = [], [], []
            for text, starts, copied in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                words = text.as_py().encode().split()
                total.append(len(words))
                if copied.is_valid and len(words) >= WINDOW:
                    words = []
                elif starts.is_valid:
                    cover = np.zeros(len(words) + 1, np.int64)
                    places = np.frombuffer(starts.as_py(), np.int32)
                    places = places[places + WINDOW <= len(words)]
                    np.add.at(cover, places, 1)
                    np.add.at(cover, places + WINDOW, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                gone.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())], ["doc", "n_words", "n_removed", "text"])

    marked = placed.join(later, "doc", "left").join(copies, "doc", "left").select("doc", "text", "later", "original")
    nowhere = source.where("doc IS NULL").select("doc", "text", F.lit(None).cast("binary").alias("later"), F.lit(None).cast("bigint").alias("original"))
    return marked.unionByName(nowhere).mapInArrow(remove, "doc bigint, n_words bigint, n_removed bigint, text string").withColumnRenamed("doc", id_col)
