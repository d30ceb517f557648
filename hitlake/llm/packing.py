"""Packing token sequences into training contexts of several lengths.

A document's tokens fill whole contexts of the longest size first. What is left
goes to the shortest context size that holds it. Each size packs its own pieces,
the largest that fits first; gaps take pieces of the shorter sizes, and only the
last gap of a sequence is closed by cutting a piece. So every sequence is full,
but for the very last ones. Sequences of one size form steps of equal token
counts.

Each Spark task packs the documents it reads. The few tokens it cannot place,
fewer than the shortest context, are packed together with those of other tasks.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlake.llm.rows import mapped
from hitlake.llm.tokens import word_encoder
from hitlake.sources.catalog import run_dir

CONTEXTS = (256, 512, 1024, 2048)
#: Tokens in a training step.
STEP_TOKENS = 16 * 2048
#: The id that ends each document.
END = (1).to_bytes(4, "little")
#: A context size packs once it has pieces for so many sequences; more give closer fits.
WAITING = 16
#: Tasks whose last tokens are packed together.
TOGETHER = 64


class Piece(NamedTuple):
    length: int
    start: int
    doc: object
    doc_tokens: int
    ids: bytes

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (self._replace(length=length, ids=self.ids[: 4 * length]),
                self._replace(length=self.length - length, start=self.start + length, ids=self.ids[4 * length :]))


class Packer:
    """Packs pieces as they come; `placed` gets (piece, context, sequence number, offset)."""

    def __init__(self, contexts: tuple[int, ...]) -> None:
        self.contexts = tuple(sorted(contexts))
        self.waiting: dict[int, list[Piece]] = {c: [] for c in self.contexts}
        self.tokens = dict.fromkeys(self.contexts, 0)
        self.sequences = dict.fromkeys(self.contexts, 0)
        self.placed: list[tuple[Piece, int, int, int]] = []

    def add(self, piece: Piece) -> None:
        longest = self.contexts[-1]
        while piece.length >= longest:
            head, piece = piece.cut(longest)
            self.placed.append((head, longest, self._number(longest), 0))
        if piece.length:
            context = next(c for c in self.contexts if piece.length <= c)
            insort(self.waiting[context], piece, key=lambda p: p.length)
            self.tokens[context] += piece.length
            while self.tokens[context] >= WAITING * context:
                self._fill(context)

    def _number(self, context: int) -> int:
        self.sequences[context] += 1
        return self.sequences[context] - 1

    def _take(self, context: int, at: int) -> Piece:
        piece = self.waiting[context].pop(at)
        self.tokens[context] -= piece.length
        return piece

    def _fill(self, context: int) -> None:
        """One full sequence from pieces that wait for this size, then for shorter ones, then for any."""
        number, offset = self._number(context), 0
        while gap := context - offset:
            for size in (c for c in reversed(self.contexts) if c <= context):
                if at := bisect_right(self.waiting[size], gap, key=lambda p: p.length):
                    piece = self._take(size, at - 1)
                    break
            else:
                size = next(c for c in reversed(self.contexts) if self.waiting[c])
                piece, rest = self._take(size, -1).cut(gap)
                self.add(rest)
            self.placed.append((piece, context, number, offset))
            offset += piece.length

    def finish(self) -> list[Piece]:
        """Fill what sequences the waiting tokens are enough for; return the pieces left."""
        for context in reversed(self.contexts):
            while sum(self.tokens.values()) >= context:
                self._fill(context)
        return [piece for c in self.contexts for piece in self.waiting[c]]


def _pieces(contexts: tuple[int, ...], last: bool):
    """Packs batches of pieces (doc, start, doc_tokens, ids); unplaced ones get no context unless it is the last round."""
    names = ["doc", "start", "doc_tokens", "ids", "task", "context", "number", "offset"]

    def rows(found: list[tuple], docs: pa.DataType, task: int) -> pa.RecordBatch:
        columns = [pa.array([p.doc for p, *_ in found], docs), pa.array([p.start for p, *_ in found], pa.int64()), pa.array([p.doc_tokens for p, *_ in found], pa.int64()), pa.array([p.ids for p, *_ in found], pa.binary()),
                   pa.array([task] * len(found), pa.int64()), *(pa.array([x[i] for x in found], pa.int64()) for i in (1, 2, 3))]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, task, kind = Packer(contexts), TaskContext.get().partitionId(), None
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, start, count, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                packer.add(Piece(len(ids) // 4, start, doc, count, ids))
                if len(packer.placed) >= 2000:
                    yield rows(packer.placed, kind, task)
                    packer.placed = []
        if kind is None:
            return
        left, offset = packer.finish(), 0
        if last and left:
            number = packer.sequences[contexts[-1]]
            for piece in left:
                packer.placed.append((piece, contexts[-1], number, offset))
                offset += piece.length
        yield rows(packer.placed, kind, task)
        if not last:
            yield rows([(piece, None, None, None) for piece in left], kind, task)

    return run


def pack(docs: DataFrame, vocabulary: str, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize and pack documents; one row per piece, each token id in exactly one.

    `start` and `length` tell where the piece lies in its document of
    `doc_tokens` ids, `sequence_id` and `offset` where it is packed, `context` the
    sequence's length, `step` the training step, and `ids` the little-endian
    unsigned 32-bit ids. Every document ends with id 1, so a null or empty text is
    that id alone. Repeated rows are packed each. `vocabulary` must be a path that
    every executor can read. The token files stay under the checkpoint folder.
    """
    spark = docs.sparkSession
    source = docs.select(docs[id_col].alias("doc"), docs[text_col].alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    schema = f"doc {kind}, start bigint, doc_tokens bigint, ids binary, task bigint, context bigint, number bigint, offset bigint"
    contexts = tuple(sorted(contexts))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)

        def encoded() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = [encoder.encode(text or "") + END for text in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([0] * len(ids), pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc", "start", "doc_tokens", "ids"])

        return _pieces(contexts, last=False)(encoded())

    run = run_dir(spark, "packed")
    mapped(source, encode, schema).write.option("compression", "zstd").parquet(f"{run}/tasks")
    packed = spark.read.parquet(f"{run}/tasks")
    left = packed.where("context IS NULL").repartition(F.expr(f"task DIV {TOGETHER}")).select("doc", "start", "doc_tokens", "ids")
    mapped(left, _pieces(contexts, last=True), schema).write.option("compression", "zstd").parquet(f"{run}/rest")
    pieces = packed.where("context IS NOT NULL").withColumn("round", F.lit(0)).unionByName(spark.read.parquet(f"{run}/rest").withColumn("round", F.lit(1)))

    # One row per task and size: number the sequences through.
    counts = pieces.groupBy("context", "round", "task").agg((F.max("number") + 1).alias("n"))
    order = Window.orderBy(F.desc("context"), "round", "task").rowsBetween(Window.unboundedPreceding, -1)
    same = Window.partitionBy("context").orderBy("round", "task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("context", "round", "task", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("first"), F.coalesce(F.sum("n").over(same), F.lit(0)).alias("nth"))
    # Read back from a file, the numbers have a known size, by which Spark chooses the join before it moves any tokens.
    before.write.parquet(f"{run}/numbers")
    return pieces.join(spark.read.parquet(f"{run}/numbers"), ["context", "round", "task"]).select(
        F.col("doc").alias(id_col), "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), "doc_tokens", (F.col("first") + F.col("number")).alias("sequence_id"), "offset", "context",
        F.expr(f"(nth + number) * context DIV {step_tokens}").alias("step"), "ids")
