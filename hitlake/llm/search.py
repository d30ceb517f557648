"""Exact BM25 search for many queries at once, over shards of the documents.

Queries are scored many at a time: the impacts of a shard's common terms form a
table that is multiplied with the weights of all of them, and only rare terms are
looked up one by one. A part of the documents is searched first. The scores found
there are floors for the rest, so that few documents that are not results leave
their task. Term frequencies over all documents weigh the terms, so that scores of
different shards compare, and the best of each shard merge to the exact result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlake.llm.rows import written
from hitlake.llm.words import words_of

K1, B = 1.2, 0.75
#: Documents of a shard at most, and queries sent to all shards at once.
SHARD, QUERIES = 5000, 8192
#: Terms in a shard's table at most; each is in more than one of RARE documents.
COMMON, RARE = 512, 50
#: One of so many documents is searched first.
FIRST = 8

#: ASCII letters in lower case, digits as they are, other ASCII signs as spaces.
_SIGNS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term hashes of a text, sorted, and how often each occurs."""
    return np.unique(words_of((text or "").encode().translate(_SIGNS))[2], return_counts=True)


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, and the index of the range each is from."""
    sizes = end - start
    source = np.repeat(np.arange(len(start)), sizes)
    return np.arange(len(source)) + np.repeat(start - np.cumsum(sizes) + sizes, sizes), source


class Shard:
    """Documents with their terms: a table of the impacts of common terms, and postings of all others."""

    def __init__(self, docs: pa.Array, texts: list[str | None], mean_length: float) -> None:
        found = [terms(t) for t in texts]
        lengths = np.array([n.sum() for _, n in found], float)
        doc = np.repeat(np.arange(len(found)), [len(t) for t, _ in found])
        term, often = np.concatenate([t for t, _ in found]), np.concatenate([n for _, n in found])
        impact = often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[doc] / mean_length))
        order = np.argsort(term, kind="stable")
        self.doc, self.impact = doc[order], impact[order]
        self.terms, first = np.unique(term[order], return_index=True)
        self.first = np.append(first, len(term))
        docs_with = np.diff(self.first)
        common = np.argsort(-docs_with, kind="stable")[:COMMON]
        common = common[docs_with[common] * RARE > len(texts)]
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(texts)))
        posts, row = _ranges(self.first[common], self.first[common + 1])
        self.common[row, self.doc[posts]] = self.impact[posts]
        self.place = np.empty(len(texts), int)
        self.place[pc.array_sort_indices(docs, null_placement="at_start").to_numpy()] = np.arange(len(texts))

    def scores(self, queries: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The score of every document for each query, given as terms and their weights."""
        weights, rare = np.zeros((len(queries), len(self.common))), []
        for own, (wanted, weight) in zip(weights, queries, strict=True):
            at = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
            known = self.terms[at] == wanted
            at, weight = at[known], weight[known]
            row = self.row[at]
            own[row[row >= 0]] = weight[row >= 0]
            at, weight = at[row < 0], weight[row < 0]
            posts, term = _ranges(self.first[at], self.first[at + 1])
            rare.append((self.doc[posts], weight[term] * self.impact[posts]))
        scores = weights @ self.common
        for own, (doc, part) in zip(scores, rare, strict=True):
            own += np.bincount(doc, part, len(own))
        return scores

    def best(self, scores: np.ndarray, floor: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k documents with the best scores, if these are at least `floor`, and their scores."""
        found = np.flatnonzero((scores > 0) & (scores >= floor - 1e-5))
        # Sums in another order differ in their last digits.
        scores = scores[found].round(6)
        if len(found) > k:
            good = scores >= np.partition(scores, -k)[-k]
            found, scores = found[good], scores[good]
        order = np.lexsort((self.place[found], -scores))[:k]
        return found[order], scores[order]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The k documents that match each query best: query_id, rank from 1, id and score.

    A query is a text of any length; `queries` has the same two columns as `docs`.
    Equal scores rank by id. Documents that share no term with a query are not
    results, so null and empty texts neither find nor are found.
    """
    source = docs.select(docs[id_col].alias("doc"), docs[text_col].alias("text"))
    asked = queries.select(queries[id_col].alias("query"), queries[text_col].alias("text"))
    doc_type, query_type = (df.schema[0].dataType.simpleString() for df in (source, asked))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many documents have each term; the term 0 counts documents, with their words."""
        for batch in batches:
            found = [terms(text.as_py()) for text in batch.column(0)]
            term, docs_with = np.unique(np.concatenate([t for t, _ in found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(term.view(np.int64), 0)), pa.array(np.append(docs_with, len(found))), pa.array(np.append(np.zeros(len(term), np.int64), sum(n.sum() for _, n in found)))], ["term", "docs", "words"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, text in zip(*batch.columns, strict=True):
                term, often = terms(text.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([query.as_py()] * len(term), batch.schema.field(0).type), pa.array(term.view(np.int64)), pa.array(often)], ["query", "term", "often"])

    frequencies = source.select("text").mapInArrow(count, "term bigint, docs bigint, words bigint").groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).checkpoint()
    total = frequencies.where("term = 0").first()
    if total is None or not total.words:
        return source.limit(0).select(F.lit(None).cast(query_type).alias("query_id"), F.lit(0).alias("rank"), F.col("doc").alias(id_col), F.lit(0.0).alias("score"))
    n, mean_length = total.docs, total.words / total.docs
    weight = F.col("often") * F.log(1 + (n - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    vectors = asked.mapInArrow(split, f"query {query_type}, term bigint, often bigint").join(frequencies.where("term != 0"), "term")
    vectors = vectors.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms")).checkpoint()

    def match(batches: Iterator[pa.RecordBatch], wanted: Broadcast) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SHARD):
                part = batch.slice(at, SHARD)
                index = Shard(part.column(0), part.column(1).to_pylist(), mean_length)
                if not len(index.terms):
                    continue
                for chunk in filter(len, wanted.value.to_batches(128)):
                    asked = [(x.values.field("term").to_numpy().view(np.uint64), x.values.field("weight").to_numpy()) for x in chunk.column("terms")]
                    found = [index.best(own, floor, k) for own, floor in zip(index.scores(asked), chunk.column("floor").to_numpy(), strict=True)]
                    query = np.repeat(np.arange(len(found)), [len(doc) for doc, _ in found])
                    doc, score = map(np.concatenate, zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([chunk.column("query").take(pa.array(query)), part.column(0).take(pa.array(doc)), pa.array(score)], ["query", "doc", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")

    def ranked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
        """The k best of some documents for each query, written to the checkpoint folder."""
        sent = docs.sparkSession.sparkContext.broadcast(wanted.toArrow())
        found = texts.mapInArrow(partial(match, wanted=sent), f"query {query_type}, doc {doc_type}, score double")
        result = written(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
        sent.destroy()
        return result

    # Most texts stay where they are. One block of queries after another is sent to all of them, and only the best are kept.
    few = source.where(F.pmod(F.xxhash64("doc"), F.lit(FIRST)) == 0).repartition(-(-n // (FIRST * SHARD)))
    tables = []
    blocks = -(-max(1, vectors.count()) // QUERIES)
    for block in range(blocks):
        wanted = vectors.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        floors = ranked(few, wanted.withColumn("floor", F.lit(0.0))).where(F.col("rank") == k).select(F.col("query").alias("known"), "score")
        found = ranked(source, wanted.join(floors, F.col("query") == F.col("known"), "left").select("query", "terms", F.coalesce("score", F.lit(0.0)).alias("floor")))
        tables.append(found.select(F.col("query").alias("query_id"), "rank", F.col("doc").alias(id_col), "score"))
    return reduce(DataFrame.unionByName, tables)
