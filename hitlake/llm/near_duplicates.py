"""Groups of nearly equal documents, by MinHash signatures and a multi-index Hamming join.

A document is the set of its word shingles, and its signature holds the least of
each of 32 hashes over that set. Two signatures that differ in at most 15 places
differ at most once in one of their 8 chunks, so leaving out each place of each
chunk in turn gives 32 keys of which such a pair shares one. Of documents with a
similarity of 0.8, one pair in 7000 differs in more places; most of these share a
key all the same and are compared too, so that about one pair in a million is missed.

Documents that share keys form families, whose full shingle sets are then
compared. Large families are compared in blocks, so that no task holds one whole.
Documents with a common key are only put in one family if they differ in at most 20
places and their sets are of similar size, or if others link them. Texts that merely
have a line in common therefore do not gather in families that grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.llm.components import connected_components
from hitlake.llm.rows import mapped, written
from hitlake.llm.words import runs, words_of

PLACES = 32
CHUNKS = 8
#: Places in which signatures of a pair may differ: one for each chunk, and one less than another.
DISTANCE = 2 * CHUNKS - 1
#: Places in which a pair that shares a key may differ and still be compared on full sets.
FARTHEST = 20
#: Signatures that share a key are compared at once up to this number, and in blocks beyond it.
NARROW = 32
#: Documents of a family in a block.
BLOCK = 256

_FACTORS = np.random.default_rng(3).integers(0, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, A-Z in lower case; the whole text if it has fewer words."""
    hashes = words_of((text or "").encode().lower())[2]
    return np.unique(runs(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def signature(found: np.ndarray) -> np.ndarray:
    """The least of each hash over a set of shingles."""
    least = np.full(PLACES, (1 << 32) - 1, np.uint64)
    for at in range(0, len(found), 1024):
        np.minimum(least, ((found[at : at + 1024, None] * _FACTORS) >> np.uint64(32)).min(0), out=least)
    return least.astype(np.uint32)


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets share at least `percent` of their union: a square of booleans."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often > 1
    keep = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
    np.fill_diagonal(linked, True)  # shingles of one set alone were left out
    return linked


def _stars(linked: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document that is not the first of its component among `linked`, and that first one."""
    label = np.arange(len(docs))
    while True:
        new = np.where(linked, label[None, :], len(docs)).min(1)
        new = np.minimum(label, new[new])
        if (new == label).all():
            break
        label = new
    rest = np.flatnonzero(label != np.arange(len(docs)))
    return docs[rest], docs[label[rest]]


def _prints(docs: DataFrame, words: int) -> DataFrame:
    """doc, shingle count, two hashes of the whole set, and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), words) for text in batch.column(1)]
            whole = [[int(runs(s, 1, seed).sum(dtype=np.uint64).view(np.int64)) for s in sets] for seed in (5, 6)]
            signs = [signature(s).view(np.int32) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole[0]), pa.array(whole[1]), pa.array(signs, pa.list_(pa.int32()))], ["doc", "n_shingles", "whole", "check", "signature"])

    return mapped(docs, run, "doc bigint, n_shingles bigint, whole bigint, check bigint, signature array<int>")


def _alike(sizes: np.ndarray, signs: np.ndarray, percent: int) -> np.ndarray:
    """Which documents may share `percent` of their shingles, by set size and signature: a square of booleans."""
    apart = np.zeros((len(sizes), len(sizes)), np.int8)
    for place in signs.T:
        apart += place[:, None] != place[None]
    return (apart <= FARTHEST) & (100 * np.minimum(sizes[:, None], sizes[None]) >= percent * np.maximum(sizes[:, None], sizes[None]))


def _close(buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in arrays of (doc, n_shingles, signature) that may be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for members in batch.column(0):
                docs, sizes = (members.values.field(c).to_numpy() for c in ("doc", "n_shingles"))
                signs = members.values.field("signature").flatten().to_numpy().reshape(len(docs), PLACES)
                a, b = np.nonzero(np.triu(_alike(sizes, signs, percent), 1))
                left.append(docs[a])
                right.append(docs[b])
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return mapped(buckets, run, "a bigint, b bigint")


def _close_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents of a key (key, head, doc, n_shingles, signature) that may be similar.

    Most near copies are close to the first document of their key. Only the others
    are compared with all documents of the key, block by block.
    """
    first = members.where("doc = head").select("key", F.col("n_shingles").alias("first_size"), F.col("signature").alias("first_signature"))
    apart = F.expr("aggregate(zip_with(signature, first_signature, (x, y) -> IF(x = y, 0, 1)), 0, (n, d) -> n + d)")
    similar = (apart <= FARTHEST) & (100 * F.least("n_shingles", "first_size") >= percent * F.greatest("n_shingles", "first_size"))
    members = members.join(first, "key").select("key", "head", "doc", "n_shingles", "signature", similar.alias("near")).checkpoint()
    parts = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.ceil(F.count_if(~F.col("near")) / BLOCK).cast("int").alias("parts")).where("parts > 0")
    open_ = members.join(parts, "key")
    rest = open_.where("NOT near").withColumn("low", F.pmod(F.xxhash64("doc", F.lit(1)), F.col("parts")).cast("int")).withColumn("high", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    every = open_.withColumn("low", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("high", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))

    def compare(group: pa.Table) -> pa.Table:
        ids, at = np.unique(group["doc"].to_numpy(), return_index=True)
        signs = group["signature"].combine_chunks().flatten().to_numpy().reshape(-1, PLACES)
        a, b = _stars(_alike(group["n_shingles"].to_numpy()[at], signs[at], percent), ids)
        return pa.table({"a": a, "b": b})

    found = rest.unionByName(every).select("key", "low", "high", "doc", "n_shingles", "signature").groupBy("key", "low", "high").applyInArrow(compare, "a bigint, b bigint")
    return members.where("near").select(F.col("doc").alias("a"), F.col("head").alias("b")).unionByName(found)


def _families(classes: DataFrame, percent: int) -> DataFrame:
    """doc and family of all documents (doc, n_shingles, signature) that may be similar to another: any two that are, are in one family."""
    size = PLACES // CHUNKS
    keys = [F.xxhash64(F.lit(chunk * size + out), *(F.col("signature")[chunk * size + i] for i in range(size) if i != out)) for chunk in range(CHUNKS) for out in range(size)]
    keyed = classes.select("doc", F.explode(F.array(*keys)).alias("key"))
    buckets = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("head")).where("n > 1")
    members = keyed.join(buckets, "key").checkpoint()
    narrow = members.where(F.col("n") <= NARROW).join(classes, "doc").groupBy("key").agg(F.collect_list(F.struct("doc", "n_shingles", "signature")).alias("members"))
    links = _close(narrow.select("members"), percent)
    wide = members.where(F.col("n") > NARROW)
    if not wide.isEmpty():
        links = links.unionByName(_close_in_blocks(wide.join(classes, "doc"), percent))
    return connected_components(links).select(F.col("node").alias("doc"), F.col("component").alias("family"))


def _compared(docs: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (family, a, b) that connect the similar documents of each group, on full shingle sets.

    `placed` names the groups, by family and two numbers, that each document is compared in.
    """
    groups = written(placed.distinct().groupBy("doc", "family").agg(F.collect_list(F.struct("low", "high")).alias("groups")))
    # The ids alone are small enough to leave most texts where they are.
    docs = docs.join(written(groups.select("doc")), "doc", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), *batch.columns[2:]], ["doc", "shingles", *batch.schema.names[2:]])

    def compare(group: pa.Table) -> pa.Table:
        ids, at = np.unique(group["doc"].to_numpy(), return_index=True)
        found = group["shingles"].to_pylist()
        a, b = _stars(linked_pairs([np.frombuffer(found[i], np.uint64) for i in at], percent), ids)
        return pa.table({"family": np.full(len(a), group["family"][0].as_py()), "a": a, "b": b})

    known = mapped(docs.join(groups, "doc").select("doc", "text", "family", "groups"), sets, "doc bigint, shingles binary, family bigint, groups array<struct<low: int, high: int>>")
    return known.select("doc", "shingles", "family", F.inline("groups")).groupBy("family", "low", "high").applyInArrow(compare, "family bigint, a bigint, b bigint")


def _links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents connected by similar pairs.

    Each block of a large family is compared with the first one, which joins most
    near copies. After that only documents apart from the largest group of their
    family are compared with the other blocks.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
    partners = F.when(F.col("block") > 0, F.array("block")).otherwise(F.sequence(F.least(F.lit(1), F.col("blocks") - 1), F.col("blocks") - 1))
    links = _compared(docs, members.select("doc", "family", F.lit(0).alias("low"), F.explode(partners).alias("high")), words, percent).checkpoint()
    large = members.where("blocks > 2").checkpoint()
    if large.isEmpty():
        return links.select("a", "b")

    joined = connected_components(links.join(large.select("family").distinct(), "family", "left_semi").select("a", "b"))
    groups = large.join(joined, F.col("doc") == F.col("node"), "left").select("doc", "family", "block", "blocks", F.coalesce("component", "doc").alias("component")).checkpoint()
    largest = groups.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.max("n").alias("most"))
    parts = largest.where("n > most").select("family", "largest", F.ceil((F.col("n") - F.col("most")) / BLOCK).cast("int").alias("parts"))
    open_ = groups.join(parts, "family")
    apart = open_.where("component != largest").select("doc", "family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("low"), F.pmod(F.xxhash64("doc", F.lit(1)), F.col("parts")).cast("int").alias("high"))
    stay = open_.select("doc", "family", F.col("block").alias("low"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("high"))
    return links.select("a", "b").unionByName(_compared(docs, apart.unionByName(stay), words, percent).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, `n_shingles` and `component_id`, the least id it is linked to in any number of steps.

    Two documents are linked if their shingle sets share at least `percent` of
    their union. Documents without words are linked with nothing. Ids must be
    integers; rows that repeat an id are taken as copies of one document. A row
    without an id gets the component of an equal text, or null if there is none.
    """
    source = docs.select(docs[id_col].cast("bigint").alias("doc"), docs[text_col].alias("text"))
    prints = _prints(source, words).checkpoint()
    classes = prints.where("n_shingles > 0 AND doc IS NOT NULL").groupBy("n_shingles", "whole", "check").agg(F.min("doc").alias("first"), F.min_by("signature", "doc").alias("signature")).checkpoint()
    families = _families(classes.select(F.col("first").alias("doc"), "n_shingles", "signature"), percent)
    linked = connected_components(_links(source, families, words, percent))
    named = classes.join(linked, classes["first"] == linked["node"], "left").select("n_shingles", "whole", "check", F.coalesce("component", "first").alias("component"))
    return prints.drop("signature").join(named, ["n_shingles", "whole", "check"], "left").select(F.col("doc").alias(id_col), "n_shingles", F.coalesce("component", "doc").alias("component_id"))
