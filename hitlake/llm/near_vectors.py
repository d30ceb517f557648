"""Groups of nearly equal embeddings, found through an inverted multi-index.

Each half of the vectors has its own small codebook, and each pair of codes is a
cell. A vector is stored in the cell of its two nearest codes and looks for others
there and in further cells, nearest first, until the wanted share of all pairs is
found. How far that is is measured: some vectors are compared with all others, and
each near pair tells how far its search would have had to go. Vectors that meet in
a cell are compared exactly.

Copies of a vector count as one with a weight. A crowded cell is stored in blocks,
each visited by all vectors that look into the cell, so that no task holds a cell whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.llm.components import connected_components
from hitlake.sources.catalog import run_dir

#: Vectors that the codebooks are made from, and those of them that are compared with all others.
SAMPLE, QUERIES = 16_384, 1024
#: Vectors of a cell on average, and of a block.
CELL, BLOCK = 512, 4096
#: Search distances that are told apart, up to the greatest that any pair can need.
STEPS = 1000


class Codebook:
    """Centres of clusters of half vectors."""

    def __init__(self, points: np.ndarray, size: int) -> None:
        codes = points[np.random.default_rng(5).permutation(len(points))[:size]]
        for _ in range(8):
            own = ((codes**2).sum(1) - 2 * points @ codes.T).argmin(1)
            order = np.argsort(own, kind="stable")
            found, first = np.unique(own[order], return_index=True)
            codes[found] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(points)))[:, None]
        squares = (codes**2).sum(1)
        self.codes = codes
        self.apart = np.maximum(squares[:, None] + squares - 2 * codes @ codes.T, 1e-12)

    def borders(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest code of each point, and its squared distance from the border of every code's region."""
        far = (self.codes**2).sum(1) - 2 * points @ self.codes.T
        own = far.argmin(1)
        return own, (far - far.min(1, keepdims=True)) ** 2 / (4 * self.apart[own])


class MultiIndex:
    """Cells for unit vectors, made from some of them."""

    def __init__(self, units: np.ndarray, cells: int) -> None:
        size = max(1, min(round(cells**0.5), len(units) // 8))
        self.books = [Codebook(half, size) for half in np.array_split(units, 2, axis=1)]
        self.size = size

    def places(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cell of each vector, and its squared distance from the borders of both halves' codes."""
        (a, first), (b, second) = (book.borders(half) for book, half in zip(self.books, np.array_split(units, 2, axis=1), strict=True))
        return a * self.size + b, first, second

    def distance(self, first: np.ndarray, second: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Squared distance of one vector from other cells."""
        return first[cells // self.size] + second[cells % self.size]

    def visits(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cell of each vector, then pairs of a vector and a further cell within reach.

        A cell is only visited from those with smaller numbers, so that each pair meets once.
        """
        own, first, second = self.places(units)
        who, a = np.nonzero(first <= reach)
        near = second <= reach
        times = near.sum(1)[who]
        b = np.nonzero(near)[1]
        start = np.cumsum(near.sum(1)) - near.sum(1)
        which = np.repeat(np.arange(len(who)), times)
        b = b[start[who][which] + np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)]
        who, cell = who[which], a[which] * self.size + b
        use = (cell > own[who]) & (first[who, a[which]] + second[who, b] <= reach)
        return own, who[use], cell[use]


def unit_vectors(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index and direction of each usable vector: of the given length, finite, with no null and not zero."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    if size is None:
        size = int(np.bincount(lengths).argmax()) if len(lengths) else 0
    at = np.flatnonzero(lengths == size) if size else np.zeros(0, np.int64)
    values = pc.list_flatten(column.take(pa.array(at))).to_numpy(zero_copy_only=False).astype(float).reshape(len(at), size)
    most = np.abs(values).max(1, initial=0)
    good = np.isfinite(values).all(1) & (most > 0)
    values = values[good] / most[good, None]
    return at[good], values / np.sqrt((values**2).sum(1, keepdims=True))


def _stars(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links between rows and columns: the first column in the component of each row and column; one more than there are if none."""
    column = np.arange(near.shape[1])
    while True:
        row = np.where(near, column, len(column)).min(1, initial=len(column))
        new = np.minimum(column, np.where(near, row[:, None], len(column)).min(0, initial=len(column)))
        if (new == column).all():
            return row, column
        column = new


def _links(ids: np.ndarray, roots: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from ids to the ids of their roots, without those that have none or are their own."""
    use = np.flatnonzero(roots < len(known))
    use = use[ids[use] != known[roots[use]]]
    return ids[use], known[roots[use]]


def near_vector_groups(vectors: DataFrame, least: float = 0.9, recall: float = 0.99, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: id, `n_links` and `component_id`, the least id it is linked to in any number of steps.

    Two vectors are linked if their cosine is at least `least`; of all such pairs,
    about `recall` are found, copies of a vector always, and no others. `n_links`
    counts the other vectors linked directly. Vectors that are null, empty or
    zero, hold a null or a number that is not finite, or have another length than
    most are linked with nothing. Ids must be integers; equal vectors with one id
    count as one, and a row without an id is alone and belongs to no component.
    """
    spark = vectors.sparkSession
    source = vectors.select(vectors[id_col].cast("bigint").alias("id"), vectors[vector_col].alias("vector"))
    kind = source.schema["vector"].dataType.simpleString()
    run = run_dir(spark, "near-vectors")
    total = source.count()

    # Codebooks from a sample of bounded size, chosen by hash.
    share = F.pmod(F.xxhash64("vector"), F.lit(max(1, total // SAMPLE)))
    sample = source.where((share == 0) & F.col("vector").isNotNull()).select("vector").limit(SAMPLE).toArrow().column(0).combine_chunks()
    sample = sample if isinstance(sample, pa.Array) else pa.concat_arrays(sample.chunks)
    units = np.unique(unit_vectors(sample)[1], axis=0)
    if not len(units):
        return source.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    size, index, queries = units.shape[1], MultiIndex(units, total // CELL), np.random.default_rng(9).permutation(units)[:QUERIES]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, _ = unit_vectors(batch.column(1), size)
            raw = pc.list_flatten(batch.column(1).take(pa.array(at))).to_numpy(zero_copy_only=False).reshape(len(at), size) + 0.0
            prints: list[bytes | None] = [None] * batch.num_rows
            for i, row in zip(at, raw, strict=True):
                prints[i] = blake2b(row.tobytes(), digest_size=16).digest()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.binary())], ["id", "vector", "digest"])

    known = source.mapInArrow(digest, f"id bigint, vector {kind}, digest binary")
    several = known.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first"), F.count_distinct("id").alias("n")).where("n > 1")
    several.write.parquet(f"{run}/copies")
    copies = spark.read.parquet(f"{run}/copies")
    classes = known.where("digest IS NOT NULL AND id IS NOT NULL").join(copies, "digest", "left").where("first IS NULL OR id = first").select("id", "vector", F.coalesce("n", F.lit(1)).alias("n"))

    farthest = 2 - 2 * least

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many near pairs with a query need each search distance, as negative numbers, and the vectors of each cell."""
        own, first, second = index.places(queries)
        needed, cells = np.zeros(STEPS + 1, np.int64), np.zeros(index.size**2, np.int64)
        for batch in batches:
            _, found = unit_vectors(batch.column(1), size)
            cell, *borders = index.places(found)
            cells += np.bincount(cell, minlength=len(cells))
            near = queries @ found.T
            for q, v in zip(*np.nonzero((near >= least) & (near < 1 - 1e-12)), strict=True):
                low = (first[q], second[q], cell[v]) if own[q] < cell[v] else (borders[0][v], borders[1][v], own[q])
                needed[min(STEPS, int(np.ceil(index.distance(*low) / farthest * STEPS)))] += own[q] != cell[v]
                needed[0] += own[q] == cell[v]
        keys, counts = np.concatenate([-np.arange(STEPS + 1) - 1, np.arange(len(cells))]), np.concatenate([needed, cells])
        yield pa.RecordBatch.from_arrays([pa.array(keys[counts > 0]), pa.array(counts[counts > 0])], ["key", "n"])

    classes.select("id", "vector").mapInArrow(measure, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).where(f"key < 0 OR n > {BLOCK}").write.parquet(f"{run}/measured")
    measured = spark.read.parquet(f"{run}/measured")
    needed = np.zeros(STEPS + 1)
    for row in measured.where("key < 0").collect():
        needed[-row.key - 1] = row.n
    reach = (np.searchsorted(np.cumsum(needed), recall * needed.sum()) if needed.any() else 0) / STEPS * farthest
    crowded = measured.where("key >= 0").select(F.col("key").alias("cell"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = unit_vectors(batch.column(1), size)
            own, who, cell = index.visits(found, reach)
            rows = batch.take(pa.array(np.concatenate([at, at[who]])))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.concatenate([own, cell])), pa.array(np.arange(rows.num_rows) >= len(own))], ["id", "vector", "n", "cell", "visitor"])

    placed = classes.mapInArrow(place, f"id bigint, vector {kind}, n bigint, cell bigint, visitor boolean").join(crowded, "cell", "left")
    # A vector is stored in one block of its cell and visits those before it; a visitor from outside visits all.
    block = F.when(F.col("visitor"), F.col("blocks") - 1).otherwise(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("last", F.coalesce(block, F.lit(0))).withColumn("block", F.explode(F.sequence(F.lit(0), "last"))).select("cell", "block", (F.col("visitor") | (F.col("block") < F.col("last"))).alias("visitor"), "id", "vector", "n")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Weights of the vectors linked to each, without a second id, and links that connect them."""
        ids, units, weights, links = np.zeros(0, np.int64), np.zeros((0, size)), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            outside = batch.column("visitor").to_numpy(zero_copy_only=False)
            for visitor in (False, True):
                part = batch.filter(pa.array(outside == visitor))
                for begin in range(0, part.num_rows, 1024):
                    rows = part.slice(begin, 1024)
                    new, found = rows.column("id").to_numpy(), unit_vectors(rows.column("vector"), size)[1]
                    often = rows.column("n").to_numpy()
                    if not visitor:
                        again = np.concatenate([[False], (new[1:] == new[:-1]) & (found[1:] == found[:-1]).all(1)])
                        new, found, often = new[~again], found[~again], often[~again]
                        ids, units, weights, links = np.append(ids, new), np.concatenate([units, found]), np.append(weights, often), np.append(links, np.zeros(len(new), np.int64))
                    near = (found @ units.T >= least) & (new[:, None] != ids)
                    if not visitor:
                        near[:, len(ids) - len(new) :] = np.tril(near[:, len(ids) - len(new) :])
                    if near.any():
                        links += often @ near
                        row, column = _stars(near)
                        a, b = (np.append(x, y) for x, y in zip(_links(new, row, ids), _links(ids, column, ids), strict=True))
                        yield pa.RecordBatch.from_arrays([pa.array(np.append(a, new)), pa.array(np.append(b, np.full(len(new), -1)), mask=np.arange(len(a) + len(new)) >= len(a)), pa.array(np.append(np.zeros(len(a), np.int64), near @ weights))], ["a", "b", "n"])
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(links)], ["a", "b", "n"])

    ordered = placed.repartition("cell", "block").sortWithinPartitions("cell", "block", "visitor", "id", "vector")
    ordered.groupBy("cell", "block").applyInArrow(compare, "a bigint, b bigint, n bigint").where("b IS NOT NULL OR n > 0").write.parquet(f"{run}/links")
    links = spark.read.parquet(f"{run}/links")
    joined = connected_components(links.where("b IS NOT NULL").select("a", "b"))
    found = links.where("b IS NULL").groupBy("a").agg(F.sum("n").alias("links")).join(joined, F.col("a") == F.col("node")).select("a", "links", "component")

    # Copies have the links of the first of them.
    classes_of_copies = copies.join(found, copies["first"] == found["a"], "left").select("digest", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("copy_links"), F.coalesce("component", "first").alias("copy_component"))
    return known.drop("vector").join(classes_of_copies, (known["digest"] == classes_of_copies["digest"]) & known["id"].isNotNull(), "left").join(found, known["id"] == found["a"], "left").select(
        F.col("id").alias(id_col), F.coalesce("copy_links", "links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("copy_component", "component", "id").alias("component_id"))
