"""Phrases whose words occur together far more often than apart.

Texts form a weighted graph: every run of five words is an edge between the two
runs of four that overlap in it. Only these edges are counted, each once where it
begins; near the end of a piece, where fewer words follow, the shorter rest counts
instead. A shorter phrase occurs as often as all edges and rests that begin with it
together, so its count needs no second reading of the texts. A phrase that always
goes on with the same word is one step of a path without branches, and such paths
are reported by their longest phrase only.

A phrase is at most as frequent as any two neighbouring words in it. Edges end
where two neighbours are too rare, which leaves few to count. The frequent pairs are
known to the tasks by a bitmap of fixed size; pairs that share a bit with a frequent
one only give edges that are not needed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlake.llm.words import mix, runs, words_of
from hitlake.sources.catalog import run_dir

#: Words of the longest phrases.
LONGEST = 5
#: The language of texts without one.
NO_LANGUAGE = "und"
#: Bytes of text that a task splits at once.
CHUNK = 1 << 21
#: Pairs of neighbours are counted by a number of so many bits. Those that share one only look more frequent.
PAIR_BITS = 40
#: Bits of the bitmap of frequent pairs: 16 MB.
BITS = 1 << 27

#: A-Z in lower case, the signs that end a piece as line breaks, tabs as spaces.
_SIGNS = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256)).translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)))

#: The score of a cut. Decimals hold the products exactly.
SCORE = "(1000 * CAST(a AS DECIMAL(18, 0)) * CAST(total AS DECIMAL(15, 0))) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))"


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The texts of a batch, those of a language together up to about CHUNK bytes, in pieces that end with a line break."""
    parts: dict[str, list[bytes]] = {}
    held: Counter[str] = Counter()
    for lang, text in zip(*batch.columns, strict=True):
        if text.is_valid:
            lang, data = lang.as_py(), text.as_py().encode()
            parts.setdefault(lang, []).append(data)
            held[lang] += len(data)
            if held[lang] >= CHUNK:
                yield lang, b"\n".join(parts.pop(lang)).translate(_SIGNS)
                del held[lang]
    for lang, texts in parts.items():
        yield lang, b"\n".join(texts).translate(_SIGNS)


def _pairs(lang: str, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, the number of each pair of neighbours, and whether both are in one piece."""
    start, end, hashes = words_of(data)
    breaks = np.cumsum(np.frombuffer(data, np.uint8) == 10, dtype=np.int32)
    piece = breaks[start] if len(start) else start
    pairs = mix(runs(hashes, 2) ^ np.uint64(int.from_bytes(lang.encode()[:8].ljust(8))))
    return start, end, pairs >> np.uint64(64 - PAIR_BITS), piece[1:] == piece[:-1]


def _frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the numbers, modulo BITS, of all pairs of neighbours that occur `least` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in _texts(batch):
                *_, pairs, together = _pairs(lang, data)
                found, n = np.unique(pairs[together], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["pair", "n"])

    frequent = docs.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.col("pair") % BITS
    rows = frequent.groupBy(F.shiftright(place, 15).alias("row")).agg(F.bitmap_construct_agg(place % (1 << 15)).alias("bits"))
    bitmap = np.zeros((BITS >> 15, 1 << 12), np.uint8)
    for row in rows.collect():
        bitmap[row.row] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases that occur `least` times in a language, as (lang, phrase, size, n), and its words, as (lang, total).

    `docs` has the columns lang and text. A phrase has up to LONGEST words.
    """
    spark = docs.sparkSession
    run = run_dir(spark, "phrases")
    shared = spark.sparkContext.broadcast(_frequent_pairs(docs, least))

    def counted(lang: str, often: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(often), pa.string()), pa.array(list(often), pa.binary()).cast(pa.string()), pa.array(list(often.values()), pa.int64())], ["lang", "edge", "n"])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences of each word, and of each run of LONGEST words, or fewer at the end of a piece or before a rare pair."""
        for batch in batches:
            for lang, data in _texts(batch):
                start, end, pairs, together = _pairs(lang, data)
                at = pairs % np.uint64(BITS)
                frequent = shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1
                goes_on = np.append(together & (frequent == 1), np.zeros(LONGEST, bool))
                last, longer = np.arange(len(start)), np.ones(len(start), bool)
                for step in range(LONGEST - 1):
                    longer &= goes_on[step : step + len(start)]
                    last += longer
                first = np.flatnonzero(last > np.arange(len(start)))
                yield counted(lang, Counter(b" ".join(data[a:b].split()) for a, b in zip(start[first].tolist(), end[last[first]].tolist(), strict=True)))
                yield counted(lang, Counter(data.split()))

    flow = docs.mapInArrow(edges, "lang string, edge string, n bigint").groupBy("lang", "edge").agg(F.sum("n").alias("n"))
    # A word counts for itself and for the total, an edge for every phrase of two words or more that it begins with.
    begins = F.expr("""IF(instr(edge, ' ') = 0, array(struct(edge AS phrase, 1 AS size), struct(NULL AS phrase, 0 AS size)),
        transform(sequence(2, size(split(edge, ' '))), k -> struct(substring_index(edge, ' ', k) AS phrase, k AS size)))""")
    counts = flow.select("lang", "n", F.explode(begins).alias("begin")).groupBy("lang", "begin.phrase", "begin.size").agg(F.sum("n").alias("n"))
    counts.where(f"n >= {least} OR phrase IS NULL").write.parquet(f"{run}/phrases")
    phrases = spark.read.parquet(f"{run}/phrases")
    # In a table of its own the totals have a known size, by which Spark chooses the join.
    phrases.where("phrase IS NULL").select("lang", F.col("n").alias("total")).write.parquet(f"{run}/totals")
    return phrases.where("phrase IS NOT NULL"), spark.read.parquet(f"{run}/totals")


def collocations(docs: DataFrame, least: int = 100, percent: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The `top` phrases of each language by score: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z) and cut into pieces at `.,;:!?` and line breaks,
    and pieces into words at spaces and tabs. A phrase has 2 to 5 words of one
    piece and occurs a >= `least` times. Cut in two, its parts occur l and r times; with
    n words in the language, the cut scores floor(1000 * a * n / (l * r)), and the
    lowest score counts, that of the first cut if several are equal. A phrase
    that lies in a longer one with at least `percent` of its occurrences is left
    out. Equal scores rank by a, then by phrase. Null texts are empty, texts
    without a language form one of their own, and repeated rows count each.
    """
    source = docs.select(F.coalesce(docs[lang_col], F.lit(NO_LANGUAGE)).alias("lang"), docs[text_col].alias("text"))
    phrases, totals = frequent_phrases(source, least)
    longer = phrases.where("size > 1")

    # Occurrences of the longer phrase that goes on before or after; only the next size matters, as counts fall with length.
    shorter = F.array(F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.expr("substring_index(phrase, ' ', size - 1)"))
    inside = longer.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    branching = longer.join(inside, ["lang", "phrase"], "left").where(f"most IS NULL OR 100 * most < {percent} * n").select("lang", "phrase", "size", F.col("n").alias("a"))

    cut = F.expr("transform(sequence(1, size - 1), k -> struct(k AS k, substring_index(phrase, ' ', k) AS left, substring_index(phrase, ' ', k - size) AS right))")
    part = {side: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)) for side, count in (("left", "l"), ("right", "r"))}
    cuts = branching.select("lang", "phrase", "a", F.explode(cut).alias("cut")).select("lang", "phrase", "a", "cut.*").join(part["left"], ["lang", "left"]).join(part["right"], ["lang", "right"]).join(totals, "lang")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r", F.col("total").alias("n"))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("bigint")
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
