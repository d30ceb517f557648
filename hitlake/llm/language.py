"""Languages of documents, as mixtures of known languages.

Each language is a distribution over letter n-grams, learned from labelled
documents. For a document, expectation-maximisation finds the proportions of the
languages under which its n-grams are likeliest. A language stays in the set only
if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlake.llm.rows import mapped

#: Counters that n-grams are hashed into, for each language.
BUCKETS = 1 << 15
#: Labelled documents that a language is learned from, if it has more: this many, give or take chance.
SAMPLE = 500
#: Log likelihood, for each log of the n-gram count, that another language must add.
PENALTY = 6.0
ROUNDS = 30
#: Characters counted at once.
SEGMENT = 1 << 20
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    log_shares: np.ndarray  # for each bucket, the log probability under each language


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed letter trigrams of a whole text, words padded; None if it has no letters."""
    counts, any_letters = np.zeros(BUCKETS, np.int64), False
    for at in range(0, len(text or ""), SEGMENT):
        signs = np.frombuffer(text[at : at + SEGMENT].lower().encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[signs]
        if not letter.any():
            continue
        any_letters = True
        padded = np.zeros(len(signs) + 2, np.uint32)
        padded[1:-1] = np.where(letter, signs, 0)
        grams = (padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) + padded[2:] * np.uint32(0x27D4EB2F)
        grams = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(17)
        counts += np.bincount(grams[letter], minlength=BUCKETS)
    return counts if any_letters else None


def learn(labelled: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn each language from about `sample` of its documents, chosen by a hash of their id, or from all if it has fewer.

    Rows without a language or text are not used. Without any others the model
    is empty and knows no language.
    """
    known = labelled.select(labelled[id_col].alias("id"), labelled[lang_col].alias("lang"), labelled[text_col].alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    # One row for each language reaches the driver. Texts are chosen where they are read and never shuffled.
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()
    if not sizes:
        return Model([], np.zeros((BUCKETS, 0), np.float32))
    highest = F.create_map(*(F.lit(x) for row in sizes for x in (row.lang, min((sample << 64) // row.n, (1 << 64) - 1) - (1 << 63))))
    chosen = known.where(F.xxhash64("id") <= highest[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if (counts := ngram_counts(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + counts
        for lang, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "bucket", "n"])

    # At most BUCKETS rows for each language reach the driver.
    totals = mapped(chosen.select("lang", "text"), count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(totals["lang"].to_pylist()))
    counts = np.full((BUCKETS, len(languages)), 0.1)
    rank = {lang: i for i, lang in enumerate(languages)}
    counts[totals["bucket"].to_numpy(), [rank[x] for x in totals["lang"].to_pylist()]] += totals["n"].to_numpy()
    return Model(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def _fit(likelihoods: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions that make n-grams likeliest, by expectation-maximisation, and the log likelihood."""
    shares, total = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1]), counts.sum()
    for _ in range(ROUNDS):
        mixed = likelihoods @ shares
        new = shares * ((counts / mixed) @ likelihoods) / total
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    return shares, float(counts @ np.log(likelihoods @ shares))


def proportions(text: str | None, model: Model) -> dict[str, float]:
    """Share of each language in a text, largest first; empty if it has no letters or no language is known."""
    counts = ngram_counts(text) if model.languages else None
    if counts is None:
        return {}
    at = np.flatnonzero(counts)
    counts, logs = counts[at].astype(np.float64), model.log_shares[at].astype(np.float64)
    top = logs.max(1)
    likelihoods = np.exp(logs - top[:, None])  # n-grams' common factor changes no proportion and no difference
    alone = counts @ (logs - top[:, None])
    price = PENALTY * np.log(counts.sum() + 1)
    chosen, shares, best = [int(alone.argmax())], np.ones(1), float(alone.max())
    if len(alone) > 1 and -best > price:  # no mixture can gain more than that
        order = np.argsort(-_fit(likelihoods, counts)[0], kind="stable")
        for size in range(2, len(order) + 1):
            more, found = _fit(likelihoods[:, order[:size]], counts)
            if found - best <= price:
                break
            chosen, shares, best = list(order[:size]), more, found
    ranked = sorted(zip(shares.tolist(), chosen, strict=True), key=lambda x: (-x[0], x[1]))
    return {model.languages[i]: share for share, i in ranked}


def with_letters(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents whose text has letters, in whatever language."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([any(map(str.isalpha, text.as_py() or "")) for text in batch.column(at)], pa.bool_()))

    return mapped(docs, run, docs.schema)


def detect_languages(docs: DataFrame, model: Model, text_col: str = "text", into: str = "language") -> DataFrame:
    """The documents with a column added: `lang_pred`, its share as `score`, and all `languages`, largest share first.

    A null text, or one without letters, is `und` with score 0. Repeated rows are
    kept, and so are all columns; `into` must not be the name of one.
    """
    at = docs.columns.index(text_col)
    shares = T.ArrayType(T.StructType().add("lang", "string").add("share", "double"))
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.StructType().add("lang_pred", "string").add("score", "double").add("languages", shares))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("languages", pairs)])
        for batch in batches:
            rows = []
            for text in batch.column(at):
                found = proportions(text.as_py(), model)
                first, share = next(iter(found.items()), (UNKNOWN, 0.0))
                rows.append({"lang_pred": first, "score": min(1.0, share), "languages": [{"lang": k, "share": v} for k, v in found.items()]})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, into])

    return mapped(docs, run, schema)
