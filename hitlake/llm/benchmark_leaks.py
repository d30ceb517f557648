"""Benchmark items that occur in training documents, found by winnowing.

Every window of consecutive words has one fingerprint: the smallest hash among
the short word runs in it. Texts that share a window share its fingerprint, so
joining the distinct fingerprints of documents and items misses no shared window.
Texts with such a hit are then compared word by word, window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlake.llm.rows import written

#: Words in a window.
WINDOW = 10
#: Words in a hashed run.
RUN = 5
#: What separates words: all ASCII signs but letters and digits.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none if it is null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(F.coalesce(lower, F.lit("")), SEPARATOR), lambda w: w != "")


def _each(array: str, length: int, value: str) -> str:
    """SQL for `value` at each position i at which `length` elements of `array` begin; empty if there are fewer."""
    return f"transform(IF(size({array}) >= {length}, sequence(0, size({array}) - {length}), CAST(array() AS array<int>)), i -> {value})"


def _fingerprints(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add `prints<n>` for each window length n: the fingerprint of every window of `words`, in order."""
    runs = sorted({min(RUN, n) for n in lengths})
    df = df.withColumns({f"runs{k}": F.expr(_each("words", k, f"xxhash64({', '.join(f'words[i + {j}]' for j in range(k))})")) for k in runs})
    smallest = {}
    for n in lengths:
        run = min(RUN, n)
        inside = [f"runs{run}[i + {j}]" for j in range(n - run + 1)]
        smallest[f"prints{n}"] = F.expr(_each(f"runs{run}", len(inside), f"least({', '.join(inside)})") if len(inside) > 1 else f"runs{run}")
    return df.withColumns(smallest).drop(*(f"runs{k}" for k in runs))


def _digest(text: Column) -> Column:
    """What texts are told apart by. Null texts have the digest of the empty one, which has no words either."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def leaked_texts(texts: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Texts that share a window with an item: `digest` (MD5, binary), `hits` and `items`, one row for each different text.

    Only texts with a fingerprint of an item are compared word by word, and equal
    ones once. The result is written to the checkpoint folder.
    """
    source = texts.select(_digest(texts[text_col]).alias("digest"), texts[text_col].alias("text"))
    wanted = items.select(items[item_col].alias("item"), words(items[item_text_col]).alias("words")).where("size(words) > 0")
    wanted = wanted.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    # Items shorter than a window add window lengths of their own, at most nine.
    lengths = sorted({row.length for row in wanted.select("length").distinct().collect()} | {WINDOW})

    def windows(n: int) -> str:
        """SQL for all windows of `n` words."""
        return _each("words", n, f"named_struct('start', i, 'length', {n}, 'window', array_join(slice(words, i + 1, {n}), ' '))")

    # An item has windows of one length.
    marks = wanted.select("item", "length", F.explode(F.concat(*(F.expr(windows(n)) for n in lengths))).alias("w")).where("length = w.length").select("item", "w.window").distinct()
    known = _fingerprints(wanted, lengths).select(F.explode(F.expr("CASE length " + " ".join(f"WHEN {n} THEN prints{n}" for n in lengths) + " END")).alias("print")).distinct()

    # Texts that share a fingerprint with any item.
    prints = _fingerprints(source.select("digest", words(F.col("text")).alias("words")), lengths)
    prints = prints.select("digest", F.explode(F.array_distinct(F.concat(*(f"prints{n}" for n in lengths)))).alias("print"))
    shared = written(prints.join(known, "print").select("digest").distinct())

    # All their windows, compared word by word.
    near = source.join(shared, "digest", "left_semi").groupBy("digest").agg(F.any_value("text").alias("text"))
    # One row for each window, so that a very long text needs no more memory than its words.
    near = near.select("digest", words(F.col("text")).alias("words")).where("size(words) > 0").select("digest", "words", F.explode(F.expr("sequence(0, size(words) - 1)")).alias("start"))
    near = near.select("digest", "words", "start", F.explode(F.array(*map(F.lit, lengths))).alias("length")).where("start + length <= size(words)")
    near = near.select("digest", "start", "length", F.expr("array_join(slice(words, start + 1, length), ' ')").alias("window"))
    hits = near.join(marks, "window").groupBy("digest").agg(F.collect_set(F.struct("start", "length")).alias("hits"), F.collect_set("item").alias("items"))
    return written(hits)


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that share no window with an item, with all their columns."""
    leaks = written(leaked_texts(docs, items, text_col).select(F.col("digest").alias("__digest")))
    return docs.join(leaks, _digest(docs[text_col]) == leaks["__digest"], "left_anti")


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: id, `n_words`, `hits` and `items`.

    `hits` are the windows that the document shares with an item, as (start,
    length) in words, and `items` the distinct ids of those items. A window is 10
    consecutive words of an item; an item of fewer words is one window. Null and
    empty texts have no words and no hits, and items without an id still hit.
    Rows without an id and rows that repeat one are searched each.
    """
    found = leaked_texts(docs, items, text_col, item_col, item_text_col)
    counted = docs.select(docs[id_col].alias(id_col), _digest(docs[text_col]).alias("digest"), F.size(words(docs[text_col])).cast("bigint").alias("n_words"))
    none = {f.name: F.array().cast(f.dataType) for f in found.schema if f.name != "digest"}
    return counted.join(found, "digest", "left").select(id_col, "n_words", *(F.coalesce(name, empty).alias(name) for name, empty in none.items()))
