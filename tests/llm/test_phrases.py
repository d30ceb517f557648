"""Phrase mining against a plain-Python count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hitlake.llm.phrases import collocations

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "text string, lang string, phrase string, n bigint"


def brute(rows, least, percent=100, top=2000):
    often, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            often[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, count in often.items():
        inside = Counter()
        for words, a in count.items():
            for i in range(len(words)):
                for j in range(i + 2, len(words) + 1):
                    if a >= least and j - i < len(words):
                        inside[words[i:j]] = max(inside[words[i:j]], a)
        found = []
        for words, a in count.items():
            if a >= least and len(words) > 1 and 100 * inside[words] < percent * a:
                score, k = min((1000 * a * total[lang] // (count[words[:k]] * count[words[k:]]), k) for k in range(1, len(words)))
                found.append((-score, -a, " ".join(words).encode(), count[words[:k]], count[words[k:]]))
        out += [(lang, i + 1, w.decode(), -a, l, r, total[lang], -s) for i, (s, a, w, l, r) in enumerate(sorted(found)[:top])]
    return out


def _texts():
    """Made-up texts with set phrases, all kinds of separators, and empty, missing and very long ones."""
    pick = random.Random(4)
    words = ["Ka", "lo", "mi", "É", "tu\x00", "sa n", "ver", "ion", "ß"]
    fixed = ["Heavy Water plant", "new  york", "one two three four five six seven", "a\tb"]

    def text(n):
        return "".join(pick.choice(words if pick.random() < 0.8 else fixed) + pick.choice("      \t.,;:!?\n\v\f\r") for _ in range(n))

    texts = [None, "", " .", "ka", "x " * 40, *(text(pick.randint(1, 60)) for _ in range(60)), text(3000)]
    return [(t, lang) for lang in ("en", None, "und", "") for t in texts]


def test_phrases_match_a_plain_count(spark):
    rows = _texts()
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], DOCS).repartition(5)
    for options in ({"least": 5}, {"least": 3, "percent": 60, "top": 20}):
        assert sorted(tuple(r) for r in collocations(docs, **options).collect()) == sorted(brute(rows, **options))


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_products_beyond_64_bits_are_exact(spark):
    # One pair in very many copies of a long text: 1000 * a * n is over 2**63 only with large counts, which a weight stands for.
    a, n, l, r = 3_000_000_001, 40_000_000_000_007, 3_000_000_019, 5_000_000_029
    row = spark.range(1).select(F.lit(a).alias("a"), F.lit(n).alias("total"), F.lit(l).alias("l"), F.lit(r).alias("r"))
    from hitlake.llm.phrases import SCORE

    assert row.select(F.expr(SCORE)).first()[0] == 1000 * a * n // (l * r)
