"""Spelling suggestions against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from datadirs import data_dir
from hitlake.plans import jobs
from hitlake.plans.spelling import COUNTRY_CORRECTIONS_SQL, close_forms
from oracle import duck, duck_rows, spark_rows


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        before, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(before[j] + (x != y), before[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_no_close_pair_is_missed(spark):
    pick = random.Random(8)
    forms = {"", "a", "é"}
    for base in ("chile", "united states", "österreich", "bosnia and herzegovina", "abababababababab"):
        for _ in range(40):
            text = list(base)
            for _ in range(pick.randint(0, 5)):
                at = pick.randrange(len(text) + 1)
                text[at : at + pick.randint(0, 1)] = pick.choice(["", "x", "é"])
            forms.add("".join(text))
    got = {tuple(r) for r in close_forms(spark.createDataFrame([(f,) for f in forms], "form string")).collect()}
    assert got == {(a, b, e) for a in forms for b in forms if 5 * (e := _edits(a, b)) <= len(a)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_suggestions_match_sql(spark, tables):
    root = data_dir(tables)
    assert Counter(spark_rows(jobs.suggest_country_corrections(spark, root))) == Counter(duck_rows(duck(root), COUNTRY_CORRECTIONS_SQL))
