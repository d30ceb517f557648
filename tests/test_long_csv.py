"""One CSV file read in many parts."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from hitlake.sources.long_csv import read_long_csv


@pytest.mark.parametrize("part_bytes", [7, 64, 1000, None])
def test_parts_may_begin_anywhere(spark, scratch, part_bytes):
    # Made-up cells full of quotes, commas, line breaks and letters of several bytes.
    pick = random.Random(part_bytes or 0)
    cells = ["", " ", "x", 'say "hi"', '"', '""', "a,b", "one\ntwo", "\n", "\r\n", "é€😀" * 4, "\n\n\"\n,", "header"]
    rows = [[pick.choice(cells) for _ in range(3)] for _ in range(150)] + [["a", "b", "c"], ["", "", ""]]
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator="\n").writerows([["a", "b", "c"], *rows])
    path = os.path.join(scratch, "long.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text.getvalue() + "short\n")
    line, want = 2, []
    for number, row in enumerate([*rows, ["short", "", ""]], 1):
        want.append((number, line, *(c or None for c in row)))
        line += 1 + "".join(row).count("\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert sorted(tuple(r) for r in read_long_csv(spark, path, part_bytes).collect()) == want
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
