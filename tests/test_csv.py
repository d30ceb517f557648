"""CSV exports: exact cells through the reader, the publisher and the backfill."""

from __future__ import annotations

import csv
import json
import os
from collections import Counter

from brute import clean, norm
from hitlake.plans.exports import backfill_lake, publish_csv
from hitlake.schema import FIELD_NAMES, LAKE_COLUMNS
from hitlake.sources.csv import read_csv

# Made-up export records for the test: quoting, line breaks, short records,
# a repeated header, placeholders and raw country spellings.
BASE = {n: "" for n in FIELD_NAMES}
RECORDS = [
    {**BASE, "fullVisitorId": "0123456789012345678", "country": "Holland", "pageTitle": 'Say "hi", now',
     "timeOnSite": "90", "type": "PAGE", "v2ProductName": "Mug "},
    {**BASE, "fullVisitorId": "9000000000000000001", "pageTitle": "two\nlines\r\nand more", "pageviews": "n/a",
     "date": "20251301", "time": "12345", "country": "Netherlands"},
    {n: "None" for n in FIELD_NAMES},
    dict(zip(FIELD_NAMES, FIELD_NAMES)),
    {**BASE, "fullVisitorId": "7", "city": "None", "visitId": "1741003810"},
]
SHORT = ["5", "Referral "]


def _write(folder):
    os.makedirs(folder)
    for k in range(2):
        with open(f"{folder}/hits_{k}.csv", "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f, lineterminator="\n")
            w.writerow(FIELD_NAMES)
            for r in RECORDS:
                w.writerow([r[n] for n in FIELD_NAMES])
            w.writerow(SHORT)
    short = {n: (SHORT[i] if i < len(SHORT) else None) for i, n in enumerate(FIELD_NAMES)}
    return (RECORDS + [short]) * 2


def test_read_csv_keeps_cells_exactly(spark, scratch):
    want = _write(f"{scratch}/csv")
    got = read_csv(spark, f"{scratch}/csv").collect()
    assert Counter(tuple(r) for r in got) == Counter(tuple(r[n] for n in FIELD_NAMES) for r in want)


def test_publish_csv_sends_one_message_per_record(spark, scratch):
    want = _write(f"{scratch}/csv")
    publish_csv(spark, f"{scratch}/csv", "parquet", path=f"{scratch}/topic")
    msgs = spark.read.parquet(f"{scratch}/topic").collect()
    assert all(m["key"] is None and m["topic"] == "sessions" for m in msgs)
    got = Counter(json.dumps(json.loads(bytes(m["value"]).decode()), sort_keys=True) for m in msgs)
    assert got == Counter(json.dumps(r, sort_keys=True) for r in want)


def test_backfill_cleans_like_messages(spark, scratch):
    want_rows = _write(f"{scratch}/csv")
    remap = {"Holland": "Netherlands", "Netherlands": "The Netherlands"}
    got = backfill_lake(spark, f"{scratch}/csv", remap, f"{scratch}/lake").collect()
    want = Counter()
    for r in want_rows:
        row = clean(r, remap)
        if row is not None:
            want[tuple(norm(row[c]) for c in LAKE_COLUMNS)] += 1
    assert Counter(tuple(norm(x) for x in r) for r in got) == want
    countries = {r["country"] for r in got}
    assert "Netherlands" in countries and "The Netherlands" in countries and "Holland" not in countries


def test_read_csv_record_of_one_empty_cell(spark, scratch):
    os.makedirs(f"{scratch}/one")
    with open(f"{scratch}/one/a.csv", "w", newline="") as f:
        w = csv.writer(f, lineterminator="\n")
        w.writerow(["x", "y"])
        w.writerow([""])
        w.writerow(["", ""])
    got = [tuple(r) for r in read_csv(spark, f"{scratch}/one").collect()]
    assert got == [("", None), ("", "")]


def test_long_quoted_cell_in_a_short_record(spark, scratch):
    import os

    # A made-up export: the cell holds commas, doubled quotes and a line break, and the last cell is missing.
    cell = 'a,"b"\n' * 20_000
    os.makedirs(f"{scratch}/long")
    with open(f"{scratch}/long/a.csv", "w", newline="") as f:
        f.write('x,y,z\n1,"' + cell.replace('"', '""') + '"\n')
    (row,) = read_csv(spark, f"{scratch}/long").collect()
    assert (row.x, row.y, row.z) == ("1", cell, None)
