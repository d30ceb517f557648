"""Repairing a lake from its topic, and pairing the products of long visits."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from hitlake.plans import jobs, visits
from hitlake.plans.repair import missing_rows, repair_lake
from hitlake.schema import LAKE_COLUMNS, LAKE_SCHEMA
from hitlake.sources.lake import read_lake
from oracle import spark_rows


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_repair_appends_what_the_lake_lacks(spark, scratch, root_name):
    from datadirs import data_dir

    root, lake = data_dir(root_name), f"{scratch}/lake"
    rows = jobs.clean_messages_batch(spark, root)
    jobs.lake(spark, root).unionByName(rows.where("offset % 2 = 0").select(*LAKE_COLUMNS)).write.parquet(lake)
    before = Counter(spark_rows(read_lake(spark, lake)))
    want = Counter(spark_rows(rows.select(*LAKE_COLUMNS))) - before

    def repair():
        return Counter(spark_rows(repair_lake(jobs.topic(spark, root), jobs.country_remap(spark, root), lake)))

    assert want and repair() == want
    assert Counter(spark_rows(read_lake(spark, lake))) == before + want
    assert not repair()


def test_missing_rows_compares_whole_rows(spark):
    # Made-up rows that differ only in the place of a NULL, in NaN, or in repeats.
    def rows(*cells):
        return spark.createDataFrame([tuple(row.get(c) for c in LAKE_COLUMNS) for row in cells], LAKE_SCHEMA)

    expected = rows({"country": "x"}, {"city": "x"}, {"timeOnSite": float("nan")}, {"type": "PAGE"}, {"type": "PAGE"}, {"type": "PAGE"})
    lake = rows({"country": "x"}, {"timeOnSite": float("nan")}, {"type": "PAGE"}, {"type": "EVENT"})
    assert sorted((r.city or "", r.type or "") for r in missing_rows(expected, lake).collect()) == [("", "PAGE"), ("", "PAGE"), ("x", "")]
    assert missing_rows(expected, expected).isEmpty()


def test_products_of_a_long_visit_are_all_paired(spark):
    # One made-up visit with more products than a block holds, and a second with two of them.
    names = [f"p{i:03}" for i in range(150)]
    rows = [("v", 1, "PAGE", n) for n in names] + [("v", 2, "PAGE", n) for n in ("p000", "p149", "p149")]
    lake = spark.createDataFrame(rows, "fullVisitorId string, visitId long, type string, v2ProductName string")
    got = {(r[0], r[1]): r.visits for r in visits.products_viewed_together(lake, k=150).collect()}
    want = {pair: 1 + (pair == ("p000", "p149")) for pair in combinations(names, 2)}
    assert got == want | {(b, a): n for (a, b), n in want.items()}
