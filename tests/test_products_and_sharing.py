"""The product catalogue against SQL, and the properties of a shared lake."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from datadirs import data_dir
from hitlake.plans import jobs
from hitlake.plans.products import PRODUCT_CATALOGUE_SQL
from hitlake.plans.sharing import anonymised
from hitlake.schema import LAKE_COLUMNS
from oracle import duck, duck_rows, spark_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_catalogue_matches_sql(spark, tables):
    root = data_dir(tables)
    assert Counter(spark_rows(jobs.product_catalogue(spark, root))) == Counter(duck_rows(duck(root), PRODUCT_CATALOGUE_SQL))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_shared_rows_hide_people_only(spark, tables):
    # The secrets are made up for the test.
    lake = jobs.lake(spark, data_dir(tables))
    rows = [dict(zip(LAKE_COLUMNS, r, strict=True)) for r in spark_rows(lake)]
    visitors = defaultdict(set)
    for r in rows:
        if r["fullVisitorId"] is not None:
            visitors["city", r["country"], r["city"]].add(r["fullVisitorId"])
            visitors["text", r["searchKeyword"]].add(r["fullVisitorId"])
    hidden = ("fullVisitorId", "transactionId")
    want = Counter()
    for r in rows:
        city = r["city"] if len(visitors["city", r["country"], r["city"]]) >= 10 else None
        text = r["searchKeyword"] if len(visitors["text", r["searchKeyword"]]) >= 10 else None
        want[tuple({**r, "city": city, "searchKeyword": text, **{c: r[c] is None for c in hidden}}.values())] += 1
    shared = [dict(zip(LAKE_COLUMNS, r, strict=True)) for r in spark_rows(anonymised(lake, "first"))]
    assert Counter(tuple({**r, **{c: r[c] is None for c in hidden}}.values()) for r in shared) == want
    other = spark_rows(anonymised(lake, "second").select(*hidden))
    for i, c in enumerate(hidden):
        # As many pseudonyms as values, equally often, and none in common with another secret or the values.
        assert sorted(Counter(r[c] for r in shared if r[c] is not None).values()) == sorted(Counter(r[c] for r in rows if r[c] is not None).values())
        assert not {r[c] for r in shared if r[c]} & ({r[i] for r in other} | {r[c] for r in rows})
    with pytest.raises(ValueError):
        anonymised(lake, "")
