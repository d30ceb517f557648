"""Cleaning operators: unit cases and the record jobs against the row-by-row rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute import norm, parse
from datadirs import data_dir
from hitlake.operators import cleaning
from hitlake.plans import jobs
from hitlake.schema import FIELD_NAMES, LAKE_COLUMNS


def _one(spark, expr, text, schema="s string"):
    return spark.createDataFrame([(text,)], schema).select(expr(F.col("s")).alias("v")).collect()[0]["v"]


def test_fill_null_strings(spark):
    df = spark.createDataFrame([(None, None, "x")], "a string, b double, c string")
    r = cleaning.fill_null_strings(df).collect()[0]
    assert (r.a, r.b, r.c) == ("", None, "x")


def test_blank_to_null_keeps_spaces(spark):
    df = spark.createDataFrame([("",), (" ",), ("None",), (None,)], "a string")
    assert [r.a for r in cleaning.blank_to_null(df).collect()] == [None, " ", "None", None]


def test_drop_placeholder_rows_cases(spark):
    rows = [("None", "None", None), ("None", None, None), (None, None, None),
            (None, None, 2.0), ("x", None, None), ("None", None, 1.0), ("none", None, None)]
    df = spark.createDataFrame(rows, "country string, city string, timeOnSite double")
    kept = cleaning.drop_placeholder_rows(df, columns=["country", "city", "timeOnSite"]).collect()
    assert [tuple(r) for r in kept] == rows[3:]


def test_remap_single_pass(spark):
    df = spark.createDataFrame([("a",), ("A",), (None,), ("b",)], "country string")
    out = cleaning.remap_values(df, "country", {"a": "b", "b": "c"})
    assert sorted([r.country for r in out.collect()], key=str) == sorted(["b", "A", None, "c"], key=str)


def test_remap_table_repeats_double_no_row(spark):
    table = spark.createDataFrame([("a", "c"), ("a", "b"), ("b", "c"), (None, "x")], "from_country string, to_country string")
    df = spark.createDataFrame([("a",), ("A",), (None,), ("b",)], "country string")
    out = cleaning.remap_values(df, "country", table)
    assert sorted([r.country for r in out.collect()], key=str) == sorted(["b", "A", None, "c"], key=str)


def test_with_minutes(spark):
    df = spark.createDataFrame([(90.0,), (0.0,), (None,)], "timeOnSite double")
    assert [r.timeOnSiteMinute for r in cleaning.with_minutes(df).collect()] == [1.5, 0.0, None]


def test_keep_first_earliest_and_null_keys(spark):
    # Made-up hits: a later and an earlier one per visit, NULL keys, a tie on time.
    rows = [("v", 1, dt.datetime(2025, 3, 1, 10), "b"), ("v", 1, dt.datetime(2025, 3, 1, 9), "c"),
            (None, None, None, "z"), (None, None, dt.datetime(2025, 3, 2), "y"),
            ("w", 2, dt.datetime(2025, 3, 1), "b"), ("w", 2, dt.datetime(2025, 3, 1), "a")]
    df = spark.createDataFrame(rows, "fullVisitorId string, visitId long, time timestamp, city string")
    got = {(r[0], r[1]): r.city for r in cleaning.keep_first(df, ["fullVisitorId", "visitId"], ["time"]).collect()}
    assert got == {("v", 1): "c", (None, None): "y", ("w", 2): "a"}


def _records(spark, root):
    return spark.read.parquet(f"{root}/hit_csv_rows.parquet").collect()


@pytest.mark.parametrize("root_name", ["odd", "sf0.01"])
def test_record_jobs_match_rules(spark, root_name):
    root = data_dir(root_name)
    recs = _records(spark, root)
    remap = {r[0]: r[1] for r in spark.read.parquet(f"{root}/country_remap.parquet").collect()}

    def key(r):
        return (r["export_file"], r["record_no"])

    blank = {key(r): tuple(r[1:]) for r in jobs.blank_to_null(spark, root).collect()}
    assert blank == {key(r): (r["record_no"],) + tuple(None if r[n] == "" else r[n] for n in FIELD_NAMES)
                     for r in recs}

    kept = Counter(key(r) for r in jobs.drop_placeholder_rows(spark, root).collect())
    want = Counter(key(r) for r in recs if not all(r[n] in (None, "", "None") for n in FIELD_NAMES))
    assert kept == want

    remapped = {key(r): r["country"] for r in jobs.remap_country(spark, root).collect()}
    assert remapped == {key(r): remap.get(r["country"], r["country"]) if r["country"] is not None else None
                        for r in recs}

    minutes = {key(r): (norm(r["timeOnSite"]), norm(r["timeOnSiteMinute"]))
               for r in jobs.add_minutes_on_site(spark, root).collect()}
    want_m = {}
    for r in recs:
        t = parse(r["timeOnSite"], "double")
        want_m[key(r)] = (norm(t), norm(None if t is None else t / 60.0))
    assert minutes == want_m


def test_fill_null_strings_job_is_idempotent(spark, odd):
    once = jobs.fill_null_strings(spark, odd)
    twice = cleaning.fill_null_strings(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    lake = spark.read.parquet(f"{odd}/session_lake.parquet").select(*LAKE_COLUMNS)
    assert once.count() == lake.count()
    strings = [n for n, k in lake.dtypes if k == "string"]
    assert once.where(" OR ".join(f"`{c}` IS NULL" for c in strings)).count() == 0


def test_drop_placeholder_rows_quotes_names_and_token(spark):
    rows = [("it's", None), ("x", None), (None, 1.0), ("it's", None)]
    df = spark.createDataFrame(rows, "`odd name` string, `n.v` double")
    kept = cleaning.drop_placeholder_rows(df, token="it's", columns=["odd name", "n.v"]).collect()
    assert [tuple(r) for r in kept] == [("x", None), (None, 1.0)]


@pytest.mark.parametrize("root_name", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", [
    (jobs.blank_to_null, jobs.BLANK_TO_NULL_SQL),
    (jobs.drop_placeholder_rows, jobs.DROP_PLACEHOLDER_ROWS_SQL),
    (jobs.remap_country, jobs.REMAP_COUNTRY_SQL),
    (jobs.add_minutes_on_site, jobs.ADD_MINUTES_ON_SITE_SQL),
    (jobs.fill_null_strings, jobs.FILL_NULL_STRINGS_SQL),
], ids=["blank_to_null", "drop_placeholder_rows", "remap_country", "add_minutes_on_site", "fill_null_strings"])
def test_record_jobs_match_sql(spark, root_name, job, sql):
    from oracle import assert_same_multiset, duck, duck_rows, spark_rows

    root = data_dir(root_name)
    assert_same_multiset(spark_rows(job(spark, root)), duck_rows(duck(root), sql))


def test_conform_types_takes_a_schema(spark):
    from pyspark.sql import types as T

    from hitlake.operators.messages import conform_types

    df = spark.createDataFrame([("12", "x", "2025-03-01")], "pageviews string, city string, date string")
    schema = T.StructType([T.StructField("pageviews", T.IntegerType()), T.StructField("date", T.DateType())])
    r = conform_types(df, schema).collect()[0]
    assert (r.pageviews, r.city, r.date) == (12, "x", dt.date(2025, 3, 1))


def test_page_hits_is_exact(spark):
    from hitlake.operators.relational import page_hits

    df = spark.createDataFrame([("PAGE",), ("page",), (None,), ("PAGE ",)], "type string")
    assert [r.type for r in page_hits(df).collect()] == ["PAGE"]
