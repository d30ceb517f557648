"""Property tests: the codec round-trips and cleaning is idempotent."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitlake.operators.cleaning import blank_to_null, drop_placeholder_rows, fill_null_strings
from hitlake.operators.messages import conform_types, decode_messages, encode_messages
from hitlake.schema import FIELD_NAMES, HIT_SCHEMA, TEXT_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up cell text for the tests: any Unicode, quotes, commas, line breaks, blanks.
cells = st.one_of(st.none(), st.just(""), st.just("None"), st.text(max_size=12))
records = st.lists(st.tuples(*[cells for _ in FIELD_NAMES]), min_size=1, max_size=8)


@SETTINGS
@given(records)
def test_encode_then_decode_gives_the_cells_back(spark, rows):
    df = spark.createDataFrame([(i,) + r for i, r in enumerate(rows)],
                               "id long, " + ", ".join(f"`{n}` string" for n in FIELD_NAMES))
    enc = encode_messages(df, FIELD_NAMES, keep=("id",)).withColumn("value", F.col("value").cast("binary"))
    back = decode_messages(enc, keep=("id",)).orderBy("id").collect()
    assert [r["is_corrupt"] for r in back] == [False] * len(rows)
    assert [tuple(r[n] for n in FIELD_NAMES) for r in back] == [tuple(r) for r in rows]


@SETTINGS
@given(records)
def test_cleaning_twice_equals_once(spark, rows):
    df = spark.createDataFrame(rows, TEXT_SCHEMA)
    for op in (blank_to_null, fill_null_strings, drop_placeholder_rows):
        once = op(df)
        assert sorted(map(tuple, op(once).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


typed_values = st.fixed_dictionaries({
    "pageviews": st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    "visitId": st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)),
    "timeOnSite": st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=True, width=64)),
    "date": st.one_of(st.none(), st.dates(dt.date(1900, 1, 1), dt.date(2999, 12, 31))),
    "time": st.one_of(st.none(), st.datetimes(dt.datetime(1970, 1, 1), dt.datetime(2999, 12, 31))),
})


def _text(name, v):
    if v is None:
        return None
    if name == "date":
        return v.strftime("%Y%m%d") if v.day % 2 else v.isoformat()
    if name == "time":
        return v.strftime("%Y-%m-%d %H:%M:%S.%f") if v.second % 2 else v.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    if isinstance(v, float):
        return {float("inf"): "Infinity", float("-inf"): "-Infinity"}.get(v, repr(v))
    return str(v)


@SETTINGS
@given(st.lists(typed_values, min_size=1, max_size=6))
def test_typed_values_survive_text(spark, rows):
    names = list(rows[0])
    text = spark.createDataFrame([tuple(_text(n, r[n]) for n in names) for r in rows],
                                 ", ".join(f"{n} string" for n in names))
    types = {f.name: f.dataType for f in HIT_SCHEMA.fields if f.name in names}
    got = conform_types(text, types).collect()
    for want, r in zip(rows, got):
        for n in names:
            assert r[n] == want[n], (n, want[n], r[n])
