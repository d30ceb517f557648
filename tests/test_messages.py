"""The message codec and the batch ingest against the row-by-row statement of the rules."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute import clean, conform, decode, is_placeholder, norm
from datadirs import data_dir
from hitlake.operators.messages import decode_messages, encode_messages
from hitlake.plans import jobs
from hitlake.plans.audit import unexpected_keys
from hitlake.schema import FIELD_NAMES, LAKE_COLUMNS, TYPED_FIELDS


def _messages(spark, root):
    return [(r["partition"], r["offset"], r["value"]) for r in
            spark.read.parquet(f"{root}/hit_messages.parquet").select("partition", "offset", "value").collect()]


def _remap(spark, root):
    return {r[0]: r[1] for r in spark.read.parquet(f"{root}/country_remap.parquet").collect()}


@pytest.mark.parametrize("root_name", ["odd", "sf0.01"])
def test_clean_messages_batch_matches_rules(spark, root_name):
    root = data_dir(root_name)
    remap = _remap(spark, root)
    want = Counter()
    for p, o, v in _messages(spark, root):
        corrupt, fields = decode(v)
        if corrupt:
            continue
        row = clean(fields, remap)
        if row is not None:
            want[(p, o) + tuple(norm(row[c]) for c in LAKE_COLUMNS)] += 1
    got = Counter(tuple(norm(x) for x in r) for r in jobs.clean_messages_batch(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("root_name", ["odd"])
def test_conform_types_matches_rules(spark, root_name):
    root = data_dir(root_name)
    want = {}
    for p, o, v in _messages(spark, root):
        _, fields = decode(v)
        typed = conform(fields)
        want[(p, o)] = tuple(norm(typed[c]) for c in FIELD_NAMES)
    got = {(r[0], r[1]): tuple(norm(x) for x in r[2:]) for r in jobs.conform_types(spark, root).collect()}
    assert got == want


def test_decode_flags_and_texts(spark, odd):
    got = {(r["partition"], r["offset"]): r for r in jobs.decode_messages(spark, odd).collect()}
    for p, o, v in _messages(spark, odd):
        corrupt, fields = decode(v)
        r = got[(p, o)]
        assert r["is_corrupt"] == corrupt, (p, o, v)
        for n in FIELD_NAMES:
            if fields[n] is None or r[n] is None:
                assert fields[n] == r[n]
            elif n in TYPED_FIELDS and fields[n] != r[n]:
                assert float(fields[n]) == float(r[n])
            else:
                assert fields[n] == r[n]


# Made-up payloads for the test, covering each way a message can be broken.
EDGE_PAYLOADS = [
    (None, True), (b"", True), (b"  ", True), (b'{"a":', True), (b"[1]", True), (b"null", True),
    (b"42", True), (b'"text"', True), (b"{}", False), (b'{"FullVisitorId":"1"}', False),
    (b'{"fullVisitorId":"x\xff"}', False), (b'{"pageviews":12,"visitId":"12"}', False),
    (b'{"a":"x"} junk', True), (b' {"a":"x"}\n', False), (b"{'city':'x'}", True), (b'{"city":NaN}', True),
    (b'{"city":"a"}{"city":"b"}', True), (b'{"city":"a"},{"city":"b"}', True), (b'{"city":"a"} junk}', True),
]


def test_decode_edge_payloads(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(EDGE_PAYLOADS)], "offset long, value binary")
    rows = {r["offset"]: r for r in decode_messages(df, keep=("offset",)).collect()}
    for i, (v, corrupt) in enumerate(EDGE_PAYLOADS):
        assert rows[i]["is_corrupt"] == corrupt, v
    assert rows[9]["fullVisitorId"] is None
    assert rows[10]["fullVisitorId"] == "x�"
    assert rows[11]["pageviews"] == "12" and rows[11]["visitId"] == "12"


def test_ingest_audit_counts(spark, odd):
    msgs = _messages(spark, odd)
    corrupt = placeholders = 0
    seen = set()
    for _, _, v in msgs:
        c, fields = decode(v)
        corrupt += c
        if not c and is_placeholder(conform({n: (None if x == "" else x) for n, x in fields.items()})):
            placeholders += 1
        seen.add(None if v is None else bytes(v))
    r = jobs.ingest_audit_counts(spark, odd).collect()[0]
    assert (r.messages, r.corrupt, r.placeholders) == (len(msgs), corrupt, placeholders)
    assert r.written == len(msgs) - corrupt - placeholders
    assert r.written == jobs.clean_messages_batch(spark, odd).count()
    assert r.repeated == len(msgs) - len(seen)


def test_conform_failures_by_column(spark, odd):
    want = Counter({n: 0 for n in TYPED_FIELDS})
    for _, _, v in _messages(spark, odd):
        c, fields = decode(v)
        if c:
            continue
        typed = conform(fields)
        for n in TYPED_FIELDS:
            if fields[n] not in (None, "") and typed[n] is None:
                want[n] += 1
    got = {r["field"]: r["failures"] for r in jobs.conform_failures_by_column(spark, odd).collect()}
    assert got == dict(want)


def test_quarantine_holds_exactly_the_corrupt(spark, odd):
    want = {(p, o): v for p, o, v in _messages(spark, odd) if decode(v)[0]}
    got = {(r["partition"], r["offset"]): r["value"] for r in jobs.quarantine_corrupt_messages(spark, odd).collect()}
    assert {k: None if v is None else bytes(v) for k, v in got.items()} == \
        {k: None if v is None else bytes(v) for k, v in want.items()}


def test_encode_messages_round_trip(spark, odd):
    rows = {(r["export_file"], r["record_no"]): r for r in spark.read.parquet(f"{odd}/hit_csv_rows.parquet").collect()}
    out = jobs.encode_messages(spark, odd).collect()
    assert len(out) == len(rows)
    for r in out:
        obj = json.loads(r["value"])
        src = rows[(r["export_file"], r["record_no"])]
        assert list(obj) == list(FIELD_NAMES)
        assert obj == {n: src[n] for n in FIELD_NAMES}


def test_publish_rows_as_messages(spark, sf0001):
    lake = spark.read.parquet(f"{sf0001}/session_lake.parquet")
    want = Counter(json.dumps([str(r[c]) if r[c] is not None else None for c in ("fullVisitorId", "v2ProductName")])
                   for r in lake.collect())
    out = jobs.publish_rows_as_messages(spark, sf0001).collect()
    objs = [json.loads(r["value"]) for r in out]
    assert all(set(o) == set(LAKE_COLUMNS) for o in objs)
    assert Counter(json.dumps([o["fullVisitorId"], o["v2ProductName"]]) for o in objs) == want
    assert all(o["time"] is None or o["time"].endswith("Z") for o in objs)


def test_round_trip_encode_decode(spark, odd):
    lake = spark.read.parquet(f"{odd}/hit_csv_rows.parquet")
    enc = encode_messages(lake, FIELD_NAMES, keep=("export_file", "record_no"))
    dec = decode_messages(enc.withColumn("value", F.col("value").cast("binary")), keep=("export_file", "record_no"))
    back = dec.drop("is_corrupt")
    assert back.exceptAll(lake.select("export_file", "record_no", *FIELD_NAMES)).count() == 0
    assert dec.where("is_corrupt").count() == 0


def test_published_rows_carry_every_value(spark, odd):
    import datetime as dt

    lake = spark.read.parquet(f"{odd}/session_lake.parquet").select(*LAKE_COLUMNS).collect()

    def as_json_values(r):
        out = []
        for c in LAKE_COLUMNS:
            v = r[c]
            if isinstance(v, dt.datetime):
                v = v.replace(tzinfo=dt.timezone.utc).isoformat()
            elif isinstance(v, dt.date):
                v = v.isoformat()
            out.append(norm(v))
        return tuple(out)

    def from_message(o):
        out = []
        for c in LAKE_COLUMNS:
            v = o[c]
            if c == "time" and v is not None:
                v = dt.datetime.fromisoformat(v.replace("Z", "+00:00")).isoformat()
            out.append(norm(float(v)) if isinstance(v, (int, float)) and not isinstance(v, bool)
                       and c not in ("pageviews", "visitId", "productPrice", "eCommerceAction_type",
                                     "eCommerceAction_step") else norm(v))
        return tuple(out)

    want = Counter(as_json_values(r) for r in lake)
    got = Counter(from_message(json.loads(r["value"])) for r in jobs.publish_rows_as_messages(spark, odd).collect())
    assert got == want


def test_text_after_the_object_is_corrupt(spark):
    bad = ['{"country":"x"}]}', '{"country":"x"}] {}', '{"country":"x"}]', '{"country":"x"},{"country":"y"}', '{"country":"x"} {}', '[{"country":"x"}]', '{"country":"x"},', '{"country":"x"},{"_payload_digest":"x"}']
    good = ['{"country":"x"}', ' {"country":"x"}\n', '{}', '{"country":"]}"}', '{"_payload_digest":"x"}']
    rows = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(bad + good)], "partition int, offset bigint, value binary")
    got = {r.offset: r.is_corrupt for r in decode_messages(rows).collect()}
    assert [got[i] for i in range(len(got))] == [True] * len(bad) + [False] * len(good)


def test_unexpected_keys_of_odd_objects(spark):
    payloads = [b'{"country":"x","New":1,"New":"a","COUNTRY":null}', b'{"n\\u0065w":{"new":[1]},"a b":[],"ok":true,"d":1.5}', b'{"d":', b'{"d":2e3}', None]
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(payloads)], "partition int, offset bigint, value binary")
    assert {tuple(r) for r in unexpected_keys(rows).collect()} == {("New", "string", 1, None), ("COUNTRY", "null", 1, "country"), ("new", "object", 1, None), ("a b", "array", 1, None), ("ok", "boolean", 1, None), ("d", "number", 2, None)}
