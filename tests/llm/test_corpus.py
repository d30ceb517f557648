"""Corpus operations on small made-up rows, against plain-Python versions of their rules."""

from __future__ import annotations

import base64
import itertools
import json
import math
import os
import random
import re
import time
import tracemalloc
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hitlake.llm import components, near_duplicates, shards
from hitlake.llm import search as search_module
from hitlake.llm.benchmark_leaks import find_leaks
from hitlake.llm.components import connected_components
from hitlake.llm.language import UNKNOWN, detect_languages, learn
from hitlake.llm.main_text import extract, labelled_pages, learn_weights
from hitlake.llm.near_duplicates import near_duplicate_groups
from hitlake.llm.packing import pack
from hitlake.llm.repeated_lines import remove_repeated_lines
from hitlake.llm.repeated_passages import remove_repeated_passages
from hitlake.llm.search import search
from hitlake.llm.secret_scan import find_secrets, scan_secrets
from hitlake.llm.shards import shard_linked
from hitlake.llm.tokens import WordEncoder, word_encoder
from hitlake.llm.words import runs, words_of

DOCS = "doc_id bigint, text string, n bigint, hash string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, and null, empty, blank and long ones."""
    pick = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "Mi", "é", "tu") for b in ("n.", "ra", "s", "po", "VE", "x")]

    def text(n: int) -> str:
        return "".join(pick.choice(words) + pick.choice(" " * 9 + "\n") for _ in range(n))

    base, shared = text(120), text(40)
    near = [" ".join(w if pick.random() > p else "other" for w in base.split()) for p in (0.01, 0.02, 0.03, 0.05, 0.08) for _ in range(4)]
    return [None, "", " \n ", "ka", "ka", *(text(pick.randint(2, 90)) for _ in range(25)), base, base, *near, text(20) + shared, shared + text(9), shared * 3, text(6000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "extra") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_words_hash_alike_wherever_they_stand():
    data = " a bb\tccc\x0bé bb".encode()
    starts, ends, hashes = words_of(data)
    assert [data[a:b] for a, b in zip(starts, ends, strict=True)] == data.split()
    assert hashes[1] == hashes[4] and len(set(hashes)) == 4
    assert runs(hashes, 1)[1] == runs(hashes, 1)[4] and len(runs(hashes, 6)) == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 4)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert dict(found) == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100)} and len(found) == 71


def test_components_need_few_turns(spark, monkeypatch):
    turns, checked = [], components._all_stars
    monkeypatch.setattr(components, "_all_stars", lambda edges: turns.append(1) or checked(edges))
    found = connected_components(spark.range(3000).selectExpr("id AS a", "id + 1 AS b").coalesce(1)).collect()
    assert {r.component for r in found} == {0} and len(found) == 3001 and len(turns) <= 4


def test_few_edges_take_no_turns_over_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "_linked_to_least", lambda edges: pytest.fail("a turn"))
    found = connected_components(spark.range(500).selectExpr("id * 7 % 500 AS a", "(id * 7 + 1) % 500 AS b").repartition(40)).collect()
    assert {r.component for r in found} == {0} and len(found) == 500


def test_many_edges_are_joined_in_turns(spark, monkeypatch):
    monkeypatch.setattr(components, "SMALL", 10)
    found = connected_components(spark.range(500).selectExpr("id * 7 % 500 AS a", "(id * 7 + 1) % 500 AS b").repartition(4)).collect()
    assert {r.component for r in found} == {0} and len(found) == 500


def test_leaks_equal_a_search_for_every_window(spark, docs, none):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = _texts()
    items = [(0, " ".join(texts[30].split()[10:35])), (1, "ka"), (2, None), (3, ""), (None, texts[-4][-90:]), (1, "ka"), (5, "no such words here"), (6, "lora; KAS")]
    got = {r.doc_id: r for r in find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    for i, text in enumerate(texts):
        words, hits, found = split(text), set(), set()
        for item, passage in items:
            own = split(passage)
            for at in range(max(1, len(own) - 9) if own else 0):
                window = own[at : at + 10]
                for start in range(len(words) - len(window) + 1):
                    if words[start : start + len(window)] == window:
                        hits.add((start, len(window)))
                        found.add(item)
        assert (got[i].n_words, {tuple(h) for h in got[i].hits}, set(got[i]["items"])) == (len(words), hits, found - {None}), i
    assert find_leaks(none, spark.createDataFrame(items, "item_id bigint, text string")).count() == 0
    assert find_leaks(docs, none.withColumnRenamed("doc_id", "item_id")).where(F.size("hits") > 0).count() == 0


def test_a_document_that_holds_a_whole_benchmark(spark):
    words = [f"w{i % 977}x{i % 1009}" for i in range(60_000)]
    items = spark.createDataFrame([(i, " ".join(words[i * 30 : i * 30 + 30])) for i in range(2000)], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string"), items).first()
    assert (found.n_words, len(found.hits), len(found["items"])) == (60_000, 2000 * 21, 2000)


def test_lines_of_repeated_passages_go(spark, none):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\n\nd\n \ny"), (3, "b\nc"), (4, None), (5, "a\nb\nc\nd"), (6, "q\nq\nq\nq\nq"), (7, "")]
    frame = spark.createDataFrame([(i, t, 0, "extra") for i, t in rows], DOCS)
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(frame).collect()}
    assert got == {1: ("a\nb\nc\nd", 4, 0), 2: ("x\ny", 7, 5), 3: ("b\nc", 2, 0), 4: (None, 0, 0), 5: ("", 4, 4), 6: ("q", 5, 4), 7: ("", 1, 0)}
    assert remove_repeated_lines(none).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_near_copies_equal_all_pairs(docs, none, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = {}
    for i, text in enumerate(_texts()):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, words=4).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    assert near_duplicate_groups(none).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 7])
def test_a_common_key_alone_makes_no_family(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    # Made-up signatures that agree in the first three places; the last two also agree in all others, but for one pair in set size.
    rows = [(i, 50, [1, 2, 3, *range(100 * i, 100 * i + 29)]) for i in range(60)]
    rows += [(100, 50, rows[59][2]), (101, 90, rows[58][2])]
    found = near_duplicates._families(spark.createDataFrame(rows, "doc bigint, n_shingles bigint, signature array<int>"), 80).collect()
    assert sorted(map(tuple, found)) == [(59, 59), (100, 59)]


def test_passages_equal_a_scan_in_order(docs, none):
    got, seen = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}, set()
    for i, text in enumerate(_texts()):
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), len(gone), kept), i
    assert remove_repeated_passages(none).count() == 0


def test_search_equals_scoring_every_document(docs, none):
    counts = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in enumerate(_texts())}
    mean, often = sum(c.total() for c in counts.values()) / len(counts), Counter(t for c in counts.values() for t in c)
    got = {}
    for r in search(docs, docs.where("doc_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    for query in range(0, len(counts), 10):
        scores = []
        for i, own in counts.items():
            score = sum(n * math.log(1 + (len(counts) - often[t] + 0.5) / (often[t] + 0.5)) * own[t] * 2.2 / (own[t] + 1.2 * (0.25 + 0.75 * own.total() / mean)) for t, n in counts[query].items() if t in own)
            if score:
                scores.append((-score, i))
        assert [s for _, s in got.get(query, [])] == pytest.approx([-s for s, _ in sorted(scores)[:5]], abs=1e-5)
        assert all((-s == pytest.approx(dict((i, -x) for x, i in scores)[i] * -1, abs=1e-5)) for i, s in got.get(query, []))
    assert search(none, none).count() == 0


def test_search_moves_no_texts(spark, monkeypatch):
    docs = spark.range(60).selectExpr("id AS doc_id", "concat_ws(' ', 'word', id % 7, id % 5, repeat('filler ', 2000)) AS text")
    whole = search(docs, docs.where("doc_id % 4 = 0"), k=3).collect()
    monkeypatch.setattr(search_module, "QUERIES", 4)
    found = search(docs, docs.where("doc_id % 4 = 0"), k=3)
    assert sorted(found.collect()) == sorted(whole) and len(whole) == 45
    assert "CoGroup" not in found._jdf.queryExecution().toString()


def test_search_sends_on_few_documents_that_are_no_results(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choice("abcdefghijklmnopqrst") * pick.randint(1, 3) for _ in range(30))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(40)
    index = search_module.Shard(pa.array([i for i, _ in rows]), [t for _, t in rows], 30.0)
    queries = [(t, n.astype(float)) for t, n in (search_module.terms(t) for _, t in rows[:20])]
    scores = index.scores(queries)
    for own, (i, _) in zip(scores, rows, strict=False):
        floor = np.sort(own[::8])[-10]
        parts = [index.best(np.where(np.arange(4000) % 40 == part, own, 0), floor, 10) for part in range(40)]
        best = sorted((-score, doc) for found in parts for doc, score in zip(*found, strict=True))
        assert len(best) < 250  # of 400 without a floor
        assert [doc for _, doc in best[:10]] == np.lexsort((np.arange(4000), -own.round(6)))[:10].tolist()
    assert search(docs, docs.where("doc_id < 20")).count() == 200


def test_documents_without_links_are_placed_once(spark, monkeypatch):
    placed, filled = [], shards._filled
    monkeypatch.setattr(shards, "_filled", lambda rows, *rest: placed.append(rows.where("grp IS NULL").count()) or filled(rows, *rest))
    docs = spark.range(200).selectExpr("id", "IF(id < 60, id % 6, NULL) AS grp")
    assert shard_linked(docs, "id", "grp", 4).count() == 200 and sum(placed) == 140


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"pair {i // 12}" if i % 6 == 1 else None) for i in range(1003)]
    got = shard_linked(spark.createDataFrame(rows, "doc_id bigint, grp string"), "doc_id", "grp", 10).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [100] * 7 + [101] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    where, groups = {r.doc_id: r.shard for r in got}, {}
    for i, group in rows:
        if group:
            groups.setdefault(group, set()).add(where[i])
    assert len(groups["hot"]) <= 5 and sum(len(s) > 1 for s in groups.values()) <= 5


def test_languages_and_their_mixtures(spark, none):
    # Made-up languages that differ in their syllables.
    pick = random.Random(5)
    make = lambda parts, n: " ".join("".join(pick.choices(parts, k=3)) for _ in range(n))
    one, two = ("ba", "do", "ri"), ("sch", "eng", "ürk")
    known = [(i, make((one, two)[i % 2], 60), i, ("one", "two")[i % 2]) for i in range(40)]
    model = learn(spark.createDataFrame(known, "doc_id bigint, text string, n bigint, lang string"))
    asked = [(1, make(one, 30)), (2, make(two, 30)), (3, make(one, 300) + " " + make(two, 100)), (4, None), (5, "12 %% 3"), (6, "")]
    got = {r.doc_id: r.language for r in detect_languages(spark.createDataFrame([(i, t, 0, "x") for i, t in asked], DOCS), model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["one", "two", "one", UNKNOWN, UNKNOWN, UNKNOWN]
    assert len(got[1].languages) == 1 and got[3].score == pytest.approx(0.7, abs=0.1) and len(got[3].languages) == 2
    empty = learn(none.withColumnRenamed("hash", "lang"))
    assert detect_languages(none, model).count() == 0 and empty.languages == []


def test_documents_stay_when_none_is_labelled(spark):
    rows = [(1, "some words"), (2, "слова"), (3, "12 %% 3"), (4, ""), (5, None), (None, "é")]
    frame = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.known_language(spark, frame, "")
    assert kept.columns == frame.columns and {r.text for r in kept.collect()} == {"some words", "слова", "é"}


def test_one_row_of_each_group_of_near_copies_stays(spark):
    # Made-up rows: near copies with an id, with the same one and without one, and two texts that share an id.
    words, others = ([f"{kind}{i}" for i in range(80)] for kind in ("word", "other"))
    near = " ".join([*words, "end"])
    rows = [(7, " ".join(words)), (5, near), (5, near), (None, " ".join(words)), (None, f"{near} of it"), (5, "a text of its own"), *[(None, " ".join(others[i:])) for i in (0, 0, 1)]]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.first_of_near_copies(spark, frame, "").collect()]
    assert len(kept) == 3 and {(5, near), (5, "a text of its own")} < set(kept) and [t.split()[-1] for i, t in kept if i is None] == ["other79"]


def test_only_rows_with_a_benchmark_passage_go(spark, scratch):
    passage = " ".join(f"word{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, passage), (1, "other text"), (None, f"before {passage}"), (None, "more text"), (None, None), (2, "text")]
    kept = corpus_pipeline.without_benchmarks(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), scratch)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, "other text"), (None, "more text"), (None, None), (2, "text")}


def test_secrets_are_confirmed_by_structure(spark):
    # All credentials here are made up for the test.
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    number = b"\x02\x02\x00\x91"
    key = b"\x02\x01\x00" + number * 8
    key = base64.b64encode(b"\x30" + bytes([len(key)]) + key).decode()
    hidden = base64.b64encode(b"password = correct-horse-battery").decode()
    for text, kind in ((signed, "signed_token"), (key, "private_key"), (hidden, "encoded_secret")):
        assert (3, 3 + len(text), kind) in find_secrets(f"é: {text} end")
        assert not find_secrets(f"é: {text[2:]} end")
    assert find_secrets("token=secret=abcdefghijkl; PassWord: short; AKIA0123456789ABCD") == [(0, 25, "assign"), (44, 62, "access")]
    assert scan_secrets(spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")).where(F.size("secrets") > 0).count() == 0


def test_token_cache_stays_small_over_many_rare_words():
    encoder, letters = WordEncoder(VOCABULARY), "abcdefghijklmnopqrstuvwxyz"
    tracemalloc.start()
    try:
        # Words made up for the test, each occurring once.
        for words in itertools.batched(itertools.islice(itertools.product(letters, repeat=4), 400_000), 1000):
            encoder.encode(" ".join(map("".join, words)))
        assert tracemalloc.get_traced_memory()[0] < 50e6
    finally:
        tracemalloc.stop()
    text = "The first word, aaaa, left the cache; the last ones did not."
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_tokens_equal_those_of_whole_texts():
    encoder, pick = word_encoder(VOCABULARY), random.Random(1)
    signs = "ab'sdré É́ß1½.,!%\n\t\x1c\xa0 İΣσ漢한🙂-<|endoftext|> 'LL"
    for _ in range(2000):
        text = "".join(pick.choice(signs) for _ in range(pick.randint(0, 30)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_letters_of_all_scripts_have_the_vocabulary_s_ids():
    encoder = word_encoder(VOCABULARY)
    for start in range(0, 0x110000, 64):
        letters = [f"a{chr(c)}b" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000]
        for text in (" ".join(letters), " ".join(t for t in letters if unicodedata.category(t[1]) != "Cn" and unicodedata.is_normalized("NFC", t))):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, hex(start)


def test_packing_loses_no_token(docs, none):
    pieces, encoder = pack(docs, VOCABULARY).collect(), word_encoder(VOCABULARY)
    for i, text in enumerate(_texts()):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == encoder.encode(text or "") + b"\1\0\0\0"
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    sequences = {}
    for p in pieces:
        sequences.setdefault((p.sequence_id, p.context), []).append((p.offset, p.length))
    short = 0
    for (_, context), own in sequences.items():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        short += at < context
        assert at <= context
    assert short <= 1 and len({s for s, _ in sequences}) == len(sequences)
    assert pack(none, VOCABULARY).count() == 0


def test_secrets_in_encoded_and_quoted_text():
    # All credentials here are made up for the test.
    encode = lambda text: base64.b64encode(text.encode()).decode()
    number = b"\x02\x02\xff\xff"
    body = base64.b64encode(b"\x30\x33\x02\x01\x00" + number * 12).decode()
    assert "/" in body
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{body[:40]}\n{body[40:]}\n-----END RSA PRIVATE KEY-----"
    token = f"{encode(json.dumps({'alg': 'none'})).rstrip('=')}.{encode(json.dumps({'sub': 'nobody'})).rstrip('=')}."
    for quoted in (pem, json.dumps(pem)[1:-1], json.dumps(json.dumps(pem))[3:-3], json.dumps(pem)[1:-1].replace("/", "\\/")):
        assert (4, 4 + len(quoted), "private_key") in find_secrets(f"é: '{quoted}'")
    for text in (pem, json.dumps({"key": pem}), token, "clé: password = correct-horse-battery", encode(encode(pem))):
        hidden = encode(text)
        assert (3, 3 + len(hidden), "encoded_secret") in find_secrets(f"é: {hidden}"), text
    # Wrapped over lines, encoded many times, and a DSA key of six numbers.
    wrapped = base64.encodebytes(pem.encode() * 2).decode().strip()
    assert (2, 2 + len(wrapped), "encoded_secret") in find_secrets(f": {wrapped} end")
    deep = pem
    for _ in range(9):
        deep = encode(deep)
    assert (0, len(deep), "encoded_secret") in find_secrets(deep)
    dsa = base64.b64encode(b"\x30\x17\x02\x01\x00" + number * 5).decode()
    assert [kind for *_, kind in find_secrets(f"-----BEGIN DSA PRIVATE KEY-----\n{dsa}\n-----END DSA PRIVATE KEY-----")][:1] == ["private_key"]
    assert find_secrets(encode("Nothing is hidden in this très long text")) == []


def test_main_text_leaves_out_what_surrounds_it():
    page = "<html><head><title>T</title><script>var a='<p>'</script></head><body><nav><a>Home</a></nav>{}<footer>All rights reserved here</footer>"
    marked = page.format("<article><h1>Head</h1><p>Some <b>words &amp; more\n of them<br>next<p>Last one here</article>")
    weights = learn_weights([marked] * 5)
    assert extract(marked, weights) == "Head\nSome words & more of them next\nLast one here"
    plain = page.format("<div class='cookie-notice'><p>We use cookies</p></div><div><p>First line of text<p>Second line</div><div id=comments><p>I like it so very much</div>")
    assert extract(plain, weights) == "First line of text\nSecond line"
    assert [extract(p, weights) for p in (None, "", "<p>a < b")] == ["", "", "a < b"]


@pytest.mark.parametrize("part", ["<span>w ", "<a ", "<script ", "<! ", "<a '", "<p class=c{}>w ", "<div></b>"])
def test_broken_pages_take_no_longer_than_others(part):
    start = time.monotonic()
    extract("".join(part.format(i) for i in range(50_000)), {})
    assert time.monotonic() - start < 20


def test_main_text_goes_on_after_an_advert():
    # Made-up pages with adverts longer than the article text before or after them.
    page = "<html><body><p>Site name</p><nav>{}</nav>{}<aside>{}</aside><p>Imprint</p></body></html>"
    many = "buy this now " * 12
    weights = learn_weights([page.format(many, "<article><h1>Head</h1><p>Some text</article>", many)] * 5)
    body = "<p>" + "more text " * 20 + "</p>"
    for advert in (f"<div class='advert'><p>{many}</p></div>", f"<form>{'<input><button>Buy</button>' * 20}</form>"):
        parts = f"<h1>A headline of five words</h1>{advert}{body}{advert}<p>The last words of it</p>"
        for held in (f"<article>{parts}</article>", f"<div>{parts}</div>", f"<article><div><h1>A headline of five words</h1></div>{advert}<div>{body}</div>{advert}<p>The last words of it</p></article>"):
            assert extract(page.format(many, held, many), weights) == "A headline of five words\n" + ("more text " * 20).strip() + "\nThe last words of it", held


def test_labelled_pages_are_different_ones(spark):
    # Made-up pages: many copies of one, some of their own, and some that mark no main text.
    pages = ["<article>copy</article>"] * 50 + [f"<article>page {i}</article>" for i in range(9)] + ["<p>unmarked</p>", "", None]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    assert sorted(labelled_pages(df)) == sorted({p for p in pages if p and "article" in p})
    assert len(labelled_pages(df, sample=4)) == 4
    assert labelled_pages(df.where("html = ''")) == []


def test_rows_without_an_id_and_repeated_ids(spark):
    # Made-up rows: one text under several ids, without one, and one id with a long and a short text.
    text = "\n".join(f"line {i} of this text" for i in range(30))
    other = "\n".join(f"some {i} more words" for i in range(30))
    rows = [(1, text), (2, text), (2, text), (None, text), (None, text), (None, other), (None, None), (3, text + other), (3, "short one"), (None, other + " end")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)

    lines = remove_repeated_lines(docs).collect()
    assert len(lines) == len(rows) and all(r.n_removed == 0 for r in lines if r.doc_id is None) and [r.text for r in lines if r.doc_id == 2] == ["", ""]

    passages = remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in passages if r.n_words > 2) == [(0, 120, 0), (0, 121, 0), (0, 150, 0), (0, 150, 0), (1, 150, 0), (2, 150, 150), (2, 150, 150), (3, 269, 149)]
    assert [r.text for r in passages if r.n_words == 2] == ["short one"]

    groups = [(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()]
    assert sorted(c or 0 for i, c in groups if i is None) == [0, 0, 0, 1, 1] and {c for i, c in groups if i == 2} == {1}

    leaks = find_leaks(docs, spark.createDataFrame([(None, text), (9, text)], "item_id bigint, text string")).collect()
    assert len(leaks) == len(rows) and [r["items"] for r in leaks if r.doc_id == 1] == [[9]]
    assert sorted(r.doc_id or 0 for r in leaks if r.hits) == [0, 0, 1, 2, 2, 3]

    placed = shard_linked(docs, "doc_id", "text", 3).collect()
    assert len(placed) == len(rows) and sorted((r.shard, r.slot) for r in placed) == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (2, 0), (2, 1), (2, 2)]
    assert pack(docs, VOCABULARY).where("start = 0").count() == len(rows)
