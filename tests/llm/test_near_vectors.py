"""Groups of near embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from hitlake.llm import near_vectors
from hitlake.llm.near_vectors import near_vector_groups

VECTORS = "vec_id bigint, embedding array<float>, label int, n bigint, cell string"


def brute(rows, least=0.9):
    """Links and component of every id, over rows whose ids differ."""
    usable = {i: np.array(v, float) for i, v in rows if v is not None and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = sorted(usable)
    units = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    near = units @ units.T >= least
    label = np.arange(len(ids))
    while (new := np.where(near, label, len(ids)).min(1)).tolist() != label.tolist():
        label = new
    found = {i: (0, i) for i, _ in rows}
    return found | {i: (int(n) - 1, ids[k]) for i, n, k in zip(ids, near.sum(1), label, strict=True)}


def _rows():
    random = np.random.default_rng(1)
    base = random.normal(size=(300, 8))
    near = [b + random.normal(scale=0.05, size=8) for b in base[:40] for _ in range(6)]
    hot = [base[0] + random.normal(scale=0.02, size=8) for _ in range(200)]
    vectors = [v.astype("f4").tolist() for v in (*base, *near, *hot, *(base[7],) * 50, base[7] * 2)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0] * 7 + [None], [float("inf")] + [1.0] * 7, [1.0] * 3, [-0.0] * 7 + [1.0], [0.0] * 7 + [1.0], [3e38] * 8, [1e-40] * 8]
    return list(enumerate(vectors + odd))


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2, "extra") for i, v in rows], VECTORS).repartition(5)


def _found(df):
    return {r.vec_id: (r.n_links, r.component_id) for r in df.collect()}


def test_all_links_are_found_when_asked_for(spark, monkeypatch):
    # Small cells and blocks, so that the search crosses borders and cells are split.
    monkeypatch.setattr(near_vectors, "CELL", 40)
    monkeypatch.setattr(near_vectors, "BLOCK", 60)
    rows = _rows()
    assert _found(near_vector_groups(_table(spark, rows), recall=1.0)) == brute(rows)


def test_recall_and_no_false_links(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL", 20)
    rows = _rows()
    got, want = _found(near_vector_groups(_table(spark, rows), recall=0.95)), brute(rows)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.93 * sum(n for n, _ in want.values())


def test_repeated_and_missing_ids(spark):
    a, b = [1.0] * 8, [1.0] * 7 + [-9.0]
    rows = [(1, a), (1, a), (2, a), (3, b), (None, a), (None, None)]
    got = sorted(((r.vec_id, r.n_links, r.component_id) for r in near_vector_groups(_table(spark, rows)).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3), (None, 0, None), (None, 0, None)]


def test_no_usable_vectors(spark):
    assert near_vector_groups(_table(spark, [])).count() == 0
    assert _found(near_vector_groups(_table(spark, [(1, None), (2, [0.0])]))) == {1: (0, 1), 2: (0, 2)}
