"""Vector and text searches against all pairs, on small rows with every oddity."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geomarts.llm import hard_negatives as hn
from geomarts.llm.vector_graph import nearest_vectors

VECTORS = "vec_id bigint, embedding array<float>, label int, score string, block int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors, a large group of copies, repeated rows and rows that take no part."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(900, 8)).astype(np.float32) + 3 * rng.integers(0, 2, size=(900, 1))
    points[300:600] = points[300]
    rows = [(i, p.tolist(), i % 4, "x", None) for i, p in enumerate(points)]
    rows += [rows[0], rows[0], rows[50]]
    odd = [None, [], [0.0] * 8, [1.0] * 7 + [None], [math.nan] * 8, [math.inf] * 8]
    rows += [(1000 + 50 * i, v, 1, "x", None) for i, v in enumerate(odd)]
    rows += [(None, [1.0] * 8, 1, "x", None), (1300, [1.0, 2.0], 1, "x", None), (1350, [1.0] * 8, None, "x", None)]
    return spark.createDataFrame(rows, VECTORS)


def _usable(frame, zero: bool, labelled: bool) -> dict[int, tuple[np.ndarray, int]]:
    out = {}
    for r in frame.collect():
        v = r["embedding"]
        if r["vec_id"] is None or not v or None in v or not np.isfinite(v).all() or (labelled and r["label"] is None):
            continue
        if zero or np.any(v):
            out[r["vec_id"]] = (np.array(v, dtype=np.float64), r["label"])
    return out


def test_neighbours_are_exact_on_few_vectors(vectors):
    rows = _usable(vectors, zero=False, labelled=False)
    found: dict[int, list] = {}
    for r in nearest_vectors(vectors, "vec_id % 50 = 0", k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["score"], r["vec_id"]))
    hits = total = 0
    for q, (v, _) in rows.items():
        if q % 50 == 0:
            near = sorted((math.dist(v, w), i) for i, (w, _) in rows.items() if i != q and len(w) == len(v))[:10]
            got = found.pop(q, [])
            assert [r for r, *_ in got] == list(range(1, len(near) + 1))
            assert all(score == pytest.approx(math.dist(v, rows[i][0]), abs=1e-12) for _, score, i in got)
            hits += len({i for _, i in near} & {i for *_, i in got})
            total += len(near)
    assert not found and hits >= 0.98 * total
    assert nearest_vectors(vectors.limit(0), "vec_id % 50 = 0").count() == 0


def test_hard_negatives_equal_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 64)
    rows = {i: (np.floor(256 * v), label) for i, (v, label) in _usable(vectors, zero=True, labelled=True).items()}
    want = set()
    for a, (v, label) in rows.items():
        if a % 50 == 0:
            scores = sorted((-int(v @ w), i, other) for i, (w, other) in rows.items() if i != a and len(w) == len(v))
            for p, positive, _ in [s for s in scores if s[2] == label][:5]:
                inside = [(n, i) for n, i, other in scores if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
                want |= {(a, positive, k, i, -p, -n) for k, (n, i) in enumerate(inside, 1)}
    assert want
    for anchors_at_once in (100_000, 5):
        monkeypatch.setattr(hn, "ANCHORS", anchors_at_once)
        found = [tuple(r) for r in hn.hard_negatives(vectors, "vec_id % 50 = 0").collect()]
        assert len(found) == len(want) and set(found) == want
    assert hn.hard_negatives(vectors.limit(0), "vec_id % 50 = 0").count() == 0


def test_hilbert_neighbours_are_adjacent_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hn.hilbert_keys(cells, 3)
    walk = cells[sorted(range(len(cells)), key=lambda i: keys[i].tobytes())]
    assert len(np.unique(keys, axis=0)) == len(cells)
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def _ranking(docs, items, k):
    """Every document scored for every item, term by term."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    bags = [(i, Counter(term.findall(lower(t)))) for i, t in docs]
    bags = [(i, b, b.total()) for i, b in bags if b]
    n_docs, total = len(bags), sum(n for *_, n in bags)
    df = Counter(t for _, b, _ in bags for t in b)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, bag, n in bags:
            m = 75 + 25 * n * n_docs // total
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m)) for t in term.findall(lower(text)) if t in bag)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return out
