"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import plain
import pytest

from geomarts.llm import near_duplicates as nd


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_walk_links_what_all_pairs_link(distance):
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 2**64, 30, dtype=np.uint64)
    noisy = [int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 6))) for c in np.repeat(centres, 12)]
    prints = sorted({*noisy, 0, 1, 2**64 - 1})
    keys = np.array(prints, dtype=np.uint64)
    expected = plain.components(range(len(keys)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= distance)
    edges = set()
    for turn, allowance in ((0, distance // 2), (32, (distance - 1) // 2)):
        if allowance < 0:
            continue
        turned = keys if not turn else keys << np.uint64(turn) | keys >> np.uint64(64 - turn)
        order = np.argsort(turned)
        labels = nd.walk(turned[order], turned[order], distance, allowance)
        edges |= {(int(order[i % len(keys)]), int(order[j % len(keys)])) for i, j in enumerate(labels)}
    linked = edges | {(b, a) for a, b in edges}
    assert plain.components(range(len(keys)), lambda a, b: (a, b) in linked) == expected


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies with small edits, odd white space, empty and null texts, repeated rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts: list = [None, "", " \t\n", "one", "One", "two words", "a b c d", "A  b\nC\x0bd", "Été été   x y z"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=150)
        for _ in range(5):
            copy = list(words)
            copy[rng.randrange(150)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(i * 3 + 1, text) for i, text in enumerate(texts)]
    return rows + rows[-2:] + [(None, "one"), (None, "only here, without an id")]


@pytest.mark.parametrize("leaf", [8, nd.LEAF])
def test_groups_match_all_pairs(spark, rows, leaf, monkeypatch):
    monkeypatch.setattr(nd, "LEAF", leaf)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS first", "'x' AS fingerprint")
    found = nd.near_duplicates(docs, words=4, distance=4).collect()
    prints = {i: plain.fingerprint(t, 4) for i, t in rows if i is not None}
    groups = plain.components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is not None:
            assert r["fingerprint"] % 2**64 == prints[r["doc_id"]]
            assert r["component_id"] == groups[r["doc_id"]]
    assert len(set(groups.values())) < len(prints)


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'kept' AS source")
    left = nd.drop_near_duplicates(docs, words=4, distance=4)
    prints = {i: plain.fingerprint(t, 4) for i, t in rows if i is not None}
    groups = plain.components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert left.columns == docs.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(groups.values()))
    assert ids.count(None) == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert nd.near_duplicates(docs).count() == 0
    assert nd.drop_near_duplicates(docs).count() == 0
