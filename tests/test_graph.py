"""Connected components against a plain union-find, on the shapes that are slow for label passing."""

from __future__ import annotations

import random

import pytest

from geomarts.operators.graph import connected_components


def plain(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a = b if a is None else a
        b = a if b is None else b
        if a is not None:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {x: find(x) for x in root}


def shuffled_chain(n: int):
    ids = list(range(n))
    random.Random(7).shuffle(ids)
    return list(zip(ids, ids[1:]))


@pytest.mark.parametrize(
    "edges",
    [
        [(i, i + 1) for i in range(1000)],
        shuffled_chain(1000),
        [(0, i) for i in range(1, 500)] + [(1000, i) for i in range(1001, 1500)] + [(499, 1499)],
        [(5, 5), (None, 7), (8, None), (None, None), (1, 2), (2, 1), (1, 2)],
        [],
    ],
    ids=["chain", "shuffled chain", "two stars", "loops and nulls", "empty"],
)
def test_components_match_union_find(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == plain(edges)
