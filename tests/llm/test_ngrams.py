"""The word model against the same sums done plainly, and what only the order of words tells."""

from __future__ import annotations

import random
from collections import Counter
from math import log

import pyarrow as pa
import pytest

import corpus_pipeline
from geomarts.llm import ngrams
from geomarts.llm.common import slices
from geomarts.llm.quality_model import quality_scores


def discounts(counts: list[int]):
    t = [sum(n == i for n in counts) for i in range(5)]
    y = t[1] / (t[1] + 2 * t[2]) if t[1] else 0.5
    d2, d3 = (min(max(i - (i + 1) * y * t[i + 1] / t[i], 0.1), i - 0.1) if t[i] else 0.5 for i in (2, 3))
    return lambda n: {0: 0.0, 1: y, 2: d2}.get(n, d3)


def plain_model(texts: list[str]):
    """The log-probability of a text, from counts of all pairs."""
    lines = [["", *ngrams.tokens(t), ""] for t in texts]
    pairs = Counter(p for line in lines for p in zip(line, line[1:]))
    before, kinds = Counter(), Counter(w for _, w in pairs)
    held = Counter()
    of_pair, of_word = discounts(list(pairs.values())), discounts(list(kinds.values()))
    for (v, _), n in pairs.items():
        before[v] += n
        held[v] += of_pair(n)
    base = sum(map(of_word, kinds.values())) / len(pairs) / (len(kinds) + 1)

    def chance(v: str, w: str) -> float:
        lower = (kinds[w] - of_word(kinds[w])) / len(pairs) + base
        if not before[v]:
            return lower
        return (pairs[v, w] - of_pair(pairs[v, w]) + held[v] * lower) / before[v]

    def total(text: str) -> float:
        line = ["", *ngrams.tokens(text), ""]
        return sum(log(chance(v, w)) for v, w in zip(line, line[1:])) if len(line) > 2 else 0.0

    return total


@pytest.mark.parametrize("shared", [0, 40, ngrams.SHARED])
def test_log_probabilities_match_plain_sums(spark, monkeypatch, shared):
    monkeypatch.setattr(ngrams, "SHARED", shared)
    rng = random.Random(3)
    texts = [" ".join(rng.choices("a b c d e f, g. h! ij kl mn".split(), range(11, 0, -1), k=rng.randint(1, 40))) for _ in range(60)]
    odd = [None, "", "new words only", "a a a a b", *texts[40:]]
    model = ngrams.fit(spark.createDataFrame([(t,) for t in texts[:40]], "text string"))
    docs = spark.createDataFrame(list(enumerate(odd)), "doc_id bigint, text string")
    total = plain_model(texts[:40])
    found = {r["doc_id"]: r["total"] for r in ngrams.score_texts(docs, model, ("doc_id",)).collect()}
    assert found == {i: pytest.approx(total(t or ""), rel=1e-5) for i, t in enumerate(odd)}


def test_a_pair_seen_once_is_more_probable_than_an_unseen_one(spark):
    model = ngrams.fit(spark.createDataFrame([("a b c d",), ("d c a",), ("b d",)], "text string"))
    docs = spark.createDataFrame([(1, "a b c"), (2, "a d b")], "doc_id bigint, text string")
    counts = ngrams.count_grams(spark.createDataFrame([("a b",), ("a c",)], "text string")).agg({"*": "count", "n": "sum"}).first()
    assert tuple(counts) == (5, 6)
    found = {r["doc_id"]: r["total"] for r in ngrams.score_texts(docs, model, ("doc_id",)).collect()}
    assert found[1] > found[2]


def test_known_words_in_senseless_order_are_not_kept(spark):
    # Neighbouring letters are the same in any order of these made-up words.
    words = [f"ta{c}at" for c in "bcdfghjklmnp"]
    line = lambda start, step: " ".join(words[(start + i * step) % 12] for i in range(60))
    docs = [(i, line(i, 1), "en") for i in range(40)] + [(100, line(5, 1), "en"), (101, line(5, 5), "en")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id bigint, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_scores(docs, labels).collect()}
    assert kept == {i: i != 101 for i in [*range(40), 100, 101]}


def test_pipeline_drops_senseless_order_and_keeps_null_ids(spark, scratch):
    words = [f"ta{c}at" for c in "bcdfghjklmnp"]  # made up for the test
    line = lambda start, step: " ".join(words[(start + i * step) % 12] for i in range(60))
    docs = [*((i, line(i, 1)) for i in range(40)), (100, line(5, 1)), (101, line(5, 5)), (None, line(5, 5))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in docs], "doc_id bigint, text string, lang string")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = [r["doc_id"] for r in corpus_pipeline.keep_quality(spark, docs, str(scratch)).collect()]
    assert sorted(kept, key=str) == sorted([*range(40), 100, None], key=str)


def test_slices_are_small_and_lose_no_row():
    batches = [pa.record_batch({"n": list(range(at, at + size))}) for at, size in ((0, 1000), (1000, 0), (1000, 3))]
    parts = [part.column("n").to_pylist() for part in slices(batches, rows=256)]
    assert max(map(len, parts)) == 256 and sum(parts, []) == list(range(1003))
