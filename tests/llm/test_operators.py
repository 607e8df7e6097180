"""Every operator on odd rows and empty tables, against plain versions where results are exact."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import plain
import pytest

import corpus_pipeline
from geomarts.llm import language
from geomarts.llm.decontamination import benchmark_matches, drop_contaminated
from geomarts.llm.packing import best_filling, packing_patterns
from geomarts.llm.pii import mod97, redact
from geomarts.llm.secret_scan import secret_spans
from geomarts.llm.toxicity import toxicity_scores


def test_secrets_follow_names_and_redaction_hides_data():
    text = 'k = "Zx81kQ9vTr45LmPw"\nsigning_secret = k'  # made up for the test
    assert [text[a:b] for kind, a, b, _ in secret_spans(text) if kind == "named"] == ["Zx81kQ9vTr45LmPw"]
    assert redact("write to a.b@c.de now") == "write to [EMAIL] now"
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")


def test_few_lengths_need_few_sequences():
    histogram = {3000: 2000, 548: 4000} | {length: 100 for length in range(1001, 1021)}
    patterns = packing_patterns(histogram, 4096)
    used = Counter()
    for times, filling in patterns:
        assert sum(filling) <= 4096
        for length in filling:
            used[length] += times
    assert used == histogram and sum(times for times, _ in patterns) == 2500


def test_fillings_waste_as_little_as_any_choice_of_pieces():
    rng = np.random.default_rng(2)
    for _ in range(200):
        left = {int(n): int(rng.integers(1, 4)) for n in rng.integers(3, 60, size=5)}
        pieces = [n for n, k in left.items() for _ in range(k)]
        sums = {0}
        for piece in pieces:
            sums |= {s + piece for s in sums}
        filling = best_filling(100, sorted(left), left)
        assert sum(filling) == max(s for s in sums if s <= 100) and not Counter(filling) - Counter(pieces)


def test_word_probability_sums_all_segmentations():
    pieces = {"▁a": 0, "▁ab": 1, "a": 2, "b": 3, "ab": 4, "ba": 5}
    table = np.array([[0.1], [0.2], [0.15], [0.25], [0.2], [0.1], [0.0], [1e-7]])
    chance = dict(zip(pieces, table[:, 0])) | {"▁": 1e-7}
    word, total = "▁abab", 0.0
    for n in range(len(word)):
        for cuts in combinations(range(1, len(word)), n):
            parts = [word[i:j] for i, j in zip((0, *cuts), (*cuts, len(word)))]
            total += np.prod([chance.get(p, 0.0) for p in parts])
    assert np.exp(language._score_words(["abab"], pieces, table))[0, 0] == pytest.approx(total)


def test_leaks_are_found_whole(spark):
    item = "What colour is the northern tower at dawn over there? The tower is pale red."
    filler = "nothing to see in these plain words " * 30
    docs = [(1, filler + item.upper() + filler), (2, filler), (3, None), (4, item[:40]), (5, "")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    assert [(r["doc_id"], r["item_id"]) for r in benchmark_matches(docs, benchmark).collect()] == [(1, 7)]
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()) == [2, 3, 4, 5]
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_stages_keep_the_columns_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf_small).columns == docs.columns
