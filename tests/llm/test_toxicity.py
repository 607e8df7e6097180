"""Toxic words are told apart at full length, however rare they are and however they reach the documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geomarts.llm import toxicity


@pytest.mark.parametrize("shared", [toxicity.SHARED, 3])
def test_rare_compound_of_an_ordinary_word_is_toxic(spark, monkeypatch, shared):
    monkeypatch.setattr(toxicity, "SHARED", shared)
    # Made-up texts; the toxic word is invented for the test.
    plain, toxic = "the keyboards in the office are ready for use", "the keyboardsmirk in the office is ready for use"
    texts = [plain] * 200 + [toxic] * 6 + [plain, toxic, toxic, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(206)], "doc_id bigint, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.toxicity_scores(docs, labels, F.lit(True)).collect()}
    assert len(found) == len(texts)
    assert [found[i] for i in range(206, 210)] == [0, 1, 1, 0]


@pytest.mark.parametrize("shared", [toxicity.SHARED, 1])
def test_toxic_phrase_of_ordinary_words(spark, monkeypatch, shared):
    monkeypatch.setattr(toxicity, "SHARED", shared)
    # Made-up texts; both classes use the same words equally often, but only toxic ones say "go home".
    plain, toxic = "they go out and then come home to eat", "they go home and then come out to eat"
    texts = [plain] * 400 + [toxic] * 400 + ["we eat and go out", "we eat and go home", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i >= 400)) for i in range(800)], "doc_id bigint, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.toxicity_scores(docs, labels, F.lit(True)).collect()}
    assert [found[i] for i in range(800, 804)] == [0, 1, 0, 0]
    assert found[0] == 0 and found[799] == 1


def test_pairs_are_counted_by_class(spark):
    docs = spark.createDataFrame([("A b a b", 1), ("a b", 0), ("é", 0), (None, 0), ("", 1)], "text string, group int")
    found = {(r["before"], r["word"]): (r["t"], r["o"]) for r in toxicity.count_pairs(docs).collect()}
    assert found == {("", "a"): (1, 1), ("a", "b"): (2, 1), ("b", "a"): (1, 0), ("", "é"): (0, 1)}
