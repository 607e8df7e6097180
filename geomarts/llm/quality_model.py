"""Quality classifier: how surprising is a document to a model of trusted text?

An interpolated Kneser-Ney model of words learns from trusted documents which
words there are and which follow each other. Shouting, symbol noise, table
debris and words in senseless order are all improbable under it, so such
documents get a high perplexity. What counts as too high is set per language,
from a quantile of trusted documents that the model has not learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.common import filter_ids, join_small
from geomarts.llm.ngrams import fit, score_texts
from geomarts.session import materialize

# Characters of average text added to every document, so that a few unusual
# words do not condemn a very short text.
PRIOR = 40
# One in so many trusted documents sets the thresholds; the model learns from the others.
FOLDS = 5


def quality_scores(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, slack: float = 1.15) -> DataFrame:
    """``doc_id``, ``perplexity``, ``threshold`` and ``kept`` for every document.

    ``labels`` marks trusted documents with ``quality`` 1; an id labelled both
    ways is trusted. A fifth of them, chosen by id, sets the thresholds and the
    model learns from the rest; if either part has no words, all of them do
    both. A document is kept if its perplexity is at most ``slack`` times the
    ``quantile`` of that fifth in its language (``lang``); languages without
    such text, null included, take the quantile over all of it. A text that is
    null or has no words has a null perplexity and is not kept. Without any
    trusted document every text with words is kept. Repeated rows are scored
    alike, and other columns are ignored.
    """
    trusted = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)) == 0
    learned, judges = trusted.where(~fold), trusted.where(fold)
    model = fit(filter_ids(docs.select("doc_id", "text"), learned, keep=True))
    if not model.unseen:
        judges = trusted
        model = fit(filter_ids(docs.select("doc_id", "text"), trusted, keep=True))
    scores = score_texts(docs, model, ("doc_id", "lang")).transform(materialize)

    if filter_ids(scores, judges, keep=True).where("size > 0").isEmpty():
        judges = trusted
    usual = filter_ids(scores, judges, keep=True).agg(F.sum("total") / F.sum("size")).first()[0]
    mean = (F.col("total") + PRIOR * F.lit(usual or 0.0)) / (F.col("size") + PRIOR)
    scores = scores.select("doc_id", "lang", F.when(F.col("size") > 0, F.exp(-mean)).alias("perplexity"))
    known = filter_ids(scores, judges, keep=True).where("perplexity IS NOT NULL")
    level = (slack * F.percentile_approx("perplexity", quantile, 10_000)).alias("threshold")
    overall = known.agg(level).first()["threshold"]
    by_lang = known.where("lang IS NOT NULL").groupBy("lang").agg(level).transform(materialize)
    threshold = F.coalesce("threshold", F.lit(overall if overall is not None else float("inf")))
    return join_small(scores, by_lang, "lang", "left").select(
        "doc_id",
        "perplexity",
        threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"),
    )
