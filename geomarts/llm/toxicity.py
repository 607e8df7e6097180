"""Toxicity: does a text use expressions that toxic writing uses more than ordinary writing?

Each class has a Kneser-Ney model of words: how likely a word is after the word
before it. Words that a class has seldom seen in that place fall back on counts
that both classes share, so that a rare expression moves the score of neither. A
document's score compares the two log-likelihoods, divided by its length. A
phrase of ordinary words counts if toxic writing joins them and other writing
does not.

All pairs of neighbouring words of all labelled texts are counted in Spark. Only
words and pairs that tell the classes apart are needed for scoring.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.common import join_small, texts
from geomarts.llm.words import MEMORY, slices, words_of
from geomarts.session import store

DISCOUNT = 0.75
# Shared counts given to both classes: as a share of all text for single words,
# and as a number of words after each word for pairs.
POOLED_SHARE = 0.2
POOLED_PAIRS = 30
# Log ratios up to this are differences of topic and style, and count as none.
DRIFT = 2.2
# Words added to a text's length, so that one word does not decide a short text.
PRIOR = 30
# Bins for fitting the score's scale.
BINS = 2000
# Most expressions sent to every task; the others are joined to the documents'.
SHARED = 500_000


def count_pairs(docs: DataFrame) -> DataFrame:
    """``before``, ``word``, ``t`` and ``o``: how often toxic and other texts have two words in a row.

    ``docs`` has ``text`` and ``group`` (1 toxic, 0 other). The first word of a
    text follows the empty word. Tasks add up their own counts first, and pass
    them on in order and as one string a pair (no word has a space), which takes
    less room in the shuffle.
    """

    def flush(counts: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        for group, seen in enumerate(counts):
            pairs = sorted(seen)
            n, none = pa.array(map(seen.get, pairs), pa.int64()), pa.array(np.zeros(len(seen), dtype=np.int64))
            yield pa.record_batch(
                {
                    "pair": pa.array(map(" ".join, pairs), pa.string()),
                    "t": n if group else none,
                    "o": none if group else n,
                }
            )
            seen.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, group in zip(texts(batch.column("text")), batch.column("group").to_pylist()):
                words = words_of(text)
                counts[group].update(zip(["", *words], words))
                if sum(map(len, counts)) > MEMORY:
                    yield from flush(counts)
        yield from flush(counts)

    counted = docs.select("text", "group").mapInArrow(count, "pair string, t bigint, o bigint")
    counted = counted.groupBy("pair").agg(F.sum("t").alias("t"), F.sum("o").alias("o"))
    return counted.select(F.substring_index("pair", " ", 1).alias("before"), F.substring_index("pair", " ", -1).alias("word"), "t", "o")


def _telling(ratio: Column) -> Column:
    """What a log ratio adds to the evidence: its part beyond ``DRIFT``, in either direction."""
    return F.signum(ratio) * F.greatest(F.abs(ratio) - DRIFT, F.lit(0.0))


def telling_expressions(docs: DataFrame) -> DataFrame:
    """``before``, ``word`` and ``value``: expressions that toxic writing uses more, or less, than other writing.

    ``docs`` has ``text`` and ``group`` (1 toxic, 0 other). A single word has a
    null ``before``; the value of a pair is what it adds to that of its second
    word. Pairs seen once tell nothing. The result is empty if a class is.
    """
    pairs = count_pairs(docs).transform(store)

    # How many different words each word follows, by class.
    words = pairs.groupBy("word").agg(F.expr("count_if(t > 0) AS kt"), F.expr("count_if(o > 0) AS ko")).transform(store)
    seen = words.selectExpr("sum(kt) AS t", "sum(ko) AS o", "count_if(kt > 0) AS types_t", "count_if(ko > 0) AS types_o").first()
    if not seen["t"] or not seen["o"]:
        return words.selectExpr("'' AS before", "word", "0D AS value").limit(0)
    shared = (F.col("kt") + F.col("ko")) / (seen["t"] + seen["o"])

    def lean(k: str, total: int, types: int) -> Column:
        """A word's probability in one class, relative to the shared one."""
        own = F.greatest(F.col(k) - DISCOUNT, F.lit(0.0)) / shared
        return (own + DISCOUNT * types + POOLED_SHARE * total) / (total * (1 + POOLED_SHARE))

    words = words.select(
        "word",
        shared.alias("shared"),
        lean("kt", seen["t"], seen["types_t"]).alias("lean_t"),
        lean("ko", seen["o"], seen["types_o"]).alias("lean_o"),
    )
    ratio = F.log(F.col("lean_t") / F.col("lean_o"))
    single = words.select(F.lit(None).cast("string").alias("before"), "word", _telling(ratio).alias("value"))

    contexts = pairs.groupBy("before").agg(
        F.sum("t").alias("nt"), F.sum("o").alias("no"), F.expr("count_if(t > 0) AS ft"), F.expr("count_if(o > 0) AS fo")
    ).where("nt + no > 1")
    both = F.col("t") + F.col("o") - DISCOUNT + DISCOUNT * (F.col("ft") + F.col("fo")) * F.col("shared")
    pooled = both / (F.col("nt") + F.col("no"))

    def chance(n: str, total: str, followers: str, lean: str) -> Column:
        own = F.greatest(F.col(n) - DISCOUNT, F.lit(0.0))
        return (own + (DISCOUNT * F.col(followers) + POOLED_PAIRS) * pooled * F.col(lean)) / (F.col(total) + POOLED_PAIRS)

    added = F.log(chance("t", "nt", "ft", "lean_t") / chance("o", "no", "fo", "lean_o")) - ratio
    joined = pairs.where("t + o > 1").join(contexts, "before").join(words, "word")
    return single.unionByName(joined.select("before", "word", _telling(added).alias("value"))).where("value != 0")


def _evidence(docs: DataFrame, values: DataFrame) -> DataFrame:
    """``doc_id`` and ``evidence``, the length-normalised log ratio of a text.

    Tasks get the telling expressions while there are at most ``SHARED``. Beyond
    that each document's words and pairs are counted and joined to them.
    """
    docs = docs.select("doc_id", "text")
    if values.count() > SHARED:
        return _joined_evidence(docs, values)
    table = values.toArrow().to_pydict()
    known = {(b, w) if b is not None else w: v for b, w, v in zip(table["before"], table["word"], table["value"])}
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            out = []
            for text in texts(batch.column("text")):
                words = words_of(text)
                found = [known[x] for x in words if x in known]
                found += [known[x] for x in zip(["", *words], words) if x in known]
                out.append(sum(found) / (len(words) + PRIOR))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "evidence": pa.array(out, pa.float64())})

    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, evidence double")


def _joined_evidence(docs: DataFrame, values: DataFrame) -> DataFrame:
    """As :func:`_evidence`, for any number of telling expressions."""

    def expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        kind = pa.list_(pa.struct([("before", pa.string()), ("word", pa.string()), ("times", pa.int64())]))
        for batch in slices(batches):
            words = [words_of(t) for t in texts(batch.column("text"))]
            counts = [Counter(zip(["", *ws], ws)) + Counter((None, w) for w in ws) for ws in words]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "row": pa.array(range(row, row + len(words)), pa.int64()),
                    "size": pa.array([len(ws) + PRIOR for ws in words], pa.int64()),
                    "found": pa.array([[(*x, n) for x, n in c.items()] for c in counts], kind),
                }
            )
            row += len(words)

    kept = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row bigint, size bigint"
    found = docs.mapInArrow(expressions, f"{kept}, found array<struct<before: string, word: string, times: bigint>>")
    # A null cannot be joined on, and no word has a space.
    key = F.concat_ws(" ", "before", "word")
    rows = found.select("doc_id", "row", "size", F.expr("inline_outer(found)")).withColumn("key", key)
    return (
        rows.join(values.select(key.alias("key"), "value"), "key", "left")
        .groupBy("doc_id", "row", "size")
        .agg(F.coalesce(F.sum(F.col("times") * F.col("value")), F.lit(0.0)).alias("total"))
        .select("doc_id", (F.col("total") / F.col("size")).alias("evidence"))
    )


def _fit_cut(scored: DataFrame) -> float:
    """The evidence from which a text is called toxic: the best F1 over the examples (``group``)."""
    level = F.greatest(F.floor(F.col("evidence") * BINS), F.lit(0))
    counts = np.zeros((2, BINS + 1))
    for r in scored.select("group", F.least(level, F.lit(BINS)).alias("bin")).groupBy("group", "bin").count().collect():
        counts[r["group"], r["bin"]] = r["count"]
    above = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    f1 = 2 * above[1] / np.maximum(above.sum(axis=0) + counts[1].sum(), 1)
    return (1 + int(np.argmax(f1[1:]))) / BINS


def toxicity_scores(docs: DataFrame, labels: DataFrame, train_on: Column) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``predicted`` for every document.

    ``labels`` gives ``toxic`` as 0 or 1 by ``doc_id``; only ids for which the
    condition ``train_on`` holds are learned from. Null labels are ignored, an
    id labelled both ways counts as toxic, and a null or empty text scores as
    one without evidence. Repeated rows are scored alike, and texts of any
    length are read whole. If one class has no examples, no text has evidence.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & train_on)
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("group"))
    )
    values = telling_expressions(join_small(docs.select("doc_id", "text"), known)).transform(store)
    scored = _evidence(docs, values).transform(store)
    cut = _fit_cut(join_small(scored, known))
    score = 1 / (1 + F.exp(2 - 2 * F.col("evidence") / cut))
    return scored.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
