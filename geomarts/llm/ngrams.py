"""Kneser-Ney models over pairs of neighbouring words, counted, smoothed and applied with Spark.

A word is known by a 64-bit code, and a pair by a mix of two. Every pair counts,
those that occur once too. What words and pairs add to the log-probability of a
text is one table of values by code, as large as the corpus makes it. Frequent
codes, which most texts have, go to every task; each text's other codes are
joined to the rest of the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.common import slices, texts
from geomarts.session import store

TOKENS = re.compile(r"\w+|[^\w\s]+")
DITTO = "\x01"

# Words a task counts at once, and words whose codes it remembers; this bounds its memory.
STEP = 1 << 20
REMEMBERED = 1 << 17
# Most codes sent to every task.
SHARED = 2_000_000
# Pairs are shuffled in so many bundles per task, which take less room than rows.
BUNDLES = 1024
# Bits of the filter that keeps most codes without a value out of the join.
FILTER_BITS = 27


def tokens(text: str) -> list[str]:
    """Words and runs of signs; what repeats the text before it, up to the last space, becomes one ditto sign."""
    parts = text.split()
    return TOKENS.findall(" ".join([*parts[:1], *(DITTO if a == b else b for a, b in zip(parts, parts[1:]))]))


class Codes(dict):
    """The 64-bit code of each word, remembered for words seen lately."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        code = int.from_bytes(blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
        self[word] = code
        return code

    def of(self, words: list[str]) -> np.ndarray:
        """The codes of a text's words, between two empty words; a text without words has none."""
        return np.fromiter(map(self.__getitem__, ["", *words, ""] if words else []), np.int64)


def count_grams(docs: DataFrame) -> DataFrame:
    """``before``, ``word``, ``n``: how often two words follow each other.

    The empty word stands before and after each text.
    """

    def bundle(parts: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.concatenate(parts, axis=1)
        before, word = pairs[:, np.lexsort((pairs[1], pairs[0], (pairs[0] ^ pairs[1]) % BUNDLES))]
        first = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (word[1:] != word[:-1])])
        n = np.diff(np.r_[first, len(before)])
        before, word = before[first], word[first]
        bundles, at = np.unique((before ^ word) % BUNDLES, return_index=True)
        ends = pa.array(np.r_[at, len(before)], pa.int32())
        columns = {"before": before, "word": word, "n": n.astype(np.int32)}
        return pa.record_batch(
            {"bundle": bundles.astype(np.int32)} | {k: pa.ListArray.from_arrays(ends, pa.array(v)) for k, v in columns.items()}
        )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, parts, size = Codes(), [], 0
        for batch in slices(batches):
            for text in texts(batch.column("text")):
                line = codes.of(tokens(text))
                for at in range(0, len(line) - 1, STEP):
                    part = line[at : at + STEP + 1]
                    parts.append(np.stack([part[:-1], part[1:]]))
                    size += len(part) - 1
                    if size >= STEP:
                        yield bundle(parts)
                        parts, size = [], 0
        if parts:
            yield bundle(parts)

    bundled = docs.select("text").mapInArrow(pairs, "bundle int, before array<bigint>, word array<bigint>, n array<int>")
    rows = bundled.repartition("bundle").select("bundle", F.inline(F.arrays_zip("before", "word", "n")))
    return rows.groupBy("bundle", "before", "word").agg(F.sum("n").alias("n")).drop("bundle")


def _discount(n: str, counts: DataFrame) -> Column:
    """The discount of a count ``n`` in modified Kneser-Ney: it follows from how many ``counts`` are 1 to 4."""
    rare = {r[n]: r["k"] for r in counts.where(F.col(n) <= 4).groupBy(n).agg(F.count(F.lit(1)).alias("k")).collect()}
    t = [rare.get(i, 0) for i in range(5)]
    y = t[1] / (t[1] + 2 * t[2]) if t[1] else 0.5
    d2, d3 = (min(max(i - (i + 1) * y * t[i + 1] / t[i], 0.1), i - 0.1) if t[i] else 0.5 for i in (2, 3))
    return F.when(F.col(n) == 1, y).when(F.col(n) == 2, d2).otherwise(d3)


@dataclass(frozen=True)
class Model:
    """``values`` has ``code``, ``value`` and ``n``: what a word or pair adds to ``unseen``, the log-probability of an unknown word."""

    values: DataFrame
    unseen: float


def fit(docs: DataFrame) -> Model:
    """The model of the column ``text``."""
    pairs = count_grams(docs).transform(store)
    if pairs.isEmpty():
        return Model(pairs.selectExpr("word AS code", "0F AS value", "n"), 0.0)

    pairs = pairs.withColumn("d", _discount("n", pairs))
    # Each word stands as often before another as after one; the empty word once per text.
    after = pairs.groupBy(F.col("before").alias("word")).agg(F.sum("d").alias("held"))
    into = pairs.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"))
    words = into.join(after, "word").transform(store)
    # How probable a word is after any other: by the number of different words it follows.
    words = words.withColumn("d", _discount("k", words))
    contexts, held, kinds = words.agg(F.sum("k"), F.sum("d"), F.count(F.lit(1))).first()
    base = held / contexts / (kinds + 1)
    words = words.select("word", "n", "held", ((F.col("k") - F.col("d")) / contexts + base).alias("chance"))

    unseen = float(np.log(base))
    back = F.col("held") / F.col("n")
    found = words.select(F.col("word").alias("code"), (F.log(back * F.col("chance")) - unseen).cast("float").alias("value"), "n")
    # Joined by size: on the driver, a table of all words would take more room than the texts' frequent codes.
    joined = pairs.join(words.selectExpr("word AS before", "held"), "before").join(words.select("word", "chance"), "word")
    joined = joined.select(
        F.shiftleft("before", 1).bitwiseXOR(F.col("word")).alias("code"),
        F.log1p((F.col("n") - F.col("d")) / (F.col("held") * F.col("chance"))).cast("float").alias("value"),
        "n",
    )
    return Model(found.unionByName(joined).transform(store), unseen)


def _split(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The most frequent codes, at most ``SHARED``, and the others."""
    level = F.floor(8 * F.log2("n"))
    least, size = float("inf"), 0
    for r in sorted(values.groupBy(level.alias("level")).count().collect(), reverse=True):
        size += r["count"]
        if size > SHARED:
            break
        least = r["level"]
    return values.where(level >= least), values.where(level < least)


def _filter(codes: DataFrame) -> np.ndarray:
    """A bit for each possible start of a code, set if a code has it."""
    place = F.shiftrightunsigned("code", 64 - FILTER_BITS)
    bits = codes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, CAST(shiftrightunsigned(code, {64 - FILTER_BITS}) & 63 AS INT)))").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return out


def score_texts(docs: DataFrame, model: Model, carry: tuple[str, ...]) -> DataFrame:
    """The columns ``carry``, with a text's log-probability ``total`` and its length ``size``.

    The length is in characters without spaces, where a ditto sign and the end count as one.
    """
    common, rare = _split(model.values)
    table = common.select("code", "value").toArrow()
    order = np.argsort(table["code"].to_numpy())
    sent = table["code"].to_numpy()[order], table["value"].to_numpy()[order].astype(np.float32), _filter(rare)
    shared, unseen = docs.sparkSession.sparkContext.broadcast(sent), model.unseen

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values, bits = shared.value
        codes, row = Codes(), TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            words = [tokens(t) for t in texts(batch.column("text"))]
            lines = [codes.of(ws) for ws in words]
            sizes = np.array([max(len(line) - 1, 0) for line in lines])
            line = np.concatenate([np.r_[line[1:], (line[:-1] << 1) ^ line[1:]] for line in lines])
            owner = np.repeat(np.arange(len(lines)), 2 * sizes)
            at = np.minimum(np.searchsorted(known, line), max(len(known) - 1, 0))
            hit = known[at] == line if len(known) else np.zeros(len(line), dtype=bool)
            totals = unseen * sizes + np.bincount(owner[hit], values[at[hit]], len(lines))
            line, owner = line[~hit], owner[~hit]
            place = line.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            likely = (bits.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0
            ends = np.r_[0, np.bincount(owner[likely], minlength=len(lines)).cumsum()]
            out = {name: batch.column(name) for name in carry} | {
                "row": np.arange(row, row + len(lines)),
                "total": totals,
                "size": pa.array([sum(map(len, ws)) + 1 if ws else 0 for ws in words], pa.int64()),
                "codes": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(line[likely])),
            }
            row += len(lines)
            yield pa.record_batch(out)

    docs = docs.select(*carry, "text")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name in carry)
    scored = docs.mapInArrow(score, f"{kept}, row bigint, total double, size bigint, codes array<bigint>").transform(store)
    more = scored.select("row", F.explode("codes").alias("code")).join(rare.select("code", "value"), "code")
    more = more.groupBy("row").agg(F.sum("value").alias("more"))
    total = F.col("total") + F.coalesce("more", F.lit(0.0))
    return scored.drop("codes").join(more, "row", "left").select(*carry, total.alias("total"), "size")
