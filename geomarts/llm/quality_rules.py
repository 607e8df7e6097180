"""Quality rules as a short-circuit cascade, in native Spark expressions.

Each rule rejects a document on its own, so their order changes only the cost.
The cascade measures on a sample how long each rule takes and how much it
rejects, and puts the rules that reject most per second first; a document is
not tested further once a rule has rejected it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# What each rule rejects. Measures in braces come from text_measures.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "n_symbols > 0.5 * n_words",
    "repeated_lines": "n_dup_lines > 3 AND 10 * n_dup_lines > 3 * size(split(text, '\n'))",
    "word_length": "word_chars > 20 * n_words OR word_chars < 2 * n_words",
    "shouting": "length(regexp_replace(text, '[^\\\\p{Lu}]', '')) > 0.6 * word_chars",
    "few_letters": "length(regexp_replace(text, '[^\\\\p{L}]', '')) < 0.5 * word_chars",
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words in windows whose hash occurs twice or more, each word counted once."""

    def repeated(pairs: Column) -> Column:
        def again(pair: Column, k: Column) -> Column:
            same = lambda other: F.coalesce(F.get(pairs, other)["h"] == pair["h"], F.lit(False))
            return same(k - 1) | same(k + 1)

        return F.sort_array(F.transform(F.filter(pairs, again), lambda pair: pair["i"]))

    def total(starts: Column) -> Column:
        step = lambda start, k: F.least(F.coalesce(F.get(starts, k + 1) - start, F.lit(WINDOW)), F.lit(WINDOW))
        return F.aggregate(F.transform(starts, step), F.lit(0), lambda a, b: a + b)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(_let(pairs, repeated), total)


def _repeat_words(words: Column) -> Column:
    def hashes(w: Column) -> Column:
        window = lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))
        return F.when(F.size(w) > WINDOW, F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), window)).otherwise(
            F.array().cast("array<bigint>")
        )

    count = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(h))
    return _let(_let(words, hashes), count)


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and the counts that the rules read.

    ``n_words`` runs of other than ASCII white space and their ``word_chars``;
    ``n_symbols`` characters of ``#*$%&|<>``; ``n_dup_lines`` lines with a word
    that equal an earlier line; ``n_repeat_words`` words inside five-word
    windows that occur twice or more. Windows are compared by a 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("text", SPACE), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, " \t\n\x0b\f\r", "") != "")
    bare = F.length(F.translate("text", " \t\n\x0b\f\r", ""))
    symbols = F.length("text") - F.length(F.translate("text", SYMBOLS, ""))
    return (
        docs.select("doc_id", text.alias("text"))
        .select(
            "doc_id",
            "text",
            _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("again"))).alias("words"),
            bare.cast("bigint").alias("word_chars"),
            symbols.cast("bigint").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        )
        .select(
            "doc_id",
            "text",
            F.col("words.n").cast("bigint").alias("n_words"),
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            F.col("words.again").cast("bigint").alias("n_repeat_words"),
        )
    )


def order_rules(docs: DataFrame, rules: dict[str, str], sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second on the first ``sample_rows`` rows Spark finds."""
    sample = text_measures(docs.limit(sample_rows)).transform(materialize)
    sample.count()
    gains = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.where(rule).count()
        gains[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -gains[name])


def quality_rules(docs: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = 2000) -> DataFrame:
    """The measures of every document, and ``kept``: whether no rule rejects it.

    The sample only decides the order in which rules are tried, never the
    result. A null text is an empty one, which has too few words. Repeated
    rows and null ids are judged like any others; other columns are ignored.
    """
    verdict = F.lit(True)
    for name in reversed(order_rules(docs, rules, sample_rows)):
        verdict = F.when(F.expr(rules[name]), F.lit(False)).otherwise(verdict)
    return text_measures(docs).withColumn("kept", verdict).drop("text")
