"""Token totals by source, language and tokenizer, kept current by signed changes.

A change carries a document's text before and after it: an insert has no
before, a delete no after, a revision both. Its effect on the totals is a
signed sum, so a batch is added without reading earlier ones. Each batch is
kept under its own number and replaces itself when it is committed again, so a
repeated or restarted commit never counts twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.tokens import tokenizer

KEYS = ("source", "lang", "version")
SCHEMA = "source string, lang string, version string, documents bigint, tokens bigint"


def signed_counts(changes: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """``source``, ``lang``, ``version`` and the ``documents`` and ``tokens`` a batch adds or takes away.

    ``changes`` has ``before`` and ``after``, each a struct of ``source``,
    ``lang`` and ``text`` or null where the document did not exist. A null
    text has no tokens; null sources and languages are groups of their own.
    Tasks add up their rows first, so a large source is no large group.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path).encode
        sums: dict[tuple, list[int]] = {}
        for batch in batches:
            for sign, side in ((-1, "before"), (1, "after")):
                for row in batch.column(side).to_pylist():
                    if row is not None:
                        total = sums.setdefault((row["source"], row["lang"]), [0, 0])
                        total[0] += sign
                        total[1] += sign * (len(encode(row["text"] or "")) // 4)
        sources, langs = zip(*sums) if sums else ((), ())
        documents, tokens = zip(*sums.values()) if sums else ((), ())
        yield pa.record_batch(
            {
                "source": pa.array(sources, pa.string()),
                "lang": pa.array(langs, pa.string()),
                "version": pa.array([version] * len(sums), pa.string()),
                "documents": pa.array(documents, pa.int64()),
                "tokens": pa.array(tokens, pa.int64()),
            }
        )

    counted = changes.select("before", "after").mapInArrow(count, SCHEMA)
    return counted.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit_batch(changes: DataFrame, path: str, batch: int, tokenizer_path: str, version: str) -> None:
    """Add a batch of changes to the rollup at ``path``; committing a number again replaces that batch."""
    deltas = signed_counts(changes, tokenizer_path, version)
    deltas.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch={int(batch)}")


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current totals over all committed batches; groups whose documents are all gone are left out."""
    deltas = spark.read.schema(f"{SCHEMA}, batch int").parquet(path)
    totals = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 OR tokens != 0")
