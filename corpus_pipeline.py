"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame; all but the last return documents with the columns they
came with. :func:`run` writes each stage's result as Parquet to the session's
shared folder and reads it back, so a stage can be inspected, and a lost
executor never causes an earlier stage to run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geomarts.llm.common import filter_ids
from geomarts.llm.decontamination import drop_contaminated
from geomarts.llm.jobs import vocabulary_file
from geomarts.llm.near_duplicates import drop_near_duplicates
from geomarts.llm.packing import pack_documents
from geomarts.llm.pii import redact_documents
from geomarts.llm.quality_model import quality_scores
from geomarts.session import materialize, shared_folder


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like trusted text; those with a null id stay."""
    scores = quality_scores(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).transform(materialize)
    return filter_ids(docs, scores.where("NOT kept").select("doc_id").distinct(), keep=False)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, words=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced in their texts."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, placed in training sequences."""
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    folder = shared_folder(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
