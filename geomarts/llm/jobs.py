"""Ready-to-run corpus jobs over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each takes ``(spark, data_dir)`` and returns one table. Vocabularies come from
the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.decontamination import benchmark_matches
from geomarts.llm.language import fit_languages, predict_languages
from geomarts.llm.lexical_search import ranked_search
from geomarts.llm.near_duplicates import near_duplicates
from geomarts.llm.packing import pack_documents
from geomarts.llm.pii import scan_pii
from geomarts.llm.quality_model import quality_scores
from geomarts.llm.quality_rules import quality_rules
from geomarts.llm.secret_scan import scan_secrets
from geomarts.llm.toxicity import toxicity_scores
from geomarts.llm.vector_graph import nearest_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like trusted text: perplexity, threshold and verdict."""
    return quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens, packed into training sequences of 4096."""
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return scan_pii(_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicates(_table(spark, data_dir, "documents"), words=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item."""
    return benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs, pieces = _table(spark, data_dir, "documents"), vocabulary_file("piece_bpe_32k.model")
    langs, table = fit_languages(docs.where(_fold(4) != 2), pieces)
    found = predict_languages(docs, pieces, langs, table)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = quality_rules(_table(spark, data_dir, "documents"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("kept"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    scored = toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), _fold(5) != 0)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, by weighted terms."""
    return ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=20)
