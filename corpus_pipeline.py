"""Turn raw documents into packed training sequences.

Five stages, each working on all that the one before has kept: drop
documents that do not read like good ones, keep one document of each group
of near-duplicates, mask secrets, mix the sources to their target weights,
and pack the result into sequences. Every stage but the last returns the
columns of its input; each result is written as Parquet and read again, so a
lost executor never costs more than the stage in hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import mixing, near_duplicates, packing, quality, secrets
from gridcast.llm.common import saved, table


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the length column up to date after a change of text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled good."""
    return quality.good_documents(docs, table(spark, sf_dir, "labels"))


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced by a mark."""
    return _counted(secrets.without_secrets(docs))


def sources_mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, and as far, as the mix of sources takes them."""
    return _counted(mixing.mixed_documents(docs))


def sequences_packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("near-duplicates", near_duplicates_removed),
    ("secret scans", secrets_masked),
    ("source mixing", sources_mixed),
    ("best-fit packing", sequences_packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
