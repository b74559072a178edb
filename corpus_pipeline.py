"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and ``sf_dir`` is
the directory of input tables. All stages except the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickwarden.llm.corpus import read_table, read_texts, store
from tickwarden.llm.decontamination import drop_contaminated
from tickwarden.llm.jaccard_join import drop_near_duplicates
from tickwarden.llm.personal_data import redact_personal_data
from tickwarden.llm.pieces import encode_pieces
from tickwarden.llm.quality_classifier import drop_low_quality, train_quality
from tickwarden.llm.queries import quality_training_labels, load_default_codec


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop the documents it rejects."""
    return drop_low_quality(
        docs, train_quality(docs, quality_training_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its SentencePiece token IDs."""
    return encode_pieces(
        docs, load_default_codec(spark), keep=docs.drop("text").columns
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_texts(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
