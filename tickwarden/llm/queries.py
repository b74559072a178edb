"""Predefined ``(spark, folder)`` queries. Each runs an operator on a full table and returns per-row results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tickwarden.llm.class_model import score_with_class_model, train_class_model
from tickwarden.llm.corpus import read_table, read_texts
from tickwarden.llm.decontamination import find_contamination
from tickwarden.llm.html_extraction import extract_main_text
from tickwarden.llm.jaccard_join import near_duplicate_groups
from tickwarden.llm.personal_data import DISCOVERED_KIND, PII_KINDS, find_personal_data
from tickwarden.llm.pieces import PieceCodec, encode_pieces, load_codec
from tickwarden.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    score_quality,
    train_quality,
)
from tickwarden.llm.quality_rules import apply_quality_rules, train_ngram_model
from tickwarden.llm.suffix_dedup import remove_repeated_substrings
from tickwarden.llm.toxicity import score_toxicity, train_toxicity

PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds`` deterministic folds. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality classifier's training labels, excluding the 20% held out for evaluation."""
    return read_table(spark, folder, "labels").filter(~in_fold(0, 5))


def load_default_codec(
    spark: SparkSession, tokenizer_folder: str | None = None
) -> PieceCodec:
    """The 32k SentencePiece model in ``tokenizer_folder``, by default the local one named by ``TOKENIZER_DIR``."""
    folder = (
        tokenizer_folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return load_codec(spark, f"{folder}/{PIECE_MODEL_FILE}")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity with a model trained on two thirds of the labels."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(1, 3))
    model = train_toxicity(read_table(spark, folder, "documents"), labels)
    return _predictions(
        score_toxicity(read_texts(spark, folder), model, ["doc_id"]),
        in_fold(1, 3),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality with a model trained on four fifths of the labels."""
    model = train_quality(
        read_table(spark, folder, "documents"), quality_training_labels(spark, folder)
    )
    return _predictions(
        score_quality(read_texts(spark, folder), model, ["doc_id"]),
        in_fold(0, 5),
        MIN_QUALITY_SCORE,
    )


def encoded_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs, then verify and decode them."""
    return encode_pieces(
        read_texts(spark, folder),
        load_default_codec(spark, tokenizer_folder),
        ["doc_id"],
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_texts(spark, folder, "pages"), keep=["page_id", "url"]
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes and return per-document counts and a hash of the remaining text."""
    return remove_repeated_substrings(read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicate_groups(read_texts(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on six sevenths of the corpus."""
    documents = read_texts(spark, folder)
    held_out = in_fold(2, 7)
    model = train_class_model(documents.filter(~held_out))
    return score_with_class_model(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document and return counts by kind, a hash of the pattern-matched spans, and all spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return _array_size(F.filter("spans", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    return find_personal_data(read_texts(spark, folder)).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(
            serialize_spans(
                F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the matching item IDs."""
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and the calibrated regression."""
    model = train_ngram_model(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    scored = apply_quality_rules(read_texts(spark, folder), model, keep=["doc_id"])
    return scored.select(*scored.drop("probability").columns, "probability")


QUERIES = {
    query.__name__: query
    for query in (
        page_texts,
        quality_verdicts,
        quality_scores,
        toxicity_scores,
        near_duplicates,
        repeated_strings,
        benchmark_overlap,
        personal_data_spans,
        language_model_scores,
        encoded_documents,
    )
}


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")
