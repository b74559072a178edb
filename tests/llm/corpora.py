"""Small synthetic corpora. Words are built from random syllables, and all insults and PII are fictitious."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickwarden.session import create_local_df

Row = tuple[int | None, str | None]

_SYLLABLES = "ba de fi go hu ka lé mi no pu ra sö ti".split()
WORDS = [
    "".join(parts) for count in (2, 3) for parts in product(_SYLLABLES, repeat=count)
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "score id_hash text_hash node label spans bytes row count place is_good n_words ids prefix".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words))


def edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Return rows covering nulls, blanks, unusual characters, a very long text, a duplicate row and a duplicate ID."""
    rng = random.Random(first_id)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "x",
        "ÉÉ éé \x00 😀 😀  İß",
        "y" * 3000,
        prose(rng, 90_000),
    ]
    duplicate_row = (first_id + 50, prose(rng, 90))
    same_id_rows = [(first_id + 51, prose(rng, 70)), (first_id + 51, prose(rng, 80))]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, prose(rng, 60)),
        (None, None),
    ]


def make_documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns to expose name collisions."""
    df = create_local_df(spark, list(rows), "doc_id long, text string").repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def make_labelled_documents(
    spark: SparkSession, examples: Sequence[tuple], label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Build the documents and labels DataFrames from ``(text, label)`` pairs."""
    labels = create_local_df(
        spark,
        [(i, label) for i, (_, label) in enumerate(examples)],
        f"doc_id long, {label_col} int",
    )
    return make_documents(spark, enumerate(text for text, _ in examples)), labels


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text with all caps, repeated words or excessive symbols."""
    tokens = prose(rng, words).split()
    corruptions = (
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} {word} {word} {word}",
        lambda word: f"{word}### |",
    )
    return " ".join(map(rng.choice(corruptions), tokens))


def make_quality_examples(rng: random.Random, count: int) -> list[tuple[str, int]]:
    return [
        (make_text(rng, rng.randint(60, 300)), label)
        for _ in range(count)
        for make_text, label in ((prose, 1), (junk, 0))
    ]
