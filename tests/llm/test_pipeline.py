"""End-to-end tests for the corpus pipeline, using synthetic documents that each target one stage."""

import random

import pytest

import corpus_pipeline
from tests.comparing import assert_rows
from tests.llm.corpora import make_quality_examples, edge_case_rows, prose
from tickwarden.llm.corpus import read_table, store
from tickwarden.llm.pieces import decode_pieces
from tickwarden.llm.queries import load_default_codec
from tickwarden.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": create_local_df(
            spark,
            [(i, text, None, "web", len(text or "")) for i, text in rows],
            DOCUMENT_SCHEMA,
        ),
        "labels": create_local_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_df(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_applies_every_stage_and_leaves_clean_documents_unchanged(spark, tmp_path):
    rng = random.Random(0)
    examples = make_quality_examples(rng, 30)
    benchmark_text = prose(rng, 20)
    filler = prose(rng, 100)
    rows = [(i, text) for i, (text, _) in enumerate(examples)]
    rows += [
        (100, rows[0][1]),
        (101, f"{rows[2][1]} more"),
        (102, f"{prose(rng, 90)} {benchmark_text}"),
    ]
    rows += [(103, f"{filler} ann@mail.example {filler}")]
    data_dir = write_tables(
        spark,
        tmp_path,
        rows,
        [(i, label) for i, (_, label) in enumerate(examples)],
        [(1, benchmark_text)],
    )
    decoded = decode_pieces(
        corpus_pipeline.run(spark, data_dir), load_default_codec(spark)
    )
    assert_rows(
        decoded.select("doc_id", "text"),
        [*rows[:60:2], (103, f"{filler} [EMAIL] {filler}")],
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_and_empty_inputs_preserve_schema_until_last_stage(
    spark, tmp_path, rows
):
    data_dir = write_tables(spark, tmp_path, rows, [], [])
    docs = read_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.schema == read_table(spark, data_dir, "documents").schema
        docs = store(stage(spark, docs, data_dir))
    assert docs.count() == len(set(rows))
