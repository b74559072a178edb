"""Tests for the prefix-filtered decontamination join, checked against a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict

import pytest

from tests.comparing import assert_rows, assert_results_equal
from tests.llm.corpora import make_documents, edge_case_rows, prose
from tickwarden.llm.decontamination import drop_contaminated, find_contamination
from tickwarden.session import create_local_df


def make_benchmark(spark, items):
    return create_local_df(
        spark,
        [(*item, "theirs") for item in items],
        "item_id long, text string, words string",
    )


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(min(len(words), max(len(words) - size + 1, 1))):
            ngram_index[words[i : i + size]].add(item_id)
    for doc_id, text in rows:
        words, matched_ids = tokenize(text), set()
        match_mask = bytearray(len(words))
        for length in {len(ngram) for ngram in ngram_index}:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in ngram_index:
                    match_mask[i : i + length] = b"\1" * length
                    matched_ids |= ngram_index[words[i : i + length]]
        spans = [run.span() for run in re.finditer(b"\1+", match_mask)]
        yield doc_id, len(words), sum(match_mask), spans, sorted(
            matched_ids - {None}
        ), any(match_mask) and 20 * sum(match_mask) >= len(words)


@pytest.mark.parametrize("size", [13, 4, 2])
def test_contamination_matches_brute_force_with_many_near_misses(spark, size):
    rng = random.Random(size)

    def make_text(num_words):
        return "".join(
            rng.choice("aBbé7") + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [
        (i, make_text(num_words))
        for i, num_words in enumerate([5, 6, 12, 13, 14, 30, 40])
    ]
    items += [(7, "x"), (8, "7 7"), (9, "é é é"), (10, None), (11, "?")]
    items += [(None, make_text(15)), (3, make_text(15)), (12, items[5][1])]
    overlapping_texts = [
        make_text(rng.randint(0, 30))
        + (rng.choice(items)[1] or "")[rng.randint(0, 9) :]
        for _ in range(150)
    ]
    rows = [*enumerate(overlapping_texts), *edge_case_rows()]
    result = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), size
    )
    assert_rows(result, brute_force_contamination(rows, items, size))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rng = random.Random(0)
    item = prose(rng, 13)
    rows = [
        (1, f"{prose(rng, 247)} {item}"),
        (2, f"{prose(rng, 248)} {item}"),
        (3, None),
        (None, item),
    ]
    docs = make_documents(spark, rows)
    assert_results_equal(
        drop_contaminated(docs, make_benchmark(spark, [(1, item)])),
        docs.filter("doc_id > 1"),
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert_rows(
        find_contamination(
            make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
        ),
        [(1, 2, 0, [], [], False)],
    )
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
