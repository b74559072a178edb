"""Tests for the prefix-tree Jaccard join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.corpora import WORDS, make_documents, edge_case_rows, prose
from tests.test_recovery import simulate_executor_loss
from tickwarden.llm.jaccard_join import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tickwarden.llm.set_trie import find_similar_pairs


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(sets, threshold_pct=75):
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            yield i, j, overlap


def brute_force_groups(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j, _ in brute_force_similar_pairs(shingle_sets):
        for member in (merged := groups[i] | groups[j]):
            groups[member] = merged
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        yield doc_id, len(doc_shingles), min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )


def make_near_duplicates(seed):
    """Generate clusters and chains of edited texts above and below the similarity threshold, some sharing a prefix."""
    rng = random.Random(seed)
    shared_prefix, texts = prose(rng, 30), []
    for num_variants in (60, 25, 8, 2, 2):
        variants = [
            f"{rng.choice([shared_prefix, ''])} {prose(rng, rng.randint(40, 120))}".split()
        ]
        for _ in range(num_variants):
            words = list(rng.choice(variants[:3] + variants[-1:]))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 9)), min_size=1, max_size=25),
    st.sampled_from([1, 50, 75, 100]),
)
def test_trie_pairs_match_brute_force(sets, threshold_pct):
    pairs = find_similar_pairs(
        [np.array(sorted(tokens), np.uint64) for tokens in sets], threshold_pct
    )
    assert sorted(pairs) == list(brute_force_similar_pairs(sets, threshold_pct))


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(chunk_sets=3, counter_bits=6)],
    ids=["whole", "tiled"],
)
def test_groups_match_brute_force(spark, similarity):
    rows = [*make_near_duplicates(similarity.chunk_sets), *edge_case_rows()]
    assert_rows(
        near_duplicate_groups(make_documents(spark, rows), similarity),
        brute_force_groups(rows),
    )


def test_handles_threshold_short_texts_and_case_before_and_after_executor_loss(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "i j k l m n", "i j k l m n o"]
    texts += ["One\ttwo", " one two ", "one", "É", "é"]
    expected = [
        (0, 3, 0),
        (1, 4, 0),
        (2, 2, 2),
        (3, 3, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
    ]
    groups = near_duplicate_groups(make_documents(spark, enumerate(texts)))
    assert_rows(groups, expected)
    simulate_executor_loss(spark)
    assert_rows(groups, expected)


def test_extended_texts_match_up_to_threshold_despite_minimal_prefix_overlap(spark):
    rng, texts = random.Random(0), []
    for _ in range(40):
        num_shingles = 3 * rng.randint(1, 60)
        text = prose(rng, num_shingles + 4)
        texts += [text] * rng.choice([1, 6]) + [
            f"{text} {prose(rng, num_shingles // 3 + extra_words)}"
            for extra_words in (0, 1)
        ]
    assert_rows(
        near_duplicate_groups(make_documents(spark, enumerate(texts))),
        brute_force_groups([*enumerate(texts)]),
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    rows = make_near_duplicates(7)
    shingle_sets = [shingles(text) for _, text in rows]
    canonical_ids = [shingle_sets.index(doc_shingles) for doc_shingles in shingle_sets]
    pairs, members = similar_pairs(
        make_documents(spark, rows), SimilaritySettings(chunk_sets=7)
    )
    expected = [
        (i, j, n, len(shingle_sets[i] | shingle_sets[j]))
        for i, j, n in brute_force_similar_pairs(shingle_sets)
        if (i, j) == (canonical_ids[i], canonical_ids[j])
    ]
    assert_rows(pairs, expected)
    assert_rows(members, enumerate(canonical_ids))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(random.Random(0), 80)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (1, None),
        (2, ""),
        (7, "a"),
        (7, "b"),
    ]
    docs = make_documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns
        and deduplicated.filter("place != 'theirs'").isEmpty()
    )
    assert_rows(deduplicated.select("doc_id", "text"), [rows[1], *rows[4:]])


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0
