"""Exact self-join of documents on the Jaccard similarity of their word n-grams, using prefix trees.

1. Shingles are ordered globally, rarest first, and documents with identical sets are deduplicated into one *node*.
2. Two similar sets must share one of their first few shingles (prefix filtering). All nodes with a given shingle in
   their prefix go to the *block* keyed by their minimum node id. Near-duplicates share many prefix shingles but few
   minimum node ids, so a text is replicated to a handful of blocks instead of one per shingle.
3. Blocks are partitioned into *tiles* of bounded size, and each tile is self-joined using a prefix tree.

To find groups, a large block is first joined only within its chunks, which connects a cluster of near-duplicates in
linear time. Only the nodes outside the largest component are then compared with the whole block, so no edge that
affects connectivity is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickwarden.llm.batches import (
    Batches,
    Columns,
    add_text_columns,
    to_list_array,
    map_batches,
    slices,
)
from tickwarden.llm.corpus import (
    KEY_COLUMNS,
    join_by_key,
    key_exprs,
    select_with_key,
    store,
    unique_column_name,
)
from tickwarden.llm.rarity import COUNTER_BITS, ShingleFrequencyClasses
from tickwarden.llm.set_trie import find_similar_pairs
from tickwarden.llm.text import (
    TextBatch,
    expand_group_indices,
    mix64,
    counts_to_offsets,
    sum_groups,
    top_bits,
)
from tickwarden.operators.components import connected_components

_SET_KEY_COLUMNS = ["set_sum", "set_check"]
# Shingle tokens below this value sort first in the global order and are always included in a set's prefix.
_COMMON_SHINGLE_THRESHOLD = 1 << 59

Edge = tuple[int, int, int]


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for the Jaccard similarity join.

    Documents match when their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    The other fields affect the execution plan but never the result: ``chunk_sets`` and ``chunk_shingles`` are the
    target maximum sets and shingles per chunk, and shingle frequencies are counted in ``2 ** counter_bits`` counters.
    """

    words: int = 5
    percent: int = 75
    chunk_sets: int = 192
    chunk_shingles: int = 400_000
    counter_bits: int = COUNTER_BITS

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 1 to 100 percent"
            )


@dataclass(frozen=True)
class _Shingler:
    words: int
    percent: int
    rarity: ShingleFrequencyClasses | None = None

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's hash and byte length, plus per-text offsets. A short text yields one shingle."""
        words = TextBatch.of(texts).lower().split()
        is_start = words.room >= self.words
        is_start[words.offsets[:-1][words.counts > 0]] = True
        starts = np.flatnonzero(is_start)
        byte_offsets = counts_to_offsets(words.lengths)
        lengths = (
            byte_offsets[starts + np.minimum(words.room[starts], self.words)]
            - byte_offsets[starts]
        )
        return (
            words.ngrams(self.words)[starts],
            lengths,
            np.searchsorted(starts, words.offsets),
        )

    def ordered_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as integer tokens sorted in the global order, plus per-text offsets.

        Within a frequency class, a hash-sampled fraction roughly the size of a prefix sorts first. Shingles of very
        short words are never sampled, since texts share them by chance.
        """
        hashes, lengths, offsets = self.shingles(texts)
        low_priority = (lengths < 4 * self.words) | (
            top_bits(mix64(hashes), 10) >= 12 * (100 - self.percent)
        )
        tokens = (
            self.rarity.of(hashes) << 60
            | low_priority * np.uint64(_COMMON_SHINGLE_THRESHOLD)
            | hashes >> 5
        )
        for start, stop in pairwise(offsets.tolist()):
            tokens[start:stop].sort()
        is_new = np.ones(len(tokens) + 1, bool)
        is_new[1:-1] = tokens[1:] != tokens[:-1]
        is_new[offsets] = True
        unique_indices = np.flatnonzero(is_new[:-1])
        return tokens[unique_indices], np.searchsorted(unique_indices, offsets)


class _JoinStages:
    """Materialized intermediate DataFrames shared by the group and pair computations."""

    def __init__(self, documents: DataFrame, similarity: SimilaritySettings):
        keyed_df = select_with_key(documents)
        shingler = _Shingler(similarity.words, similarity.percent)
        rarity = ShingleFrequencyClasses.count(
            keyed_df, lambda texts: shingler.shingles(texts)[0], similarity.counter_bits
        )
        self._similarity = similarity
        self._shingler = replace(shingler, rarity=rarity)
        self.rows = store(_with_prefixes(keyed_df, self._shingler))
        self.nodes = store(_distinct_sets(self.rows))
        self.members = store(_build_candidate_blocks(self.nodes, similarity.percent))
        candidates = self.nodes.join(
            self.members.select("node").distinct(), "node", "left_semi"
        )
        texts = keyed_df.join(
            candidates.select("node", *(f"first.{name}" for name in KEY_COLUMNS)),
            KEY_COLUMNS,
        )
        self._texts = store(texts.select("node", "text").dropDuplicates(["node"]))

    def chunked(self, members: DataFrame) -> DataFrame:
        """Hash-partition each block into chunks, numbering ``open`` chunks before those of ``settled`` members."""

        def count_chunks(condition: Column) -> Column:
            n_sets = count_if(condition)
            n_shingles = F.sum(when(condition, col("n_shingles")).otherwise(0))
            load = greatest(
                n_sets / self._similarity.chunk_sets,
                n_shingles / self._similarity.chunk_shingles,
            )
            return least(n_sets, ceil(load))

        settled = col("settled")
        chunk_counts = members.groupBy("block").agg(
            count_chunks(~settled).alias("open"), count_chunks(settled).alias("closed")
        )
        member_hash = xxhash64("block", "node")
        chunk = when(settled, col("open") + pmod(member_hash, "closed")).otherwise(
            pmod(member_hash, "open")
        )
        return members.join(store(chunk_counts.filter("open > 0")), "block").withColumn(
            "chunk", chunk
        )

    def links(self, tiles: DataFrame, *, spanning: bool) -> DataFrame:
        """Self-join each tile. With ``spanning``, return only the edges that merge two of a tile's ``label`` groups."""
        shingler = self._shingler
        percent = self._similarity.percent

        def iter_members(
            batches: Batches,
        ) -> Iterator[tuple[int, int, int, np.ndarray]]:
            for batch in slices(batches):
                tokens, offsets = shingler.ordered_sets(batch["text"])
                id_columns = (
                    batch[name].to_pylist() for name in ("tile", "node", "label")
                )
                yield from zip(*id_columns, np.split(tokens, offsets[1:-1]))

        def join_tiles(batches: Batches) -> Iterator[Columns]:
            buffer = []
            for _, tile in groupby(iter_members(batches), itemgetter(0)):
                _, nodes, labels, sets = zip(*tile)
                edges = find_similar_pairs(sets, percent)
                for a, b, overlap in (
                    _spanning_edges(edges, labels) if spanning else edges
                ):
                    buffer.append(
                        (
                            *sorted((nodes[a], nodes[b])),
                            overlap,
                            len(sets[a]) + len(sets[b]) - overlap,
                        )
                    )
                if len(buffer) >= 10_000:
                    yield np.array(buffer).T
                    buffer = []
            yield np.array(buffer, np.int64).reshape(-1, 4).T

        tile_texts = tiles.join(self._texts, "node").select(
            "tile", "node", "label", "text"
        )
        schema = "one long, other long, n_shared long, n_union long"
        return map_batches(
            tile_texts.repartition("tile").sortWithinPartitions("tile", "node"),
            join_tiles,
            schema,
        )


def _with_prefixes(df: DataFrame, shingler: _Shingler) -> DataFrame:
    """Compute each shingle set's size, 128-bit fingerprint and prefix. The prefixes of similar sets always overlap."""

    def compute_set_columns(texts: pa.Array) -> Columns:
        tokens, offsets = shingler.ordered_sets(texts)
        sizes = np.diff(offsets)
        n_listed = sum_groups(tokens < _COMMON_SHINGLE_THRESHOLD, offsets, np.int64)
        prefix_lengths = np.clip(
            sizes * (100 - shingler.percent) // 100 + 1, n_listed, sizes
        )
        text_indices, positions = expand_group_indices(prefix_lengths)
        prefixes = to_list_array(
            counts_to_offsets(prefix_lengths),
            tokens[offsets[text_indices] + positions].view(np.int64),
        )
        fingerprint = (
            sum_groups(terms, offsets).view(np.int64)
            for terms in (tokens, mix64(tokens))
        )
        return [sizes, n_listed, *fingerprint, prefixes]

    schema = "n_shingles long, n_listed long, set_sum long, set_check long, prefix array<long>"
    return add_text_columns(
        df, "text", compute_set_columns, schema, [*KEY_COLUMNS, "doc_id"]
    )


def _distinct_sets(df: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets into nodes with their ``first`` document. Ids are stable only once materialized."""
    document = struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", *KEY_COLUMNS)
    by_set = df.filter("n_shingles > 0").groupBy(
        *_SET_KEY_COLUMNS, "n_shingles", "n_listed"
    )
    deduplicated = by_set.agg(
        F.min(document).alias("first"), first("prefix").alias("prefix")
    )
    return deduplicated.withColumn("node", monotonically_increasing_id())


def _build_prefix_index(nodes: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index with a row per node and shared prefix ``shingle``, including the node's ``reach``.

    Shingles below ``_COMMON_SHINGLE_THRESHOLD`` are always in the prefix, so one found in a single prefix is unique to
    that set. Such shingles bound the set's possible overlap, and hence the size of any matching set. ``reach`` is that
    maximum size.
    """
    postings = nodes.select("node", explode("prefix").alias("shingle"))
    shared_shingles = store(
        postings.groupBy("shingle").count().filter("count > 1").select("shingle")
    )
    by_node = postings.join(shared_shingles, "shingle", "left_semi").groupBy("node")
    n_listed_shared = count_if(
        col("shingle").between(0, _COMMON_SHINGLE_THRESHOLD - 1)
    ).alias("n_met")
    shared = by_node.agg(collect_list("shingle").alias("shared"), n_listed_shared).join(
        nodes.drop("prefix"), "node"
    )
    max_match_size = expr(
        f"(n_shingles - n_listed + n_met) * {100 + percent} div {percent} - n_shingles"
    ).alias("reach")
    return shared.select(
        "node", "n_shingles", max_match_size, explode("shared").alias("shingle")
    )


def _build_candidate_blocks(nodes: DataFrame, percent: int) -> DataFrame:
    """Assign nodes to candidate blocks and return one row per block member.

    The smaller set of a matching pair has a ``reach`` of at least its own size, unlike texts that merely share a line.
    Only such nodes anchor blocks, one per shingle and size bucket. Other nodes are added only to blocks that could
    contain a match for them.
    """

    def size_bucket(size: Column) -> Column:
        return floor(2 * log2(size))

    postings = store(_build_prefix_index(nodes, percent))
    size = col("n_shingles")
    anchors = postings.filter(size <= col("reach")).groupBy(
        "shingle", size_bucket(size).alias("class")
    )
    block_aggs = (
        F.min("node").alias("block"),
        F.min(size).alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    min_size = ceil(size * percent / 100)
    max_size = least(size, "reach")
    probes = postings.filter(min_size <= max_size).withColumn(
        "class", explode(sequence(*map(size_bucket, (min_size, max_size))))
    )
    joined = probes.join(store(anchors.agg(*block_aggs)), ["shingle", "class"])
    candidates = joined.filter(
        (size <= col("farthest"))
        & (col("smallest") <= max_size)
        & expr("node != block")
    )
    # The anchor takes its candidates' size, which is within one bucket of its own and only used to estimate block load.
    members = candidates.select(
        "block", explode(array("node", "block")).alias("node"), size
    )
    return members.groupBy("block", "node").agg(F.max(size).alias("n_shingles"))


def _spanning_edges(edges: Iterable[Edge], labels: tuple[int, ...]) -> Iterator[Edge]:
    components = {label: {label} for label in labels}
    for edge in edges:
        smaller, larger = sorted(
            (components[labels[edge[0]]], components[labels[edge[1]]]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
            yield edge


def _init_labels(members: DataFrame) -> DataFrame:
    return members.withColumns({"label": col("node"), "settled": lit(False)})


def _assign_chunk_pairs(chunked: DataFrame) -> DataFrame:
    """Replicate each member to one tile per chunk it must be compared with, skipping pairs of settled chunks."""
    n_partners = col("open") + when(col("settled"), 0).otherwise(col("closed"))
    paired = chunked.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    return paired.withColumn(
        "tile",
        xxhash64("block", least("chunk", "partner"), greatest("chunk", "partner")),
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.join(components, "node", "left")
        .withColumn("label", coalesce("component", "node"))
        .drop("component")
    )


def _find_components(stages: _JoinStages) -> DataFrame:
    chunked = stages.chunked(_init_labels(stages.members))
    intra_chunk_edges = stages.links(
        chunked.withColumn("tile", xxhash64("block", "chunk")), spanning=True
    )
    components = store(connected_components(intra_chunk_edges, "one", "other"))

    split_blocks = store(
        _with_component_labels(
            chunked.filter("open > 1").select("block", "node", "n_shingles"), components
        )
    )
    if split_blocks.isEmpty():
        return components
    sizes = split_blocks.groupBy("block", "label").count()
    largest_components = store(
        sizes.groupBy("block").agg(
            F.max(struct("count", "label"))["label"].alias("crowd")
        )
    )
    members = split_blocks.join(largest_components, "block").withColumn(
        "settled", col("label") == col("crowd")
    )
    extra_edges = store(
        stages.links(
            _assign_chunk_pairs(stages.chunked(members)), spanning=True
        ).select("one", "other")
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(components), "one", "other")
    )


def _with_representatives(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each row's ``KEY_COLUMNS``, ``doc_id``, ``n_shingles`` and, if it has words, its group's first document."""
    stages = _JoinStages(documents, similarity)
    nodes = _with_component_labels(
        stages.nodes.select("node", *_SET_KEY_COLUMNS, "first"),
        _find_components(stages),
    )
    representatives = store(nodes.groupBy("label").agg(F.min("first").alias("leader")))
    return stages.rows.join(
        nodes.join(representatives, "label").select(*_SET_KEY_COLUMNS, "leader"),
        _SET_KEY_COLUMNS,
        "left",
    )


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group near-duplicates and return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the minimum id in the row's connected component, or its own id if it has no matches.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle yields one
    shingle, and a text that is null or has no words matches nothing. The threshold is inclusive. Repeated rows count
    as duplicates. A row with a null id matches like any other, but ``component_id`` is null only if the group has no
    other id. Other columns are ignored.
    """
    df = _with_representatives(documents, similarity)
    return df.select(
        "doc_id",
        "n_shingles",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the minimum id in each group, with all its columns. Repeated rows are also deduplicated."""
    is_first = struct(*KEY_COLUMNS) == struct(
        *(col(f"leader.{name}").alias(name) for name in KEY_COLUMNS)
    )
    retained_keys = store(
        _with_representatives(documents, similarity)
        .filter(col("leader").isNull() | is_first)
        .select(*KEY_COLUMNS)
    )
    retained_df = join_by_key(documents, retained_keys, "left_semi")
    row_number_col = unique_column_name(documents, "place")
    window = Window.partitionBy(*key_exprs(retained_df)).orderBy("doc_id")
    return (
        retained_df.withColumn(row_number_col, row_number().over(window))
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def similar_pairs(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its minimum ``doc_id``. The pairs have columns ``one``, ``other``, ``n_shared`` and
    ``n_union``, and the mapping has ``doc_id`` and ``representative``. A cluster of near-duplicates produces a
    quadratic number of pairs, so prefer ``near_duplicate_groups`` when groups suffice.
    """
    stages = _JoinStages(documents, similarity)
    edges = stages.links(
        _assign_chunk_pairs(stages.chunked(_init_labels(stages.members))),
        spanning=False,
    ).distinct()
    for side in ("one", "other"):
        edges = edges.join(
            stages.nodes.select(
                col("node").alias(side), col("first.doc_id").alias(f"{side}_id")
            ),
            side,
        )
    endpoints = least("one_id", "other_id").alias("one"), greatest(
        "one_id", "other_id"
    ).alias("other")
    members = stages.rows.join(
        stages.nodes.select(*_SET_KEY_COLUMNS, "first"), _SET_KEY_COLUMNS, "left"
    )
    return (
        edges.select(*endpoints, "n_shared", "n_union"),
        members.select(
            "doc_id", coalesce("first.doc_id", "doc_id").alias("representative")
        ),
    )
