"""A compressed trie of ordered sets for set similarity search.

Each set is a bitset stored as a Python integer, where bit ``i`` is the ``i``-th token in the global order. An edge
holds a sequence of tokens, so traversing it takes one ``&`` and one bit count regardless of its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from tickwarden.llm.text import expand_group_indices, mark_duplicates


@dataclass(slots=True)
class _Node:
    """``longest`` is the maximum token count on a path below the edge; ``smallest`` is the subtree's minimum set size."""

    edge: int
    longest: int
    smallest: int
    children: dict[int, _Node] = field(default_factory=dict)
    sets: list[tuple[int, int]] = field(default_factory=list)


class SetTrie:
    """Trie of token sets. Tokens unique to one set may be omitted, so ``size`` can exceed the stored token count."""

    def __init__(self, threshold_percent: int):
        self._percent = threshold_percent
        self._root = _Node(0, 0, 0)

    def add(self, set_id: int, tokens: int, size: int) -> None:
        node = self._root
        while tokens:
            node = node.children.setdefault(
                _get_first_token(tokens), _Node(tokens, 0, size)
            )
            split_bit = _get_first_token(node.edge ^ tokens)
            if 0 <= split_bit < node.edge.bit_length():
                tail = _Node(
                    node.edge >> split_bit << split_bit,
                    node.longest,
                    node.smallest,
                    node.children,
                    node.sets,
                )
                node.edge, node.children, node.sets = (
                    node.edge ^ tail.edge,
                    {_get_first_token(tail.edge): tail},
                    [],
                )
                node.longest += tail.edge.bit_count()
            tokens ^= node.edge
            node.longest, node.smallest = max(node.longest, tokens.bit_count()), min(
                node.smallest, size
            )
        node.sets.append((set_id, size))

    def similar(self, tokens: int, size: int) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for each stored set whose Jaccard similarity to the query meets the threshold.

        The overlap along a path is computed once for all sets below it. A subtree is pruned if its smallest set would
        miss the threshold even when all remaining tokens on the shorter side match.
        """
        stack = [(self._root, 0)]
        while stack:
            node, overlap = stack.pop()
            yield from (
                (set_id, overlap)
                for set_id, set_size in node.sets
                if self._suffices(overlap, size + set_size)
            )
            for child in node.children.values():
                child_overlap = overlap + (tokens & child.edge).bit_count()
                remaining = child.longest and min(
                    child.longest, (tokens >> child.edge.bit_length()).bit_count()
                )
                if self._suffices(child_overlap + remaining, size + child.smallest):
                    stack.append((child, child_overlap))

    def _suffices(self, overlap: int, total_size: int) -> bool:
        return 100 * overlap >= self._percent * (total_size - overlap)


def find_similar_pairs(
    sets: Sequence[np.ndarray], threshold_percent: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and overlap of each similar pair in ``sets``. Token values define the global order."""
    sizes = np.array([len(tokens) for tokens in sets])
    all_tokens = np.concatenate(sets)
    order = np.argsort(all_tokens)
    order = order[mark_duplicates(all_tokens[order])]
    shared_tokens = all_tokens[order]
    set_ids = expand_group_indices(sizes)[0][order]
    ranks = np.cumsum(np.diff(shared_tokens, prepend=shared_tokens[:1]) != 0)
    shared_counts = np.bincount(set_ids, minlength=len(sets))
    ranks_by_set = np.split(
        ranks[np.argsort(set_ids, kind="stable")], np.cumsum(shared_counts)
    )

    trie = SetTrie(threshold_percent)
    for set_id in np.flatnonzero(
        (100 * shared_counts >= threshold_percent * sizes) & (shared_counts > 0)
    ).tolist():
        bits = np.zeros(ranks_by_set[set_id][-1] + 1, bool)
        bits[ranks_by_set[set_id]] = True
        tokens, size = int.from_bytes(
            np.packbits(bits, bitorder="little"), "little"
        ), len(sets[set_id])
        yield from (
            (match_id, set_id, overlap)
            for match_id, overlap in trie.similar(tokens, size)
        )
        trie.add(set_id, tokens, size)


def _get_first_token(tokens: int) -> int:
    """Return the index of the lowest set bit, or -1 if the set is empty."""
    return (tokens & -tokens).bit_length() - 1
