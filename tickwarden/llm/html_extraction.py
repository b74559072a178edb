"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density. Short and near-good
blocks remain undecided, and the second pass labels them from their nearest good or bad neighbours. If the markup
identifies an article region, the second pass runs only within that region and treats its boundaries as good
neighbours. This preserves articles that are very short or written in a language with no stop-word list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tickwarden.llm.batches import add_text_columns
from tickwarden.llm.html_blocks import ARTICLE, FURNITURE, Block, parse_blocks

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we with
    als auch auf das dem den der des die ein eine er es für im in ist mit nicht sich sie und von war wie zu
    au avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui se sur un une
    al como con de del el en es la las lo los más no para pero por que se su un una y
    """.split())


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds. Lengths are in characters.

    Article markup is trusted only if it contains more than ``min_article_share`` of the page's prose.
    """

    max_link_density: float = 0.3
    max_article_link_density: float = 0.7
    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.12
    high_stop_density: float = 0.18
    min_article_share: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS


def classify_block(block: Block, rules: BlockRules = BlockRules()) -> str:
    """Return the context-free label for a block (first pass)."""
    in_article = block.region == ARTICLE
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.region == FURNITURE or block.link_density > max_link_density:
        return BAD
    if len(block.text) < rules.short_length:
        if in_article:
            return NEAR_GOOD if block.text.endswith((".", "!", "?")) else SHORT
        return BAD if block.link_density or "©" in block.text else SHORT
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    return NEAR_GOOD if in_article or stop_density >= rules.low_stop_density else BAD


def classify_by_context(labels: Sequence[str], boundary_label: str = BAD) -> list[bool]:
    """Return whether to keep each block (second pass), assuming ``boundary_label`` beyond both ends of the sequence.

    A near-good block needs a good neighbour on at least one side. A short block needs one on both sides, unless a
    near-good block separates it from the bad side.
    """
    keep_mask = []
    for label, before, after in zip(
        labels,
        _preceding_labels(labels, boundary_label),
        reversed([*_preceding_labels(labels[::-1], boundary_label)]),
    ):
        nearest_decided, nearest_non_short = zip(before, after)
        if label in (GOOD, BAD):
            keep_mask.append(label == GOOD)
        else:
            keep_mask.append(
                GOOD in nearest_decided
                and (label == NEAR_GOOD or BAD not in nearest_non_short)
            )
    return keep_mask


def _preceding_labels(
    labels: Iterable[str], boundary_label: str
) -> Iterator[tuple[str, str]]:
    """For each block, yield the nearest preceding good or bad label and the nearest preceding non-short label."""
    last_decided = last_non_short = boundary_label
    for label in labels:
        yield last_decided, last_non_short
        last_decided = label if label in (GOOD, BAD) else last_decided
        last_non_short = last_non_short if label == SHORT else label


def extract_page_text(html: str | None, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's main content blocks in document order, separated by blank lines."""
    blocks = parse_blocks(html or "")
    labels = [classify_block(block, rules) for block in blocks]
    for index, block in enumerate(blocks):
        if (
            block.is_heading
            and labels[index] == SHORT
            and labels[index + 1 : index + 2] != [BAD]
        ):
            labels[index] = NEAR_GOOD

    article_chars = sum(
        len(b.text)
        for b, label in zip(blocks, labels)
        if b.region == ARTICLE and label != BAD
    )
    non_article_chars = sum(
        len(b.text)
        for b, label in zip(blocks, labels)
        if b.region != ARTICLE and label == GOOD
    )
    has_article = article_chars > rules.min_article_share * (
        article_chars + non_article_chars
    )
    if has_article:
        blocks, labels = zip(
            *(
                (block, label)
                for block, label in zip(blocks, labels)
                if block.region == ARTICLE
            )
        )
    keep_mask = classify_by_context(labels, GOOD if has_article else BAD)
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, keep_mask) if is_content
    )


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns, the main ``text`` extracted from ``html``, and its code point count ``n_chars``.

    Each input row produces one output row, including duplicates, and long pages are never truncated. A page that is
    null, empty or has no main text produces an empty string.
    """

    def extract_batch(column: pa.Array) -> list[list]:
        texts = [extract_page_text(html, rules) for html in column.to_pylist()]
        return [texts, [len(text) for text in texts]]

    return add_text_columns(
        pages, "html", extract_batch, "text string, n_chars long", keep
    )
