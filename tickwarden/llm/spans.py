"""Column expressions for finding and replacing matches in text. Positions are zero-based code point offsets.

Spark has no cumulative sum over arrays, and ``substring`` scans from the start of the text, so naive implementations
are quadratic in the number of matches. These functions process arrays in blocks instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

_BLOCK_SIZE = 256


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it inside a lambda."""
    return get(transform(array(value), body), 0)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of the integer array ``values`` using ``combine``, including the initial value 0."""

    def scan_step(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def scan_block(acc: Column, block: Column) -> Column:
        return concat(
            acc,
            F.slice(aggregate(block, F.slice(acc, -1, 1), scan_step), 2, _BLOCK_SIZE),
        )

    return aggregate(_split_into_blocks(values), array(lit(0)), scan_block)


def map_matches(
    text: Column,
    pattern: str,
    map_fn: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """Apply ``map_fn(match, start, text_before, text_after)`` to each non-overlapping match, from left to right.

    ``text_before`` and ``text_after`` extend to the adjacent matches. The pattern must not match the empty string.
    """

    def map_with_offsets(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return bind_once(
            running(lengths, lambda acc, length: acc + length),
            lambda ends: transform(
                matches,
                lambda m, i: map_fn(m, ends[i + 1] - F.length(m), gaps[i], gaps[i + 1]),
            ),
        )

    def split_and_map(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern, -1))
        return bind_once(gaps, lambda bound_gaps: map_with_offsets(matches, bound_gaps))

    return bind_once(regexp_extract_all(text, lit(pattern), 0), split_and_map)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by ``start``. Overlapping spans are merged into one replacement."""

    def build_segments(sorted_spans: Column, max_ends: Column) -> Column:
        """Return the segments between spans, each with the replacement that follows it."""

        def build_segment(start: Column, i: Column) -> Column:
            span = get(sorted_spans, i)
            end = coalesce(span["start"], F.length(text))
            return struct(
                start.alias("start"), end.alias("end"), replacement(span).alias("mark")
            )

        return F.filter(
            transform(max_ends, build_segment),
            lambda segment: segment["start"] <= segment["end"],
        )

    def render_block(segments: Column) -> Column:
        offset = segments[0]["start"]

        def render_segment(block_text: Column, segment: Column) -> Column:
            return concat_ws(
                "",
                _slice_text(
                    block_text, segment["start"] - offset, segment["end"] - offset
                ),
                segment["mark"],
            )

        return bind_once(
            _slice_text(text, offset, element_at(segments, -1)["end"]),
            lambda block_text: array_join(
                transform(
                    segments, lambda segment: render_segment(block_text, segment)
                ),
                "",
            ),
        )

    segments = bind_once(
        spans,
        lambda sorted_spans: build_segments(
            sorted_spans, running(sorted_spans["end"], greatest)
        ),
    )
    return array_join(transform(_split_into_blocks(segments), render_block), "")


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return text.substr(start + 1, end - start)


def _split_into_blocks(values: Column) -> Column:
    def slice_blocks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _BLOCK_SIZE))

    return bind_once(values, slice_blocks)
