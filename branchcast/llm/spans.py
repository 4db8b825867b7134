"""Find, format and mask text spans using only built-in functions.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
All operations are row-level, so there is no shuffle, and none is quadratic in the text length or
the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from branchcast.functions.numbers import zero_if_null

BLOCK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it in each lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers with a stride-doubling prefix scan."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(
            acc, lambda x, i: combine(x, zero_if_null(get(acc, i - stride)))
        )

    def prefix_scan(initial: Column) -> Column:
        max_power = log2(greatest(size(initial), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_power), initial, scan_step)

    return let(values, prefix_scan)


def find_regex_spans(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches as spans, or null if there are none.

    The pattern must not match the empty string. Each span includes the matched ``value`` and its
    context in ``around``: up to ``context_chars`` code points on each side, stopping at adjacent
    matches. Spark does not report match offsets, so they are derived from the cumulative lengths
    of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(
            running(segment_lengths, lambda a, b: a + b),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                concat_ws(
                    " ",
                    right(gaps[i], lit(context_chars)),
                    left(gaps[i + 1], lit(context_chars)),
                ).alias("around"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: when(
            size(matches) > 0,
            let(split(text, pattern), lambda gaps: build_spans(matches, gaps)),
        ),
    )


def concat_spans(span_lists: list[Column]) -> Column:
    """Concatenate span arrays, skipping null arrays."""
    return flatten(array_compact(array(*span_lists)))


def sort_spans_by(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    """Sort spans in ascending order of the values returned by ``key``."""
    keyed = transform(spans, lambda span: struct(array(*key(span)), span.alias("span")))
    return sort_array(keyed)["span"]


def sort_spans_by_position(spans: Column) -> Column:
    """Sort spans by start offset, longest first on ties."""
    return sort_spans_by(spans, lambda span: [span["start"], -span["end"]])


def running_max_end(sorted_spans: Column) -> Column:
    """Return the running maximum of ``end`` over position-sorted spans, with a leading 0."""
    return array_prepend(running(sorted_spans["end"], greatest), 0)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _split_into_blocks(text: Column) -> Column:
    """Split text into blocks of ``BLOCK_CHARS``, since ``substring`` always scans from the start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract code points from ``start`` to ``end``, reading only the blocks that contain them."""
    first_block, last_block = (
        (offset / BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    block_text = array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return substring(block_text, start % BLOCK_CHARS + 1, end - start)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``<KIND>``. Overlapping spans share the first span's placeholder."""

    def build_masked_text(
        blocks: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            starts_group = span["start"] >= max_ends[i]
            return when(
                starts_group,
                concat(
                    _substring_from_blocks(blocks, max_ends[i], span["start"]),
                    placeholder,
                ),
            )

        tail = _substring_from_blocks(
            blocks, element_at(max_ends, -1), size(blocks) * BLOCK_CHARS
        )
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def apply_masks(sorted_spans: Column) -> Column:
        return let(
            running_max_end(sorted_spans),
            lambda max_ends: let(
                _split_into_blocks(text),
                lambda blocks: build_masked_text(blocks, sorted_spans, max_ends),
            ),
        )

    return let(
        sort_spans_by_position(spans),
        lambda sorted_spans: when(
            size(sorted_spans) > 0, apply_masks(sorted_spans)
        ).otherwise(text),
    )
