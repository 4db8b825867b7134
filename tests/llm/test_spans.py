"""Tests for span masking against a string-slicing reference implementation."""

import random

from branchcast.llm.spans import BLOCK_CHARS, mask_spans
from tests.llm.support import table

COLUMNS = "text string, spans array<struct<kind: string, start: int, end: int>>"


def reference_replace_spans(text, spans):
    parts, max_end = [], 0
    for start, end in sorted(spans):
        if start >= max_end:
            parts += [text[max_end:start], "<X>"]
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]


def test_masks_spans_at_and_across_block_boundaries(spark):
    rng = random.Random(0)
    boundary_offsets = sorted(
        {max(n * BLOCK_CHARS + delta, 0) for n in range(4) for delta in (-1, 0, 1)}
    )
    cases = []
    for length in boundary_offsets[1:] * 30:
        valid_offsets = [offset for offset in boundary_offsets if offset <= length]
        spans = [sorted(rng.sample(valid_offsets, 2)) for _ in range(rng.randint(0, 3))]
        cases.append(("".join(rng.choices("ab é😀\n\r\x00\u2028", k=length)), spans))
    rows = [(text, [("x", *span) for span in spans]) for text, spans in cases]
    df = table(spark, rows, COLUMNS)
    actual = df.select(mask_spans(df["text"], df["spans"])).collect()
    assert [text for (text,) in actual] == [
        reference_replace_spans(*case) for case in cases
    ]
